"""Groups of documents whose 64-bit fingerprints differ in few bits.

A fingerprint bit is set when it is set in more than half of the hashes of a text's word triples, so
texts that share most triples get nearly the same fingerprint.  Fingerprints are linked when they
differ in at most three bits; groups are the connected components of these links.

Close pairs are found with the general pigeonhole principle.  The 64 bits form three parts.  If a
part gets u units, all fingerprints that differ in at most u - 1 bits of that part are looked up; with
four units in all, none of the linked fingerprints can be missed.  Two things keep the lookups few:

* Bits that depend on each other share a part, because together they tell little more than one of
  them, so that the other parts stay selective.
* Every fingerprint spends its units where they cost least.  Counts of all fingerprints by half a part
  tell how many candidates a lookup brings; dynamic programming over the parts finds the cheapest
  division, which avoids values that very many fingerprints share.

Equal fingerprints are one from the start.  Inside a bucket of candidates a search walks from member
to member and compares each only with those not yet reached, so groups of near copies don't give all
their pairs.  Very large buckets are cut into blocks, and every pair of blocks is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from scigraph.llm.near_duplicates import spanning_links
from scigraph.operators.components import connected_components
from scigraph.operators.pairs import join_spread
from scigraph.session import cut_lineage

SHINGLE, SEED = 3, 42
DISTANCE = 3
WIDTHS = (22, 21, 21)
HALF = 11
LOOKUP_COST = 50          # candidates that can be compared in the time of one lookup
BLOCK_MEMBERS = 20_000


def fingerprint_of(text: bytes) -> int:
    """Majority bits of the hashes of all word triples of a lower-cased text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    span = min(SHINGLE, len(words))
    stops = (ends[span - 1:] - 1).tolist()
    starts = [0, *ends[:len(stops) - 1].tolist()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += _bits(hashes[at:at + (1 << 16)]).sum(axis=0, dtype=np.int64)
    return int(_values((2 * ones > len(hashes))[None, :])[0])


def _bits(prints: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per fingerprint, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(prints, dtype="<u8").view(np.uint8), bitorder="little").reshape(-1, 64)


def _values(bits: np.ndarray) -> np.ndarray:
    """The numbers with these bits, lowest bit first."""
    return bits.astype(np.uint64) @ (np.uint64(1) << np.arange(bits.shape[1], dtype=np.uint64))


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    found = np.array([fingerprint_of(text) for text in texts.cast(pa.binary()).to_pylist()], dtype=np.uint64)
    return pa.array(found.view(np.int64))


def fingerprint(text: Column) -> Column:
    """The 64-bit fingerprint of a text column; 0 for null texts and texts without words."""
    return _fingerprints(F.coalesce(text, F.lit("")))


def _totals(prints: DataFrame, counts) -> np.ndarray:
    """Sums over all fingerprints of ``counts(array)``, an array of fixed length."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(counts(b.column(0).to_numpy().view(np.uint64)) for b in batches if b.num_rows)
        if np.ndim(total):
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    rows = prints.mapInArrow(partial, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(counts(np.zeros(1, dtype=np.uint64))), dtype=np.int64)
    total[rows["cell"]] = rows["n"]
    return total


def bit_parts(together: np.ndarray, n: int) -> list[list[int]]:
    """Deal the 64 bits to parts so that bits that depend on each other share one.

    ``together[i, j]`` counts the fingerprints, of ``n``, that have bits i and j set.
    """
    share = np.diag(together) / max(n, 1)
    cov = together / max(n, 1) - np.outer(share, share)
    spread = np.sqrt(np.maximum(np.diag(cov), 1e-12))
    ties = np.abs(cov / np.outer(spread, spread))
    np.fill_diagonal(ties, 0)
    left, parts = list(range(64)), []
    for width in WIDTHS:
        part = [max(left, key=lambda i: ties[i, left].sum())]
        left.remove(part[0])
        while len(part) < width:
            part.append(max(left, key=lambda i: ties[i, part].sum()))
            left.remove(part[-1])
        parts.append(part)
    return parts


def counts_by_distance(counts: np.ndarray) -> np.ndarray:
    """For every value, how many of the counted values differ in exactly 0, 1, ... bits."""
    near = np.zeros((len(counts), DISTANCE + 1))
    near[:, 0] = counts
    for bit in range(HALF):
        flipped = near[np.arange(len(counts)) ^ (1 << bit)]
        near[:, 1:] += flipped[:, :-1]
    return near


def divide_units(costs: np.ndarray) -> np.ndarray:
    """The cheapest division of ``DISTANCE + 1`` units, from ``costs[part, units, row]``; (row, part)."""
    parts, units, rows = costs.shape
    best, choices = costs[0], []
    for part in range(1, parts):
        sums = np.full((units, units, rows), np.inf)
        for total in range(units):
            for own in range(total + 1):
                sums[total, own] = best[total - own] + costs[part, own]
        choices.append(sums.argmin(axis=1))
        best = sums.min(axis=1)
    left, found = np.full(rows, units - 1), []
    for choice in reversed(choices):
        own = choice[left, np.arange(rows)]
        found.append(own)
        left = left - own
    return np.stack([left, *reversed(found)], axis=1)


def lookup_masks(width: int, distance: int) -> np.ndarray:
    """All masks that change exactly ``distance`` of ``width`` bits."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(width), distance)], dtype=np.int64)


def _index(prints: DataFrame, parts: list[list[int]], near: np.ndarray, n: int) -> DataFrame:
    """(bucket, row, print, stored): each fingerprint stored under its parts, and looked up around them."""
    masks = [[lookup_masks(width, d) for d in range(DISTANCE + 1)] for width in WIDTHS]

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                piece = batch.slice(at, 4096)
                row, value = piece.column(0).to_numpy(), piece.column(1).to_numpy()
                bits = _bits(value.view(np.uint64))
                own = [_values(bits[:, part]).view(np.int64) for part in parts]
                costs = np.zeros((len(parts), DISTANCE + 2, len(row)))
                for p, width in enumerate(WIDTHS):
                    low, high = near[2 * p][own[p] & (2 ** HALF - 1)], near[2 * p + 1][own[p] >> HALF]
                    for units in range(1, DISTANCE + 2):
                        pairs = [(i, j) for i in range(units) for j in range(units - i)]
                        candidates = sum(low[:, i] * high[:, j] for i, j in pairs) / n
                        costs[p, units] = LOOKUP_COST * sum(comb(width, d) for d in range(units)) + candidates
                units = divide_units(costs)
                for p in range(len(parts)):
                    for d in range(DISTANCE + 1):
                        who = np.arange(len(row)) if d == 0 else np.flatnonzero(units[:, p] > d)
                        buckets = (own[p][who][:, None] ^ masks[p][d]).ravel() * len(parts) + p
                        who = np.repeat(who, len(masks[p][d]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(buckets), pa.array(row[who]), pa.array(value[who]), pa.array(np.full(len(who), d == 0))],
                            names=["bucket", "row", "print", "stored"])

    return prints.mapInArrow(rows_of, "bucket long, row long, print long, stored boolean")


def _close_pairs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Spanning links inside every run of equal ``keys`` that holds a stored fingerprint."""
    def links(cols: dict[str, np.ndarray], edges: np.ndarray) -> pa.RecordBatch:
        stored = np.add.reduceat(cols["stored"].astype(np.int64), edges[:-1]) if len(edges) > 1 else edges[:-1]
        found: list[tuple[int, int]] = []
        for g in np.flatnonzero((stored > 0) & (np.diff(edges) > 1)):
            rows, prints = cols["row"][edges[g]:edges[g + 1]], cols["print"][edges[g]:edges[g + 1]]
            found += [(rows[i], rows[j]) for i, j in spanning_links(
                len(rows), lambda i, rest: np.bitwise_count((prints[rest] ^ prints[i]).view(np.uint64)) <= DISTANCE)]
        a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch.schema.names
        last = {k: batch.column(names.index(k)).to_numpy() for k in keys}
        differs = np.flatnonzero(np.any([c != c[-1] for c in last.values()], axis=0))
        before = held and any(held[-1].column(names.index(k))[-1].as_py() != c[-1] for k, c in last.items())
        if not len(differs) and not before:
            held.append(batch)
            continue
        # All but the last run of keys is complete.
        cut = int(differs[-1]) + 1 if len(differs) else 0
        yield links(*_with_edges([*held, batch.slice(0, cut)], keys))
        held = [batch.slice(cut)]
    if held:
        yield links(*_with_edges(held, keys))


def _with_edges(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    table = pa.Table.from_batches(batches)
    cols = {name: table.column(name).to_numpy() for name in table.column_names}
    changed = np.any([np.diff(cols[k]) != 0 for k in keys], axis=0)
    return cols, np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]]).astype(np.int64)


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """(a, b): links that join all rows whose fingerprints are at most three bits apart.

    ``prints`` has row and print (both bigint, no nulls), each fingerprint once.  Rows that are linked
    through others need no link of their own.
    """
    only = prints.select("print")
    together = _totals(only, lambda v: (_bits(v).T.astype(np.float32) @ _bits(v).astype(np.float32)).astype(np.int64).ravel())
    n = max(prints.count(), 1)
    parts = bit_parts(together.reshape(64, 64), n)
    halves = [half for part in parts for half in (part[:HALF], part[HALF:])]
    counts = _totals(only, lambda v: np.concatenate([np.bincount(_values(_bits(v)[:, h]).view(np.int64), minlength=2 ** HALF) for h in halves]))
    near = np.stack([counts_by_distance(c) for c in counts.reshape(len(halves), -1)])

    index = _index(prints, parts, near, n)
    large = index.groupBy("bucket").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK_MEMBERS)
    large = cut_lineage(large.select("bucket", F.expr(f"members div {BLOCK_MEMBERS} + 1").alias("blocks")))
    own = F.pmod(F.xxhash64("row"), F.coalesce("blocks", F.lit(1)))
    dealt = (index.join(large, "bucket", "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
             .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "row", "print", "stored"))
    keys = ["bucket", "low", "high"]
    return (dealt.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(lambda batches: _close_pairs(batches, keys), "a long, b long"))


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """(row, fingerprint, component) for every row of ``docs``; component is the smallest row of the group.

    ``docs`` has row (bigint, never null) and text; repeated rows come back as often.  Texts without words,
    null ones too, have fingerprint 0 and are linked like any other.
    """
    rows = cut_lineage(docs.select("row", fingerprint(F.col("text")).alias("print")))
    heads = cut_lineage(rows.groupBy("print").agg(F.min("row").alias("row")).select("row", "print"))
    groups = connected_components(close_fingerprints(heads))
    named = (heads.join(groups.withColumnRenamed("node", "row"), "row", "left")
             .select("print", F.coalesce("component", "row").alias("component")))
    return join_spread(rows, named, "print").select("row", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document in the corpus under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("row"), "text")
    return fingerprint_groups(docs).select(F.col("row").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))
