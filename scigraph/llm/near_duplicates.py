"""Groups of documents that share most of their word shingles.

A document's set holds its distinct runs of five words, or as many as asked for
(the whole text if it is shorter).  Documents are linked when at least 80% of the union of their sets is
shared; groups are the connected components of these links.

Sketches find the candidates.  A hash deals shingles to 128 buckets; of each
bucket's smallest hash only the number of leading zeros and ten more bits are
kept.  Bands of four registers bring likely pairs together, and the share of
equal registers, corrected for chance collisions, estimates their similarity.
The estimate only rules out pairs more than five standard errors below the
limit.  What remains is decided on the full sets.

Work does not grow with the square of a group of copies.  Documents with the
same set are one class from the start.  Inside a group a search walks from
member to member and compares each only with members not yet reached, so it
passes on a spanning forest instead of all pairs.  Large groups are cut into
blocks and every pair of blocks is searched on its own.

Null and empty texts have an empty set and are linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scigraph.llm.partitions import sorted_groups, spare_name
from scigraph.llm.wordhash import mixed, sequence_hashes, word_hashes
from scigraph.operators.components import connected_components
from scigraph.session import cut_lineage

WORDS = 5
PERCENT = 80
REGISTERS, BAND = 128, 4
MANTISSA = 10
BLOCK_MEMBERS = 4096
BLOCK_SHINGLES = 1_000_000

SKETCH = "row long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>"


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles, in lower case (A to Z only)."""
    hashes = word_hashes((text or "").encode().lower().split())
    return np.unique(sequence_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def sketch(shingles: np.ndarray) -> np.ndarray:
    """128 compressed registers of a sorted set; 0 marks a bucket without shingles."""
    buckets = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    rest = (shingles[first] << np.uint64(7)) >> np.uint64(12)
    zeros = 52 - np.frexp(rest.astype(np.float64))[1]
    tail = (rest << (zeros + 1).astype(np.uint64)) & np.uint64(2 ** 52 - 1)
    registers = np.zeros(REGISTERS, dtype=np.uint16)
    registers[buckets[first]] = (zeros << MANTISSA) + (tail >> np.uint64(52 - MANTISSA)).astype(np.int64) + 1
    return registers


def band_keys(registers: np.ndarray) -> list[int]:
    """One key per band of registers; bands without any shingle have none."""
    bands = registers.reshape(-1, BAND).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for i in range(BAND):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, i]
    return mixed(keys)[bands.any(axis=1)].view(np.int64).tolist()


def chance_collision(a: int, b: np.ndarray) -> np.ndarray:
    """Probability that two unrelated registers are equal, for sets of ``a`` and ``b`` shingles."""
    level = np.arange(1, 40)

    def share(n) -> np.ndarray:
        n = np.maximum(np.asarray(n, dtype=float) / REGISTERS, 1.0)[..., None]
        return (1 - 0.5 ** level) ** n - (1 - 0.5 ** (level - 1)) ** n

    return (share(a) * share(b)).sum(axis=-1) / 2 ** MANTISSA


def estimated_similarity(one: np.ndarray, n_one: int, others: np.ndarray, n_others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity by the registers, and its standard error at the limit."""
    used = ((others > 0) | (one > 0)).sum(axis=1)
    same = ((others == one) & (one > 0)).sum(axis=1) / np.maximum(used, 1)
    chance = chance_collision(n_one, n_others)
    limit = PERCENT / 100
    return (same - chance) / (1 - chance), np.sqrt(limit * (1 - limit) / np.maximum(used, 1))


def spanning_links(n: int, linked) -> list[tuple[int, int]]:
    """A spanning forest of the links among n members.

    ``linked(i, rest)`` tells which of the members ``rest`` member i is linked
    with.  Each member is compared only with those that no search has reached.
    """
    rest, out = np.arange(n), []
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(i, rest)
            out += [(i, int(j)) for j in rest[hit]]
            queue += rest[hit].tolist()
            rest = rest[~hit]
    return out


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Set size, 128-bit fingerprint of the set, registers and band keys for every (row, text)."""
    def build(batches):
        for batch in batches:
            out = []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                shingles = shingle_set(text, words)
                registers = sketch(shingles)
                with np.errstate(over="ignore"):
                    prints = [int(mixed(shingles ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (1, 2)]
                out.append((row, len(shingles), *prints, registers.tobytes(), band_keys(registers)))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=[c.split()[0] for c in SKETCH.split(", ")]), schema=kinds)

    kinds = pa.schema([("row", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                       ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))])
    return docs.mapInArrow(build, SKETCH)


def _blocks_of_pairs(members: DataFrame, group: str, blocks: str) -> DataFrame:
    """Send every member to all pairs of blocks (low, high) that hold its own block."""
    own = F.pmod(F.xxhash64("row", F.lit(3)), F.col(blocks))
    return (members.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other", blocks)
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high"))


def _links_in_groups(members: DataFrame, group: str, linked_of) -> DataFrame:
    """Spanning links of every group's pair of blocks; ``linked_of(group)`` gives the comparison."""
    def search(batches):
        found: list[tuple[int, int]] = []
        for part in sorted_groups(batches, [group, "low", "high"]):
            rows = part["row"]
            if len(rows) > 1:
                found += [(int(rows[i]), int(rows[j])) for i, j in spanning_links(len(rows), linked_of(part))]
            if len(found) > 50_000:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["a", "b"], dtype="int64"))
                found = []
        yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["a", "b"], dtype="int64"))

    return members.mapInArrow(search, "a long, b long")


def _likely(part: dict[str, np.ndarray]):
    registers = np.frombuffer(b"".join(part["registers"]), dtype=np.uint16).reshape(-1, REGISTERS)
    sizes = part["n_shingles"]

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        near, error = estimated_similarity(registers[i], sizes[i], registers[rest], sizes[rest])
        return near >= PERCENT / 100 - 5 * error

    return linked


def _certain(part: dict[str, np.ndarray]):
    sets = [np.frombuffer(s, dtype=np.uint64) for s in part["shingles"]]
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(values), dtype=bool)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        own = flat[starts[i]:starts[i + 1]]
        mark[own] = True
        shared = np.array([np.count_nonzero(mark[flat[starts[j]:starts[j + 1]]]) for j in rest])
        mark[own] = False
        return 100 * shared >= PERCENT * (sizes[i] + sizes[rest] - shared)

    return linked


def near_duplicate_groups(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(row, n_shingles, component) for every row of ``docs``; component is the smallest row of the group.

    ``docs`` has row (bigint, never null) and text.  A row that is given several
    times must have the same text each time; it comes back as often.
    """
    docs = docs.select("row", "text")
    rows = cut_lineage(sketches(docs, words))
    classes = rows.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("row").alias("head"))
    classes = cut_lineage(classes)
    heads = rows.join(classes.select(F.col("head").alias("row")), "row", "left_semi")

    keys = heads.select("row", F.explode("bands").alias("band"))
    shared = cut_lineage(keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    members = (keys.join(shared, "band").join(heads.select("row", "n_shingles", "registers"), "row")
               .withColumn("blocks", F.expr(f"n div {BLOCK_MEMBERS} + 1")).drop("n"))
    likely = _links_in_groups(_blocks_of_pairs(members, "band", "blocks"), "band", _likely)
    clusters = cut_lineage(connected_components(likely))

    def full_sets(batches):
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("component"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["row", "component", "n", "shingles"])

    sets = cut_lineage(docs.join(clusters.withColumnRenamed("node", "row"), "row").select("row", "component", "text")
                       .mapInArrow(full_sets, "row long, component long, n long, shingles binary"))
    # Short texts count for more, which also bounds the members of a block.
    sizes = sets.groupBy("component").agg(F.expr(f"sum(n + 500) div {BLOCK_SHINGLES} + 1").alias("blocks"))
    certain = _links_in_groups(_blocks_of_pairs(sets.join(sizes, "component"), "component", "blocks"), "component", _certain)
    groups = connected_components(certain).select(F.col("node").alias("head"), "component")

    named = classes.join(groups, "head", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "head").alias("component"))
    return (rows.select("row", "n_shingles", "set_a", "set_b")
            .join(named, ["n_shingles", "set_a", "set_b"], "left")
            .select("row", "n_shingles", F.coalesce("component", "row").alias("component")))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One document of every group, the one with the smallest ``doc_id``; all documents without text stay.

    Of rows equal in id and text one stays.  Null ids come first.
    """
    key, name = F.xxhash64(F.lit(7), "doc_id", "text"), spare_name(docs.columns, "row")
    groups = cut_lineage(near_duplicate_groups(docs.select(key.alias("row"), "text"), words).select("row", "component"))
    ids = docs.select(key.alias("row"), "doc_id").join(groups, "row")
    kept = ids.groupBy("component").agg(F.min(F.struct("doc_id", "row"))["row"].alias(name))
    return (docs.withColumn(name, key).join(kept, name, "left_semi").dropDuplicates([name])
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def document_groups(spark, root: str, words: int = 4) -> DataFrame:
    """Group of every document (its smallest doc_id), and whether it is the one to keep."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("row"), "text")
    return near_duplicate_groups(docs, words).select(
        F.col("row").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("row") == F.col("component")).alias("kept"))
