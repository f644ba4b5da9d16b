"""Removing passages that occur more than once in a corpus.

A window is a run of 35 words.  Every word covered by a window that also starts
elsewhere, in the same document or another, is removed.

Windows are routed by content.  Each window has an anchor, the run of six
words in it with the smallest hash, so equal windows have equal anchors.
Anchors that occur once rule out most of the corpus at the cost of one number
for about fifteen words.  The stretches around the others go to shards by
anchor.  Each shard builds a compressed full-text index of its stretches and
streams them through it to find the repeated windows.

Stretches with the same words count once per shard.  An anchor with very many
stretches is cut into blocks, and every pair of blocks forms a shard, so no task
holds all copies of a passage.  Rows equal in id and text count as one document;
null texts have no words.
"""

from __future__ import annotations

from array import array
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scigraph.llm.partitions import spare_name
from scigraph.llm.passage_index import repeated_stretches
from scigraph.llm.wordhash import sequence_hashes, word_hashes
from scigraph.session import cut_lineage

WINDOW = 35
ANCHOR = 6
SHARD_STRETCHES = 30_000


def anchored_runs(words: list[bytes], window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: the anchor's hash, the first window, the end of the windows."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = sequence_hashes(word_hashes(words), anchor)
    span = window - anchor + 1
    place = np.lib.stride_tricks.sliding_window_view(hashes, span).argmin(axis=1) + np.arange(len(words) - window + 1)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return hashes[place[first]].view(np.int64), first, np.append(first[1:], len(place))


def _anchors(batches):
    """The anchors of every text; those that occur several times in it are given twice."""
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            anchors, times = np.unique(anchored_runs((text or "").encode().split())[0], return_counts=True)
            found.append(np.repeat(anchors, np.minimum(times, 2)))
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        values = pa.array(np.concatenate([*found, np.empty(0, np.int64)]))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(offsets, values)], names=["row", "anchors"])


def _stretches(batches):
    """Cut out the words around every repeated anchor.

    A stretch that a text has several times comes once, with its other places as 32-bit integers.
    """
    kinds = pa.schema([("row", pa.int64()), ("anchor", pa.int64()), ("blocks", pa.int64()), ("first", pa.int64()),
                       ("more", pa.binary()), ("words", pa.binary())])
    for batch in batches:
        rows: list[tuple] = []
        for row, text, repeated in zip(*[batch.column(c).to_pylist() for c in ("row", "text", "repeated")]):
            words, blocks = (text or "").encode().split(), {x["anchor"]: x["blocks"] for x in repeated}
            found: dict[bytes, list[int]] = {}
            for anchor, first, end in zip(*[x.tolist() for x in anchored_runs(words)]):
                if anchor in blocks:
                    found.setdefault(b" ".join(words[first:end + WINDOW - 1]), [anchor]).append(first)
            rows += [(row, at[0], blocks[at[0]], at[1], array("i", at[2:]).tobytes() if len(at) > 2 else None, stretch)
                     for stretch, at in found.items()]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=kinds.names), schema=kinds)


def _merged(ranges: list[tuple[int, int, int]]) -> pd.DataFrame:
    """Sorted (row, lo, hi) with ranges that touch joined."""
    table = np.array(sorted(ranges), dtype=np.int64).reshape(-1, 3)
    if len(table):
        row, lo, hi = table.T
        # Adding a large step per row lets one running maximum serve all rows.
        step = np.cumsum(np.diff(row, prepend=row[0]) != 0) * (int(hi.max()) + 2)
        reach = np.maximum.accumulate(hi + step)
        new = np.append(True, lo[1:] + step[1:] > reach[:-1])
        last = np.append(np.flatnonzero(new)[1:], len(row)) - 1
        table = np.stack([row[new], lo[new], reach[last] - step[last]], axis=1)
    return pd.DataFrame(table, columns=["row", "lo", "hi"])


def _repeated_in_shard(batches):
    """Ranges of words covered by repeated windows, from all stretches of one task."""
    places: dict[bytes, set[tuple[int, int]]] = {}
    anchor_of: dict[bytes, int] = {}
    for batch in batches:
        for row, anchor, first, more, words in zip(
                *[batch.column(c).to_pylist() for c in ("row", "anchor", "first", "more", "words")]):
            if words not in places:
                places[words], anchor_of[words] = set(), anchor
            places[words].add((row, first))
            if more:
                places[words].update((row, at) for at in array("i", more))
    # Stretches that occur as a whole more than once are repeated from end to end.
    out = [(row, first, first + words.count(b" ") + 1)
           for words, copies in places.items() if len(copies) > 1 for row, first in copies]
    # The others may share windows with any stretch of their anchor.
    single = [words for words, copies in places.items() if len(copies) == 1]
    open_anchors = {anchor_of[words] for words in single}
    texts = single + [words for words, copies in places.items() if len(copies) > 1 and anchor_of[words] in open_anchors]
    if single:
        numbers: dict[bytes, int] = {}
        coded = [[numbers.setdefault(w, len(numbers) + 1) for w in words.split()] + [0] for words in texts]
        stop = np.cumsum([len(c) for c in coded]) - 1
        start = np.concatenate([[0], stop[:-1] + 1])
        flat = np.fromiter(chain.from_iterable(coded), dtype=np.int64, count=int(stop[-1]) + 1)
        for i, lo, hi in repeated_stretches(flat, start[:len(single)], stop[:len(single)], WINDOW):
            (row, first), = places[single[i]]
            out.append((row, first + lo, first + hi))
    yield pa.RecordBatch.from_pandas(_merged(out))


def repeated_ranges(docs: DataFrame, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """(row, ranges): word ranges [lo, hi) covered by repeated windows, for rows that have any.

    ``docs`` has row (bigint, never null) and text.  Ranges may overlap.
    """
    anchors = cut_lineage(docs.select("row", "text").mapInArrow(_anchors, "row long, anchors array<long>"))
    anchors = anchors.select("row", F.explode("anchors").alias("anchor"))
    repeated = cut_lineage(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    total = repeated.agg(F.sum("n")).first()[0] or 0
    wanted = (anchors.join(repeated, "anchor").groupBy("row")
              .agg(F.collect_set(F.struct("anchor", F.expr(f"n div {shard_stretches} + 1").alias("blocks"))).alias("repeated")))
    stretches = docs.select("row", "text").join(wanted, "row").mapInArrow(
        _stretches, "row long, anchor long, blocks long, first long, more binary, words binary")
    dealt = (stretches.withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .repartition(int(total // shard_stretches) + 1, "anchor", F.least("own", "other"), F.greatest("own", "other")))
    return (dealt.select("row", "anchor", "first", "more", "words").mapInArrow(_repeated_in_shard, "row long, lo long, hi long")
            .groupBy("row").agg(F.collect_set(F.struct("lo", "hi")).alias("ranges")))


def remove_repeated_passages(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the kept words in ``text_col``, joined by single spaces, and n_words and n_removed.

    Texts are judged on the input, so all copies of a passage go.  A text that
    loses nothing also has its white space made single.
    """
    docs = docs.drop("n_words", "n_removed")
    columns = docs.columns
    key = F.xxhash64(F.lit(5), *[c for c in ("doc_id",) if c in columns], text_col)
    row, spans, kept = [spare_name(columns, name) for name in ("row", "ranges", "kept")]
    ranges = repeated_ranges(docs.select(key.alias("row"), F.col(text_col).alias("text")))
    schema = "struct<text:string,n_words:bigint,n_removed:bigint>"

    @F.pandas_udf(schema)
    def keep(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, ranges):
            words = (text or "").encode().split()
            edge = np.zeros(len(words) + 1, dtype=np.int64)
            for span in (spans if spans is not None else ()):
                edge[span["lo"]] += 1
                edge[span["hi"]] -= 1
            kept = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0)] if edge.any() else words
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    joined = (docs.withColumn(row, key).join(ranges.toDF(row, spans), row, "left")
              .withColumn(kept, keep(text_col, spans)))
    return joined.select(*[F.col(f"{kept}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in columns],
                         f"{kept}.n_words", f"{kept}.n_removed")


def documents_without_repeats(spark, root: str) -> DataFrame:
    """Per document: words, words removed, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
