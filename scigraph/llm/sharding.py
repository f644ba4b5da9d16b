"""Uniform random shuffle of a table into shards of exact size.

Rows are first dealt to source partitions by a hash.  A communication matrix,
drawn from the hypergeometric distribution, fixes exactly how many rows every
source partition sends to every shard, so that shard sizes differ by one row at
most and every assignment of rows to shards is equally likely.  Each partition
permutes its rows and cuts them by its matrix row; after the exchange each
shard permutes again, which gives the slots.

Both permutations order rows by seeded hashes of all their columns, so a task
that is run again deals the same rows to the same places.  Rows equal in every
column are interchangeable.  Nulls hash like any other value; an empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scigraph.llm.partitions import spare_name
from scigraph.session import cut_lineage

ROWS_PER_TASK = 1_000_000


def communication_matrix(sizes: list[int], shards: int, seed: int, most: int = 900_000_000) -> list[list[int]]:
    """Rows each partition sends to each shard: exact row sums ``sizes``, column sums at most one apart.

    The generator draws from fewer than a billion rows at once, so larger tables
    are drawn in runs of partitions with at most ``most`` rows and equal quotas.
    """
    def quota(total: int) -> np.ndarray:
        return np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)

    rng = np.random.default_rng(seed)
    matrix, drawn, until = [], 0, 0
    left = np.zeros(shards, dtype=np.int64)
    for i, size in enumerate(sizes):
        if drawn + size > until:
            run = 0
            for n in sizes[i:]:
                if run and run + n > most:
                    break
                run += n
            until = drawn + run
            left = quota(until) - quota(drawn)
        row = rng.multivariate_hypergeometric(left, size, method="marginals")
        left, drawn = left - row, drawn + size
        matrix.append(row.tolist())
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0,
                        rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within the shard).

    Columns of these names are replaced.  Only sizes pass the driver: one count
    per source partition, and one per shard and slice.  Callers that shuffle wide
    rows can pass keys only and join the rest afterwards.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    cols = [F.col(f"`{c}`") for c in df.columns]
    names = {c: spare_name(df.columns, c) for c in ("first", "second", "part", "cuts", "rank", "slice", "offset")}
    first, second, part, cut, rank, piece, offset = names.values()
    # Expected sizes follow from the row count, so every task holds about rows_per_task rows.
    parts = max(df.count() // rows_per_task + 1, shards)
    keyed = df.withColumns({first: F.xxhash64(F.lit(seed), *cols), second: F.xxhash64(F.lit(~seed), *cols)})
    keyed = keyed.withColumn(part, F.pmod(first, F.lit(parts)))
    sizes = dict(keyed.groupBy(part).count().collect())
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], shards, seed)
    cuts = spark.createDataFrame([(p, np.cumsum(row).tolist()) for p, row in enumerate(matrix)],
                                 f"{part} long, {cut} array<long>")

    order = Window.partitionBy(part).orderBy(F.xxhash64(first), first, second)
    dealt = (keyed.withColumn(rank, F.row_number().over(order))
             .join(cuts, part)
             .withColumn("shard", F.size(F.filter(cut, lambda c: c < F.col(rank))))
             .withColumn(piece, F.pmod(second, F.lit(parts)))
             .drop(part, cut, rank, first))
    dealt = cut_lineage(dealt)

    counts = sorted(map(tuple, dealt.groupBy("shard", piece).count().collect()))
    offsets, at, last = [], 0, None
    for shard, number, n in counts:
        at = 0 if shard != last else at
        offsets.append((shard, number, at))
        at, last = at + n, shard
    offsets = spark.createDataFrame(offsets, f"shard int, {piece} long, {offset} long")
    order = Window.partitionBy("shard", piece).orderBy(F.xxhash64(second), second)
    return (dealt.withColumn(rank, F.row_number().over(order))
            .join(offsets, ["shard", piece])
            .withColumn("slot", F.col(offset) + F.col(rank) - 1)
            .select(*cols, "shard", "slot"))


def write_shards(df: DataFrame, path: str) -> None:
    """Store shuffled rows as one folder per shard, in slot order within its files."""
    (df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))


def document_shards(spark, root: str, shards: int = 8) -> DataFrame:
    """Shard, slot, size and checksum of every document; shard row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
