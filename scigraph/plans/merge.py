"""Incremental merges of record batches into keyed tables.

Batches may arrive split in any way, in any order, and more than once.  Both
merges are idempotent: merging a batch again leaves the table unchanged.

* :func:`upsert_batch` keeps one row per key, preferring the row with the later
  ordering value (NULL comes first, ties go to the incoming row).  Each merge
  writes the hash buckets it touches as a new version; readers take every bucket
  from its newest version.
* :func:`merge_distinct_batch` keeps distinct rows.  Each batch appends only the
  rows no other batch holds, into a folder named after the batch.  A batch that
  has committed is skipped, so no merge writes where it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scigraph.plans.storage import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    """Versions of an upserted table whose write committed, oldest first."""
    if not path_exists(spark, target):
        return []
    jvm, hpath, fs = _fs(spark, target)
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def latest_version(spark: SparkSession, target: str) -> int | None:
    versions = committed_versions(spark, target)
    return versions[-1] if versions else None


def _bucket_paths(spark: SparkSession, target: str, buckets: set[int] | None = None) -> list[str]:
    """For each bucket, the folder of the newest committed version holding it."""
    newest: dict[int, str] = {}
    for version in committed_versions(spark, target):
        jvm, hpath, fs = _fs(spark, f"{target}/version={version}")
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("_bucket="):
                b = int(name.split("=", 1)[1])
                if buckets is None or b in buckets:
                    newest[b] = f"{target}/version={version}/{name}"
    return [newest[b] for b in sorted(newest)]


def read_latest(spark: SparkSession, target: str, schema, buckets: set[int] | None = None) -> DataFrame:
    """The current rows of an upserted table (empty when none), optionally of some buckets only."""
    paths = _bucket_paths(spark, target, buckets)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _check_buckets(spark: SparkSession, target: str, buckets: int) -> None:
    """Keep the bucket count of a table: another one would file a key twice."""
    mark = f"{target}/_buckets"
    if path_exists(spark, mark):
        stored = spark.read.schema("buckets int").json(mark).first()["buckets"]
        if stored != buckets:
            raise ValueError(f"{target} has {stored} buckets, not {buckets}")
    else:
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").json(mark)


def _bucket_of(key: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def upsert_batch(spark: SparkSession, target: str, batch: DataFrame, key: list[str],
                 order_col: str, buckets: int = 64) -> int:
    """Merge one batch into ``target`` by key; returns the version written.

    Rows live in ``buckets`` hash buckets of the key.  A merge reads and
    rewrites only the buckets the batch touches, into a new version folder;
    readers take each bucket from the newest committed version that has it,
    so a failed merge leaves the previous state readable.
    """
    _check_buckets(spark, target, buckets)
    schema = batch.schema
    # A struct is never NULL, so rows without an ordering value take part.
    incoming = (batch.groupBy(*key)
                .agg(F.max_by(F.struct(*batch.columns), F.struct(F.col(order_col))).alias("_new"))
                .select("_new", *[F.col(f"_new.{k}").alias(k) for k in key])
                .withColumn("_bucket", _bucket_of(key, buckets)))
    touched = {r[0] for r in incoming.select("_bucket").distinct().collect()}
    current = read_latest(spark, target, schema, touched).select(
        F.struct(*batch.columns).alias("_old"), *[F.col(k).alias(f"_old_{k}") for k in key])
    joined = incoming.join(current, [incoming[k].eqNullSafe(current[f"_old_{k}"]) for k in key], "full_outer")
    new, old = F.col(f"_new.{order_col}"), F.col(f"_old.{order_col}")
    later = F.col("_old").isNull() | old.isNull() | F.coalesce(new >= old, F.lit(False))
    merged = joined.select(F.when(F.col("_new").isNotNull() & later, F.col("_new")).otherwise(F.col("_old")).alias("_row")).select("_row.*")
    version = (latest_version(spark, target) or 0) + 1
    (merged.withColumn("_bucket", _bucket_of(key, buckets)).repartition("_bucket")
     .write.mode("overwrite").partitionBy("_bucket").parquet(f"{target}/version={version}"))
    return version


def _committed_batches(spark: SparkSession, target: str) -> list[str]:
    if not path_exists(spark, target):
        return []
    jvm, hpath, fs = _fs(spark, target)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return [f"{target}/{n}" for n in names
            if n.startswith("batch=") and path_exists(spark, f"{target}/{n}/_SUCCESS")]


def merge_distinct_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: str) -> bool:
    """Append the batch's distinct rows that no other batch holds; False if it was merged before.

    NULLs are equal to each other.
    """
    path, others = f"{target}/batch={batch_id}", _committed_batches(spark, target)
    if path in others:
        return False
    rows = batch.distinct()
    if others:
        rows = rows.subtract(spark.read.schema(batch.schema).parquet(*others))
    rows.write.mode("overwrite").parquet(path)
    return True


def read_distinct(spark: SparkSession, target: str, schema) -> DataFrame:
    paths = _committed_batches(spark, target)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
