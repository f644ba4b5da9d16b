"""Streaming maintenance of citation counts, yearly paper counts and degrees.

Each job reads a folder of Parquet files as a stream, keeps its state in the
checkpoint folder it is given, and writes results through ``foreachBatch``
into an epoch log: micro-batch ``e`` writes the rows it changed to
``<target>/epoch=<e>``, replacing that folder.  A batch replayed after a
restart therefore rewrites the same folder instead of adding to it, and the
current table is, per key, the row of the newest epoch
(:func:`read_current`).  Offsets and operator state live in the checkpoint,
so a restarted job resumes where it stopped without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scigraph.plans.storage import path_exists


def _source(spark: SparkSession, source_dir: str, schema, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _epoch_writer(target: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(f"{target}/epoch={epoch_id}")
    return write


def _start(frame: DataFrame, target: str, checkpoint: str, mode: str = "update",
           available_now: bool = True, writer=None) -> StreamingQuery:
    stream = (frame.writeStream.outputMode(mode)
              .foreachBatch(writer or _epoch_writer(target))
              .option("checkpointLocation", checkpoint))
    stream = stream.trigger(availableNow=True) if available_now else stream
    return stream.start()


def read_current(spark: SparkSession, target: str, key: list[str], schema) -> DataFrame:
    """Per key, the row written by the newest epoch of an epoch log."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(f"{target}/epoch=*")
    value_cols = [c for c in schema.fieldNames() if c not in key]
    latest = (log.groupBy(*[F.col(k) for k in key])
              .agg(F.max_by(F.struct(*value_cols), F.col("_epoch")).alias("_v")))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols]).select(*schema.fieldNames())


def citation_counts_stream(spark: SparkSession, source_dir: str, schema, target: str, checkpoint: str,
                           files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Distinct citing papers per cited paper, updated as citation rows arrive.

    Repeated citation rows are dropped by the streaming de-duplication state,
    and the per-paper counts are a streaming aggregation in update mode.
    """
    rows = _source(spark, source_dir, schema, files_per_trigger)
    cites = (rows.where(F.col("paper_reference_id").isNotNull()
                        & (F.col("paper_reference_id") != F.col("paper_id")))
             .select("paper_id", "paper_reference_id")
             .dropDuplicates(["paper_id", "paper_reference_id"]))
    counts = (cites.groupBy(F.col("paper_reference_id").alias("paper_id"))
              .agg(F.count(F.lit(1)).alias("citations")))
    return _start(counts, target, checkpoint, available_now=available_now)


def papers_per_year_stream(spark: SparkSession, source_dir: str, schema, target: str, checkpoint: str,
                           files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Papers per year, updated as paper records arrive; late records are never dropped.

    No watermark is set, so a record for any year, however late, updates its
    year's count; the state is one row per year.
    """
    rows = _source(spark, source_dir, schema, files_per_trigger)
    counts = rows.groupBy("year").agg(F.count(F.lit(1)).alias("papers"))
    return _start(counts, target, checkpoint, available_now=available_now)


def _log_before(spark: SparkSession, path: str, epoch_id: int, schema) -> DataFrame:
    """Rows of an epoch log written by epochs before ``epoch_id`` (empty when none)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.option("basePath", path).parquet(f"{path}/epoch=*")
            .where(F.col("epoch") < epoch_id).select(*schema.fieldNames()))


def degree_distribution_stream(spark: SparkSession, source_dir: str, schema, target: str,
                               checkpoint: str, files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Co-author degree histogram, maintained incrementally as authorship rows arrive.

    The streaming de-duplication state passes each distinct (paper, author)
    once.  A micro-batch pairs its new authorships with each other and with
    the earlier authorships of the same papers only, keeps the edges not seen
    before, turns them into per-author degree increments, and moves those
    authors between histogram bars.  Every table it writes is an epoch log
    (``members``, ``edges``, ``degrees``, ``histogram``), so a replayed batch
    rewrites its own folders and reads only earlier epochs.
    """
    from pyspark.sql.types import StructType

    rows = _source(spark, source_dir, schema, files_per_trigger)
    members = rows.select("paper_id", "author_id").dropDuplicates(["paper_id", "author_id"])
    m_schema = StructType.fromDDL("paper_id bigint, author_id bigint")
    e_schema = StructType.fromDDL("lo bigint, hi bigint")
    d_schema = StructType.fromDDL("author_id bigint, degree bigint, _epoch bigint")
    h_schema = StructType.fromDDL("degree bigint, authors bigint")

    def write(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.select("paper_id", "author_id").distinct()
        earlier = _log_before(spark, f"{target}/members", epoch_id, m_schema)
        touched = earlier.join(fresh.select("paper_id").distinct(), "paper_id", "left_semi")
        a = fresh.select("paper_id", F.col("author_id").alias("x"))
        b = fresh.unionByName(touched).select("paper_id", F.col("author_id").alias("y"))
        cand = (a.join(b, "paper_id").where(F.col("x") != F.col("y"))
                .select(F.least("x", "y").alias("lo"), F.greatest("x", "y").alias("hi")).distinct())
        known_edges = _log_before(spark, f"{target}/edges", epoch_id, e_schema)
        new_edges = cand.join(known_edges, ["lo", "hi"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{target}/members/epoch={epoch_id}")
        new_edges.write.mode("overwrite").parquet(f"{target}/edges/epoch={epoch_id}")
        stored_edges = spark.read.parquet(f"{target}/edges/epoch={epoch_id}")
        incr = (stored_edges.select(F.explode(F.array("lo", "hi")).alias("author_id"))
                .groupBy("author_id").agg(F.count(F.lit(1)).alias("inc")))
        old = (_log_before(spark, f"{target}/degrees", epoch_id, d_schema)
               .join(incr.select("author_id"), "author_id", "left_semi")
               .groupBy("author_id").agg(F.max_by("degree", "_epoch").alias("old")))
        moved = (incr.join(old, "author_id", "left")
                 .select("author_id", F.col("old"),
                         (F.coalesce("old", F.lit(0)) + F.col("inc")).alias("degree")))
        moved.select("author_id", "degree", F.lit(epoch_id).cast("bigint").alias("_epoch")) \
            .write.mode("overwrite").parquet(f"{target}/degrees/epoch={epoch_id}")
        stored = spark.read.parquet(f"{target}/degrees/epoch={epoch_id}").join(
            old, "author_id", "left")
        deltas = (stored.select(F.explode(F.array(
            F.struct(F.col("degree").alias("degree"), F.lit(1).alias("d")),
            F.struct(F.col("old").alias("degree"), F.lit(-1).alias("d")))).alias("s"))
            .select("s.*").where(F.col("degree").isNotNull()))
        previous = _latest_histogram(spark, f"{target}/histogram", epoch_id, h_schema)
        histogram = (previous.select("degree", F.col("authors").alias("d")).unionByName(deltas)
                     .groupBy("degree").agg(F.sum("d").cast("bigint").alias("authors"))
                     .where(F.col("authors") != 0))
        histogram.write.mode("overwrite").parquet(f"{target}/histogram/epoch={epoch_id}")

    return _start(members, target, checkpoint, mode="append", available_now=available_now, writer=write)


def _latest_histogram(spark: SparkSession, path: str, epoch_id: int, schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = spark.read.option("basePath", path).parquet(f"{path}/epoch=*").where(F.col("epoch") < epoch_id)
    newest = full.agg(F.max("epoch")).first()[0]
    if newest is None:
        return spark.createDataFrame([], schema)
    return full.where(F.col("epoch") == newest).select(*schema.fieldNames())


def read_histogram(spark: SparkSession, target: str) -> DataFrame:
    """The newest histogram written by :func:`degree_distribution_stream`."""
    hist = spark.read.option("basePath", f"{target}/histogram").parquet(f"{target}/histogram/epoch=*")
    newest = hist.agg(F.max("epoch")).first()[0]
    return hist.where(F.col("epoch") == newest).select("degree", "authors")
