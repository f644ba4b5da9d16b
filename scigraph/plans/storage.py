"""Writing result tables so that reruns replace, never double, earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def newest_complete(spark: SparkSession, folder: str, name: str) -> str | None:
    """The table ``name`` below a subfolder of ``folder`` that was finished last; None if none was."""
    if not path_exists(spark, folder):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = [f"{run.getPath()}/{name}" for run in fs.listStatus(path(folder))]
    done = [(fs.getFileStatus(path(f"{t}/_SUCCESS")).getModificationTime(), t) for t in tables
            if path_exists(spark, f"{t}/_SUCCESS")]
    return max(done)[1] if done else None


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False,
                  **options) -> None:
    """Write ``df`` to ``path``, replacing whatever an earlier run left there.

    Spark's commit protocol makes the files visible only when the job commits,
    so a run stopped part-way leaves no table a rerun could double.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def read_back(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
