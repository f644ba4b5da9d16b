"""Headered CSV for user data: read with inferred types, write replacing a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read comma-separated files with a header; types are inferred unless a schema is given.

    Inference costs a pass over the data; pass a schema for large inputs.
    """
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with headered CSV; ``single_file`` funnels the rows into one file.

    One file means one writing task, so keep it for small results.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").csv(path)
