"""Batch merges are idempotent and independent of split and order."""

import tempfile

import pytest

from scigraph.plans.merge import merge_distinct_batch, read_distinct, read_latest, upsert_batch


def test_upsert_prefers_later_rows_and_is_idempotent(spark):
    schema = "k long, v string, d int"
    target = tempfile.mkdtemp() + "/t"
    a = spark.createDataFrame([(1, "a1", 1), (2, "a2", 1), (3, "a3", 5)], schema)
    b = spark.createDataFrame([(1, "b1", 2), (3, "b3", 4), (4, "b4", 1), (4, "b4-older", 0)], schema)
    for batch in (a, b, a, b):
        upsert_batch(spark, target, batch, ["k"], "d", buckets=4)
    got = sorted(tuple(r) for r in read_latest(spark, target, a.schema).collect())
    assert got == [(1, "b1", 2), (2, "a2", 1), (3, "a3", 5), (4, "b4", 1)]


def test_distinct_merge_replays(spark):
    schema = "p long, r long"
    target = tempfile.mkdtemp() + "/t"
    a = spark.createDataFrame([(1, 2), (1, 2), (1, 3)], schema)
    b = spark.createDataFrame([(1, 3), (2, 3)], schema)
    for batch_id, batch in (("a", a), ("b", b), ("a", a)):
        merge_distinct_batch(spark, target, batch, batch_id)
    got = sorted(tuple(r) for r in read_distinct(spark, target, a.schema).collect())
    assert got == [(1, 2), (1, 3), (2, 3)]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_replayed_batches_keep_rows_with_nulls(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        target = tempfile.mkdtemp() + "/t"
        a = spark.createDataFrame([(1, None), (1, None), (1, 3)], "p long, r long")
        b = spark.createDataFrame([(1, None), (2, 3)], "p long, r long")
        for batch_id, batch in (("a", a), ("b", b), ("a", a), ("b", b)):
            merge_distinct_batch(spark, target, batch, batch_id)
        got = sorted((tuple(r) for r in read_distinct(spark, target, a.schema).collect()), key=str)
        assert got == [(1, 3), (1, None), (2, 3)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_upsert_keeps_rows_without_ordering_value(spark):
    schema = "k long, v string, d int"
    target = tempfile.mkdtemp() + "/t"
    upsert_batch(spark, target, spark.createDataFrame([(1, "a", None), (2, "a", 5), (3, "a", None)], schema), ["k"], "d", 4)
    upsert_batch(spark, target, spark.createDataFrame([(1, "b", 1), (2, "b", None), (3, "b", None)], schema), ["k"], "d", 4)
    got = sorted(tuple(r) for r in read_latest(spark, target, schema).collect())
    assert got == [(1, "b", 1), (2, "a", 5), (3, "b", None)]


def test_changed_bucket_count_is_refused(spark):
    target = tempfile.mkdtemp() + "/t"
    rows = spark.createDataFrame([(1, 1)], "k long, d int")
    upsert_batch(spark, target, rows, ["k"], "d", buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        upsert_batch(spark, target, rows, ["k"], "d", buckets=8)
