"""Stored results of several runs over one snapshot."""

import os

import pytest

from scigraph.plans import snapshot_jobs as jobs
from scigraph.plans.storage import newest_complete


def test_last_finished_run_counts(spark, tmp_path):
    folder = str(tmp_path)
    assert newest_complete(spark, f"{folder}/none", "report") is None
    for at, run in enumerate(["b", "a", "c"]):
        spark.range(at + 1).write.parquet(f"{folder}/{run}/report")
        os.utime(f"{folder}/{run}/report/_SUCCESS", (1000 + at, 1000 + at))
    os.remove(f"{folder}/c/report/_SUCCESS")  # a run that broke off
    assert spark.read.parquet(newest_complete(spark, folder, "report")).count() == 2


def test_reports_can_be_read_later(spark, tiny):
    with pytest.raises(ValueError):
        jobs.latest_output(spark, tiny, "no_such_report")
    stored = jobs.graph_statistics_report(spark, tiny)
    again = jobs.graph_statistics_report(spark, tiny)
    latest = jobs.latest_output(spark, tiny, "graph_statistics_report")
    assert sorted(latest.collect()) == sorted(again.collect()) and stored.columns == latest.columns
