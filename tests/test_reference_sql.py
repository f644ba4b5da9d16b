"""Every query that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from compare import duckdb_rows, same_rows
from scigraph.operators.sql import available, reference_sql
from scigraph.plans import snapshot_jobs as jobs


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    cols, expected = duckdb_rows(root, reference_sql(name))
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).select(*cols).collect()]
    ok, msg = same_rows(got, expected, 6)
    assert ok, msg
