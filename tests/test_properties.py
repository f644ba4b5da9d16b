"""Laws the queries promise, checked on small generated graphs."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scigraph.operators import citations

rows = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 9)), min_size=1, max_size=30)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_cocitation_total(spark, data):
    refs = spark.createDataFrame(data, "paper_id long, paper_reference_id long")
    sets = defaultdict(set)
    for p, r in data:
        sets[p].add(r)
    expected = sum(len(s) * (len(s) - 1) // 2 for s in sets.values())
    got = citations.cocitation_counts(refs).groupBy().sum("score").first()[0] or 0
    assert got == expected
