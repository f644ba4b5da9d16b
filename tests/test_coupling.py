"""Bibliographic coupling with hot references equals brute-force pairing."""

from collections import defaultdict

import pytest

from scigraph.operators.citations import bibliographic_coupling
from scigraph.sources.tables import read_table


def brute(rows, k):
    sets = defaultdict(set)
    for p, r in rows:
        if r is not None:
            sets[p].add(r)
    out = []
    for p in sets:
        cands = [(len(sets[p] & sets[q]), q) for q in sets if q != p and len(sets[p] & sets[q]) >= 2]
        cands.sort(key=lambda t: (-t[0], t[1]))
        out += [(p, q, s, i + 1) for i, (s, q) in enumerate(cands[:k])]
    return sorted(out)


@pytest.mark.parametrize("hot_citers,max_hot_refs", [(10_000, 10), (3, 10), (3, 2), (1, 1)])
def test_matches_brute_force(spark, tiny, hot_citers, max_hot_refs):
    refs = read_table(spark, tiny, "paper_references")
    rows = [tuple(r) for r in refs.collect()]
    got = sorted(tuple(r) for r in bibliographic_coupling(refs, k=5, hot_citers=hot_citers,
                                                          max_hot_refs=max_hot_refs).collect())
    assert got == brute(rows, 5)


def test_ties_at_the_cut_with_landmarks(spark):
    # Made-up citations: papers 1..30 all cite landmarks 100 and 101, some also 102.
    rows = [(p, 100) for p in range(1, 31)] + [(p, 101) for p in range(1, 31)] + [(p, 102) for p in range(20, 31)]
    rows += [(5, 7), (9, 7), (5, 5), (5, None), (5, 100)]
    refs = spark.createDataFrame(rows, "paper_id long, paper_reference_id long")
    got = sorted(tuple(r) for r in bibliographic_coupling(refs, k=4, hot_citers=5, max_hot_refs=2).collect())
    assert got == brute(rows, 4)
