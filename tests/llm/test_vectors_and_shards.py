"""Exact search and exact shard sizes, with null, odd and repeated rows."""

import math
import random
from collections import Counter, defaultdict

from scigraph.llm import sharding, vector_search


def test_search_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, []), (304, [math.nan] * 8), (305, [None] * 8),
             (306, [math.inf] * 8), (350, [0.5, 0.5]), (351, [0.5, -0.5]), (400, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k_inner_product(table, table.where("vec_id % 50 = 0"), 5, block=64, pivots=6).collect()
    valid = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q, x in valid.items():
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in valid.items() if i != q and len(x) == len(y))
            want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], start=1)}
    assert {tuple(r) for r in found} == want


def test_shards_are_exact(spark):
    rows = [(i % 90, "x" if i % 3 else None) for i in range(203)]
    table = spark.createDataFrame(rows, "doc_id long, slot string")
    found = sharding.shuffle_into_shards(table.withColumnRenamed("slot", "text"), 8, rows_per_task=20).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [25] * 5 + [26] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    assert sharding.shuffle_into_shards(table.limit(0), 8).count() == 0


def test_matrix_has_exact_sums():
    sizes = [7, 0, 13, 5]
    for most in (8, 900_000_000):
        matrix = sharding.communication_matrix(sizes, 4, seed=3, most=most)
        assert [sum(row) for row in matrix] == sizes
        assert sorted(map(sum, zip(*matrix))) == [6, 6, 6, 7]
