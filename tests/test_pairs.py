"""The pair generator gives the same pairs whether or not hot groups are salted."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from scigraph.operators import text
from scigraph.operators.pairs import join_spread, member_pairs


def brute(rows, relation):
    groups = {}
    for g, m in rows:
        groups.setdefault(g, []).append(m)
    ops = {"<": lambda a, b: a < b, ">": lambda a, b: a > b, "!=": lambda a, b: a != b}
    return Counter((a, b) for ms in groups.values() for a, b in product(ms, ms) if ops[relation](a, b))


@pytest.mark.parametrize("relation", ["<", ">", "!="])
@pytest.mark.parametrize("hot_rows", [2, 5, 10_000])
def test_salted_pairs_equal_plain_pairs(spark, relation, hot_rows):
    # One hot group of 40 members with a repeated row, small groups, and a lone member.
    rows = [(1, m) for m in range(40)] + [(1, 7)] + [(2, 1), (2, 2), (2, 2), (3, 9)]
    df = spark.createDataFrame(rows, "g long, m long")
    got = Counter(tuple(r) for r in member_pairs(df, "g", "m", relation=relation, hot_rows=hot_rows,
                                                 max_salts=8).collect())
    assert got == brute(rows, relation)


def test_no_task_holds_a_hot_key(spark):
    """One key has nine tenths of all rows; without broadcasts it must reach every partition."""
    rows = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS k")
    table = spark.range(-1, 20_000).selectExpr("id AS k", "id * 2 AS v", "id AS extra").where("k % 20 <> 0")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = join_spread(rows, table, "k", "left")
        shares = joined.where("k = -1").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r[1] for r in shares) == 18_000 and max(r[1] for r in shares) < 9_000
        want = rows.join(table, "k", "left").select("k", "id", "v", "extra")
        got = joined.select("k", "id", "v", "extra")
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_common_terms_are_split(spark):
    """Every join of texts on a term that most of them have is split into sub-keys."""
    docs = spark.createDataFrame([(i, f"theory of w{i}") for i in range(50)], "paper_id long, abstract string")
    fields = spark.createDataFrame([(7, "Theory")], "field_of_study_id long, display_name string")
    model = text.TfIdfModel(docs)
    pairs = spark.createDataFrame([(1, 2)], "paper_id1 long, paper_id2 long")
    links = spark.createDataFrame([(1, 7)], "paper_id long, field_of_study_id long")
    for scored in (text.label_concepts(model, fields), text.text_similarity(model, pairs), text.text_concept_similarity(model, fields, links)):
        plan = scored._jdf.queryExecution().analyzed().toString()
        joins = re.findall(r"Join \w+, (.*term.*)", plan)
        # A join on terms is either the split one or the one that copies a term's row to its sub-keys.
        assert joins and 2 * sum("_part" in j for j in joins) == len(joins)
    model.release()
