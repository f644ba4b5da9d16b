"""Chains and deep hierarchies come out whole."""

from pyspark.sql import functions as F

from scigraph.operators.components import connected_components
from scigraph.operators.fields import field_descendants


def test_chain_is_one_component(spark):
    chain = spark.range(2000).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    apart = spark.createDataFrame([(5000, 4000), (4000, 4000), (7000, None)], "u long, v long")
    found = dict(connected_components(chain.unionByName(apart)).collect())
    assert found == {**{i: 0 for i in range(2001)}, 4000: 4000, 5000: 4000}


def test_deep_hierarchy_is_complete(spark):
    depth = 70
    links = spark.range(depth).select(F.col("id").alias("field_of_study_id"), (F.col("id") + 1).alias("child_field_of_study_id"))
    found = field_descendants(links)
    assert found.count() == depth * (depth + 1) // 2
    assert found.agg(F.max("distance")).first()[0] == depth
