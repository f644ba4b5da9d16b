"""Topic clusters of paper vectors and the fields that characterise them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scigraph.operators.similarity import _no_nan


def paper_topic_clusters(vectors: DataFrame, pfos: DataFrame, clusters: int | None = None,
                         main_fields: int = 5, max_iter: int = 20, seed: int = 7) -> DataFrame:
    """(paper_id, cluster_id, cluster_size, main_fields) for papers with a usable vector.

    Vectors of the most common length, free of NaN, are clustered with Spark ML
    k-means (about sqrt(n / 2) clusters unless given).  A cluster's main
    fields are the ``main_fields`` fields linked to most of its papers, ties
    by id, counted with one aggregation and a window limit.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    usable = vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & _no_nan(F.col("vector")))
    common = (usable.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("c"))
              .orderBy(F.desc("c"), F.desc("n")).first())
    if common is None:
        return usable.select(F.col("entity_id").alias("paper_id"), F.lit(0).alias("cluster_id"),
                             F.lit(0).cast("bigint").alias("cluster_size"),
                             F.array().cast("array<bigint>").alias("main_fields")).limit(0)
    points = usable.where(F.size("vector") == common["n"]).select(
        F.col("entity_id").alias("paper_id"), array_to_vector("vector").alias("features"))
    k = clusters or max(2, int(round(math.sqrt(common["c"] / 2))))
    k = min(k, common["c"])
    model = KMeans(k=k, seed=seed, maxIter=max_iter, predictionCol="cluster_id").fit(points)
    assigned = model.transform(points).select("paper_id", "cluster_id")
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    linked = (pfos.select("paper_id", "field_of_study_id").distinct()
              .join(assigned, "paper_id")
              .groupBy("cluster_id", "field_of_study_id").agg(F.count(F.lit(1)).alias("papers")))
    w = Window.partitionBy("cluster_id").orderBy(F.desc("papers"), F.asc("field_of_study_id"))
    tops = (linked.withColumn("r", F.row_number().over(w)).where(F.col("r") <= main_fields)
            .groupBy("cluster_id")
            .agg(F.sort_array(F.collect_list(F.struct("r", "field_of_study_id"))).alias("_t"))
            .select("cluster_id", F.transform("_t", lambda s: s["field_of_study_id"]).alias("main_fields")))
    return (assigned.join(sizes, "cluster_id").join(tops, "cluster_id", "left")
            .select("paper_id", "cluster_id", "cluster_size",
                    F.coalesce("main_fields", F.array().cast("array<bigint>")).alias("main_fields")))
