"""Connected components of a graph given as an edge list.

Rounds alternate two steps.  The large-star step links every larger neighbour of
a node to the smallest member of its neighbourhood, the small-star step does the
same for the node and its smaller neighbours.  Both keep the components and move
all nodes towards the smallest id of their component; O(log^2 n) rounds suffice
whatever the diameter, so long chains end as quickly as dense groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scigraph.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest node.

    ``edges`` has two bigint columns, in any order and direction.  Nulls and
    loops are dropped; nodes without an edge to another node do not appear.
    Every round is written to the checkpoint folder.
    """
    a, b = edges.columns[:2]
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    links = cut_lineage(links)
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        links = cut_lineage(small)
        # The links are stable once every component is a star around its smallest node.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
