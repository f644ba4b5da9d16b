"""Author disambiguation: which author ids are one person, and which ids look like several.

Author ids are grouped into persons when they share a name key (first
initial and family name, from folded name forms) and an affiliation or a
co-author.  Every (name key, evidence) group links its members to its
smallest id, and persons are the connected components of those links, so
no block of equal names is ever expanded into pairs.  An id whose name forms
give several family names is flagged as possibly covering several people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scigraph.functions.text import name_key
from scigraph.operators.collaboration import coauthor_pairs, component_labels, star_edges


def author_name_keys(paa: DataFrame) -> DataFrame:
    """(author_id, name_key, family_names): the author's most used key and its distinct families."""
    raw = paa.where(F.col("original_author").isNotNull()).select("author_id", "original_author")
    keys = (raw.select("original_author").distinct()
            .withColumn("name_key", name_key(F.col("original_author")))
            .where(F.col("name_key").isNotNull()))
    used = (raw.join(keys, "original_author")
            .groupBy("author_id", "name_key").agg(F.count(F.lit(1)).alias("uses")))
    w = Window.partitionBy("author_id").orderBy(F.desc("uses"), F.asc("name_key"))
    families = used.groupBy("author_id").agg(
        F.count_distinct(F.element_at(F.split("name_key", " "), -1)).alias("family_names"))
    top = used.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("author_id", "name_key")
    return top.join(families, "author_id")


def author_disambiguation(paa: DataFrame) -> DataFrame:
    """(author_id, person_id, name_key, person_size, name_conflict) for authors with a usable name."""
    keys = author_name_keys(paa)
    key_of = keys.select("author_id", "name_key")
    by_affiliation = (paa.where(F.col("affiliation_id").isNotNull())
                      .select("author_id", F.concat(F.lit("a"), F.col("affiliation_id").cast("string"))
                              .alias("evidence")).distinct())
    pairs = coauthor_pairs(paa)
    by_coauthor = (pairs.select(F.col("author_lo").alias("author_id"), F.col("author_hi").alias("other"))
                   .union(pairs.select(F.col("author_hi").alias("author_id"), F.col("author_lo").alias("other")))
                   .select("author_id", F.concat(F.lit("c"), F.col("other").cast("string")).alias("evidence")))
    evidence = (by_affiliation.unionByName(by_coauthor).join(key_of, "author_id")
                .select(F.concat_ws("|", "name_key", "evidence").alias("group"), "author_id"))
    links = star_edges(evidence, "group", "author_id")
    labels = component_labels(keys.select(F.col("author_id").alias("id")), links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("person_size"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias("author_id"), F.col("label").alias("person_id"), "person_size")
            .join(keys, "author_id")
            .select("author_id", "person_id", "name_key", "person_size",
                    (F.col("family_names") > 1).alias("name_conflict")))
