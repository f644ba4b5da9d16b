"""Data-quality operators: name forms, affiliation matching, duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scigraph.functions.text import with_folded


def author_name_variants(paa: DataFrame) -> DataFrame:
    """(author_id, raw_variants, folded_variants): distinct name forms before and after folding."""
    names = paa.select("author_id", "original_author").distinct()
    folded = with_folded(names, "original_author", "_folded")
    non_empty = F.when(F.col("_folded") != "", F.col("_folded"))
    return (folded.groupBy("author_id")
            .agg(F.count_distinct("original_author").alias("raw_variants"),
                 F.count_distinct(non_empty).alias("folded_variants")))


def affiliation_string_matching(paa: DataFrame, affiliations: DataFrame) -> DataFrame:
    """(original_affiliation, affiliation_id): raw strings whose fold equals an institution name."""
    raw = paa.where(F.col("original_affiliation").isNotNull()).select("original_affiliation").distinct()
    folded = with_folded(raw, "original_affiliation", "_folded").where(F.col("_folded") != "")
    return (folded.join(affiliations.select(F.col("normalized_name").alias("_folded"), "affiliation_id"),
                        "_folded")
            .select("original_affiliation", "affiliation_id"))


def duplicate_title_detection(papers: DataFrame) -> DataFrame:
    """(paper_id, group_id, group_size) for papers sharing a folded title and a year.

    Groups are found by aggregation on (folded title, year), never by pairing
    papers, so a very common title costs one row per paper.
    """
    titled = with_folded(papers.select("paper_id", "paper_title", "year"), "paper_title", "_t")
    titled = titled.where(F.col("_t").isNotNull() & (F.col("_t") != "")).select("paper_id", "_t", "year")
    groups = (titled.groupBy("_t", "year")
              .agg(F.min("paper_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    cond = (titled["_t"] == groups["_t"]) & titled["year"].eqNullSafe(groups["year"])
    return titled.join(groups, cond).select("paper_id", "group_id", "group_size")
