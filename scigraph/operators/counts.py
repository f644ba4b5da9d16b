"""Whole-snapshot reports: table sizes, venues, link integrity, title terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scigraph.functions.text import terms


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every named table; every stored row counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def venues(conference_series: DataFrame, journals: DataFrame) -> DataFrame:
    """(venue_id, normalized_name, display_name): conference series, then journals, all rows kept."""
    return (conference_series.select(F.col("conference_series_id").alias("venue_id"),
                                     "normalized_name", "display_name")
            .unionByName(journals.select(F.col("journal_id").alias("venue_id"),
                                         "normalized_name", "display_name")))


def venue_output_per_year(papers: DataFrame, journals: DataFrame,
                          conference_series: DataFrame) -> DataFrame:
    """(venue_id, venue_type, display_name, year, papers) per journal and conference series."""
    placed = (papers.select("year", F.explode(F.array(
        F.struct(F.col("journal_id").alias("venue_id"), F.lit("journal").alias("venue_type")),
        F.struct(F.col("conference_series_id").alias("venue_id"), F.lit("conference").alias("venue_type")),
    )).alias("v")).select("v.venue_id", "v.venue_type", "year")
        .where(F.col("venue_id").isNotNull()))
    counts = placed.groupBy("venue_id", "venue_type", "year").agg(F.count(F.lit(1)).alias("papers"))
    names = (journals.select(F.col("journal_id").alias("venue_id"), F.lit("journal").alias("venue_type"),
                             "display_name")
             .unionByName(conference_series.select(F.col("conference_series_id").alias("venue_id"),
                                                   F.lit("conference").alias("venue_type"),
                                                   "display_name")))
    return (counts.join(names, ["venue_id", "venue_type"], "left")
            .select("venue_id", "venue_type", "display_name", "year", "papers"))


def link_integrity_report(t) -> DataFrame:
    """(table_name, column_name, checked_rows, orphan_rows, orphan_ids) for 13 link columns.

    All child columns are stacked into one (parent, value) table and checked
    with a single join against the stacked parent keys, so each table is
    scanned once and the whole report needs one shuffle join.
    ``t`` gives the snapshot tables by attribute.
    """
    checks = [
        ("papers", "journal_id", t.papers, "journals"),
        ("papers", "conference_series_id", t.papers, "conference_series"),
        ("paper_author_affiliations", "paper_id", t.paper_author_affiliations, "papers"),
        ("paper_references", "paper_id", t.paper_references, "papers"),
        ("paper_fields_of_study", "paper_id", t.paper_fields_of_study, "papers"),
        ("paper_abstracts", "paper_id", t.paper_abstracts, "papers"),
        ("paper_references", "paper_reference_id", t.paper_references, "papers"),
        ("paper_embeddings", "entity_id", t.paper_embeddings, "papers"),
        ("paper_author_affiliations", "affiliation_id", t.paper_author_affiliations, "affiliations"),
        ("paper_fields_of_study", "field_of_study_id", t.paper_fields_of_study, "fields_of_study"),
        ("field_of_study_children", "field_of_study_id", t.field_of_study_children, "fields_of_study"),
        ("field_of_study_children", "child_field_of_study_id", t.field_of_study_children,
         "fields_of_study"),
        ("entity_embeddings", "entity_id", t.entity_embeddings, "entities"),
    ]
    children = reduce(DataFrame.unionByName, [
        df.where(F.col(col).isNotNull())
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit(parent).alias("parent"), F.col(col).alias("value"))
        for table, col, df, parent in checks])
    keys = {
        "papers": [t.papers.select(F.col("paper_id").alias("value"))],
        "journals": [t.journals.select(F.col("journal_id").alias("value"))],
        "conference_series": [t.conference_series.select(F.col("conference_series_id").alias("value"))],
        "affiliations": [t.affiliations.select(F.col("affiliation_id").alias("value"))],
        "fields_of_study": [t.fields_of_study.select(F.col("field_of_study_id").alias("value"))],
    }
    keys["entities"] = (keys["affiliations"] + keys["journals"] + keys["conference_series"]
                        + keys["fields_of_study"])
    parents = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("parent"), "value") for name, dfs in keys.items() for df in dfs
    ]).distinct().withColumn("_known", F.lit(True))
    joined = children.join(parents, ["parent", "value"], "left")
    orphan = F.col("_known").isNull()
    return (joined.groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("checked_rows"),
                 F.count_if(orphan).alias("orphan_rows"),
                 F.count_distinct(F.when(orphan, F.col("value"))).alias("orphan_ids")))


def title_term_trends(papers: DataFrame) -> DataFrame:
    """(term, year, papers): papers per year whose title contains the term."""
    return (papers.select("year", F.explode(F.array_distinct(terms(F.col("paper_title")))).alias("term"))
            .groupBy("term", "year").agg(F.count(F.lit(1)).alias("papers"))
            .select("term", "year", "papers"))
