"""Whole releases of the graph: loading a text dump, comparing two releases, cutting out a part.

Every function writes its tables under a folder the caller names, each replacing an earlier write,
and reads its figures from what it stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scigraph.operators.fields import papers_in_field
from scigraph.plans.storage import replace_table
from scigraph.sources.tables import SNAPSHOT_SCHEMAS, Snapshot, read_dump_as_snapshot, read_table, table_path


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """(table_name, column_name, rows, filled, distinct_values) for every column; NaN equals NaN."""
    totals = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"filled_{c}") for c in table.columns],
                       *[F.count_distinct(c).alias(f"distinct_{c}") for c in table.columns])
    figures = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"filled_{c}").alias("filled"),
                                 F.col(f"distinct_{c}").alias("distinct_values")) for c in table.columns])
    return (totals.select("rows", F.explode(figures).alias("c"))
            .select(F.lit(name).alias("table_name"), "c.column_name", "rows", "c.filled", "c.distinct_values"))


def load_dump(spark: SparkSession, dump: str, out: str) -> DataFrame:
    """Store a headerless tab-separated dump as the typed tables of a snapshot; returns their column profile.

    ``out`` can then be read as the root of a snapshot.
    """
    profiles = []
    for name in SNAPSHOT_SCHEMAS:
        replace_table(read_dump_as_snapshot(spark, dump, name), table_path(out, name))
        profiles.append(column_profile(name, read_table(spark, out, name)))
    return reduce(DataFrame.unionByName, profiles)


def release_changes(spark: SparkSession, earlier: str, later: str, out: str) -> DataFrame:
    """(table_name, added_rows, removed_rows, kept_rows) between two releases, rows compared whole.

    NULL equals NULL and NaN equals NaN; repeated rows count once, and a changed record is one removed and
    one added row.  Each table's added and removed rows are written under ``out``, by change.  Kept rows
    leave an empty mark there, so that one pass over the two releases gives rows and figures.
    """
    reports = []
    for name in SNAPSHOT_SCHEMAS:
        old, new = (read_table(spark, root, name) for root in (earlier, later))
        both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
        rows = both.groupBy(*old.columns).agg(F.min("_new").alias("_all_new"), F.max("_new").alias("_any_new"))
        change = F.when(F.col("_all_new"), "added").when(F.col("_any_new"), "kept").otherwise("removed")
        marked = rows.withColumn("change", change)
        replace_table(marked.select("change", *[F.when(F.col("change") != "kept", F.col(c)).alias(c) for c in old.columns]),
                      f"{out}/{name}")
        stored = spark.read.schema(f"change string, {SNAPSHOT_SCHEMAS[name]}").parquet(f"{out}/{name}")
        reports.append(stored.agg(*[F.count_if(F.col("change") == c).alias(f"{c}_rows") for c in ("added", "removed", "kept")])
                       .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def cut_conference_subgraph(spark: SparkSession, root: str, field: str, out: str) -> DataFrame:
    """Store the conference papers of a named field, with all that belongs to them, as a snapshot of its own.

    Papers are those linked to a field of that name that appeared in a conference series.  Link tables keep
    the rows about them, citations only between them; reference tables keep what these rows name.  Rows are
    unchanged and repeats stay, so cutting the result again changes nothing.  Returns (table_name, rows).
    """
    t = Snapshot(spark, root)

    def store(name: str, rows: DataFrame) -> DataFrame:
        replace_table(rows.select(*t.table(name).columns), table_path(out, name))
        return read_table(spark, out, name)

    def keep(name: str, ids: DataFrame, *columns: str) -> DataFrame:
        """Rows of a table whose ``columns`` all hold one of ``ids``."""
        rows = t.table(name)
        for column in columns:
            rows = rows.join(ids.toDF(column), column, "left_semi")
        return store(name, rows)

    in_field = papers_in_field(t.papers, t.paper_fields_of_study, t.fields_of_study, field).select("paper_id")
    papers = store("papers", t.papers.where("conference_series_id IS NOT NULL").join(in_field, "paper_id", "left_semi"))
    ids = papers.select("paper_id")
    authorships = keep("paper_author_affiliations", ids, "paper_id")
    linked = keep("paper_fields_of_study", ids, "paper_id")
    keep("paper_abstracts", ids, "paper_id")
    keep("paper_embeddings", ids, "entity_id")
    keep("paper_references", ids, "paper_id", "paper_reference_id")
    keep("paper_citation_contexts", ids, "paper_id", "paper_reference_id")
    named = {
        "affiliations": authorships.select("affiliation_id"),
        "journals": papers.select("journal_id"),
        "conference_series": papers.select("conference_series_id"),
        "fields_of_study": linked.select("field_of_study_id"),
    }
    kinds = {"affiliations": "Affiliation", "journals": "Journal", "conference_series": "ConferenceSeries", "fields_of_study": "FieldOfStudy"}
    kept = {name: keep(name, used, used.columns[0]).select(F.col(used.columns[0]).alias("entity_id"), F.lit(kinds[name]).alias("entity_type"))
            for name, used in named.items()}
    keep("field_of_study_children", kept["fields_of_study"].select("entity_id"), "field_of_study_id", "child_field_of_study_id")
    entities = reduce(DataFrame.unionByName, kept.values())
    store("entity_embeddings", t.entity_embeddings.join(entities, ["entity_id", "entity_type"], "left_semi"))
    return reduce(DataFrame.unionByName, [
        read_table(spark, out, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in SNAPSHOT_SCHEMAS])
