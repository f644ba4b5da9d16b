"""Records of works and authors put together from the link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scigraph.functions.text import with_folded
from scigraph.operators.citations import cited_counts
from scigraph.operators.pairs import join_spread
from scigraph.operators.quality import duplicate_title_detection


def work_ids(papers: DataFrame) -> DataFrame:
    """(paper_id, work_id): papers with one folded title and year are one work, named by its smallest id."""
    groups = duplicate_title_detection(papers).select("paper_id", "group_id")
    return (papers.select("paper_id").join(groups, "paper_id", "left")
            .select("paper_id", F.coalesce("group_id", "paper_id").alias("work_id")))


def with_work_ids(links: DataFrame, works: DataFrame, *columns: str) -> DataFrame:
    """``links`` with the paper ids in ``columns`` replaced by their works' ids, without repeated rows.

    Only ids that change are looked up; ids without a record stay.
    """
    changed = works.where("paper_id <> work_id")
    out = links
    for column in columns:
        out = (join_spread(out, changed.withColumnRenamed("paper_id", column), column, "left")
               .withColumn(column, F.coalesce("work_id", column)).drop("work_id"))
    return out.select(*links.columns).distinct()


def work_report(works: DataFrame, authorships: DataFrame, references: DataFrame, fields: DataFrame) -> DataFrame:
    """(work_id, records, authors, fields, citations, cited_works), all counts distinct, 0 where nothing is linked.

    The link tables hold work ids already.  A work's citations of itself don't count.
    """
    cites = references.where("paper_reference_id IS NOT NULL AND paper_reference_id <> paper_id").select("paper_id", "paper_reference_id").distinct()
    counts = [
        authorships.groupBy(F.col("paper_id").alias("work_id")).agg(F.count_distinct("author_id").alias("authors")),
        fields.groupBy(F.col("paper_id").alias("work_id")).agg(F.count_distinct("field_of_study_id").alias("fields")),
        cites.groupBy(F.col("paper_reference_id").alias("work_id")).agg(F.count("*").alias("citations")),
        cites.groupBy(F.col("paper_id").alias("work_id")).agg(F.count("*").alias("cited_works")),
    ]
    out = works.groupBy("work_id").agg(F.count("*").alias("records"))
    for table in counts:
        out = out.join(table, "work_id", "left")
    return out.na.fill(0)


def author_entities(paa: DataFrame, papers: DataFrame, refs: DataFrame) -> DataFrame:
    """(author_id, normalized_name, display_name, last_known_affiliation_id, paper_count, citation_count).

    The display name is the form found on most of the author's papers, ties to the first in code point order.
    The last affiliation comes from the latest dated paper, then the largest paper id, then the smallest
    affiliation id.  Citations are distinct citing papers per paper, summed.
    """
    forms = (paa.where("original_author IS NOT NULL").groupBy("author_id", "original_author")
             .agg(F.count_distinct("paper_id").alias("n")))
    forms = with_folded(forms, "original_author", "folded").where("folded <> ''")
    # The smallest of (-n, name) is the most frequent name, and the first of several.
    names = forms.groupBy("author_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "original_author", "folded")).alias("name"))
    per_paper = paa.groupBy("author_id", "paper_id").agg(F.min("affiliation_id").alias("affiliation_id"))
    facts = (per_paper.join(papers.select("paper_id", "year"), "paper_id", "left").join(cited_counts(refs), "paper_id", "left"))
    latest = F.when(F.col("affiliation_id").isNotNull(), F.struct(F.struct("year", "paper_id").alias("when"), "affiliation_id"))
    totals = facts.groupBy("author_id").agg(
        F.max(latest)["affiliation_id"].alias("last_known_affiliation_id"), F.count("*").alias("paper_count"),
        F.sum(F.coalesce("citations", F.lit(0))).cast("long").alias("citation_count"))
    return (totals.join(names, "author_id", "left")
            .select("author_id", F.col("name.folded").alias("normalized_name"), F.col("name.original_author").alias("display_name"),
                    "last_known_affiliation_id", "paper_count", "citation_count"))
