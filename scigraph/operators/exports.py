"""The graph in the forms that other systems load: triples and nested records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scigraph.operators.citations import citations
from scigraph.operators.pairs import join_spread


def knowledge_graph_triples(papers: DataFrame, authorships: DataFrame, refs: DataFrame, paper_fields: DataFrame,
                            children: DataFrame) -> DataFrame:
    """Distinct (subject_id, relation, object_id) of all links; links to nothing or to oneself are left out."""
    links = [
        (refs, "paper_id", "cites", "paper_reference_id"),
        (authorships, "paper_id", "written_by", "author_id"),
        (authorships, "author_id", "affiliated_with", "affiliation_id"),
        (paper_fields, "paper_id", "has_field", "field_of_study_id"),
        (papers, "paper_id", "published_in", "journal_id"),
        (papers, "paper_id", "published_in", "conference_series_id"),
        (children, "child_field_of_study_id", "child_of", "field_of_study_id"),
    ]
    rows = [table.select(F.col(subject).alias("subject_id"), F.lit(relation).alias("relation"), F.col(target).alias("object_id"))
            for table, subject, relation, target in links]
    # The comparison is null, and the row goes, when either end is.
    return reduce(DataFrame.unionByName, rows).where("subject_id <> object_id").distinct()


def _in_order(entry: Column) -> Column:
    return F.sort_array(F.collect_list(entry))


def paper_authors(authorships: DataFrame, affiliations: DataFrame) -> DataFrame:
    """(paper_id, authors): per position and author the first name in code point order, and the institutions by id."""
    names = affiliations.select("affiliation_id", "display_name")
    people = (join_spread(authorships.select("paper_id", "author_sequence_number", "author_id", "original_author", "affiliation_id"),
                          names, "affiliation_id", "left")
              .groupBy("paper_id", "author_sequence_number", "author_id")
              .agg(F.min("original_author").alias("name"),
                   F.sort_array(F.collect_set(F.when(F.col("display_name").isNotNull(), F.struct("affiliation_id", "display_name"))))
                   ["display_name"].alias("affiliations")))
    ordered = people.groupBy("paper_id").agg(_in_order(F.struct("author_sequence_number", "author_id", "name", "affiliations")).alias("a"))
    return ordered.select("paper_id", F.transform("a", lambda x: F.struct(x["author_id"].alias("author_id"), x["name"].alias("name"),
                                                                          x["affiliations"].alias("affiliations"))).alias("authors"))


def paper_field_names(paper_fields: DataFrame, fields: DataFrame) -> DataFrame:
    """(paper_id, fields): names of the linked fields, best score first, then by id; links without a score come last."""
    score = F.when(~F.isnan("score"), F.col("score"))
    links = paper_fields.groupBy("paper_id", "field_of_study_id").agg(F.max(score).alias("score"))
    named = join_spread(links, fields.select("field_of_study_id", "display_name"), "field_of_study_id")
    entry = F.struct(F.col("score").isNull().alias("unscored"), (-F.col("score")).alias("order"), "field_of_study_id", "display_name")
    return named.groupBy("paper_id").agg(_in_order(entry)["display_name"].alias("fields"))


def paper_records(papers: DataFrame, abstracts: DataFrame, authors: DataFrame, field_names: DataFrame, refs: DataFrame,
                  journals: DataFrame, series: DataFrame) -> DataFrame:
    """One nested record per paper; lists without entries are empty.

    ``venue`` is the journal's name, or else the conference series'.  ``references``
    holds the cited ids in ascending order, whether or not they have a record.
    """
    cited = citations(refs).groupBy("paper_id").agg(_in_order(F.col("paper_reference_id")).alias("references"))
    rows = papers.select("paper_id", F.col("original_title").alias("title"), "year", "journal_id", "conference_series_id")
    rows = join_spread(rows, journals.select("journal_id", F.col("display_name").alias("journal")), "journal_id", "left")
    rows = join_spread(rows, series.select("conference_series_id", F.col("display_name").alias("series")), "conference_series_id", "left")
    for part in (abstracts.select("paper_id", "abstract"), authors, field_names, cited):
        rows = rows.join(part, "paper_id", "left")
    return rows.select("paper_id", "title", "year", F.coalesce("journal", "series").alias("venue"), "abstract",
                       *[F.coalesce(c, F.array()).alias(c) for c in ("authors", "fields", "references")])
