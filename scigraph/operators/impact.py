"""How much journals, institutions and single papers are cited, made comparable.

Citations are distinct pairs of papers, as in ``citations``.  Counts are taken
per cited paper and year before anything is joined to them, so a landmark paper
has a few hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scigraph.operators.citations import citation_counts, citations
from scigraph.operators.pairs import join_spread


def journal_impact(journals: DataFrame, papers: DataFrame, refs: DataFrame) -> DataFrame:
    """(journal_id, year, papers, citations, impact) for every journal and year with papers in the two years before.

    ``citations`` are those that papers of the year give to the journal's papers
    of the two preceding years; ``impact`` divides them by the number of these
    papers.  Years in which no paper at all appeared have no row.
    """
    dated = papers.where("year IS NOT NULL")
    own = dated.join(journals.select("journal_id"), "journal_id", "left_semi").select("paper_id", "journal_id", F.col("year").alias("published"))
    counted = own.select("journal_id", F.explode(F.array(F.col("published") + 1, F.col("published") + 2)).alias("year"))
    recent = (counted.groupBy("journal_id", "year").agg(F.count("*").alias("papers"))
              .join(dated.select("year").distinct(), "year", "left_semi"))
    received = (citations(refs).join(dated.select("paper_id", "year"), "paper_id")
                .groupBy(F.col("paper_reference_id").alias("paper_id"), "year").agg(F.count("*").alias("n")))
    cited = (received.join(own, "paper_id").where("year - published IN (1, 2)")
             .groupBy("journal_id", "year").agg(F.sum("n").alias("citations")))
    return (recent.join(cited, ["journal_id", "year"], "left").na.fill(0, ["citations"])
            .select("journal_id", "year", "papers", "citations", (F.col("citations") / F.col("papers")).alias("impact")))


def paper_scores(papers: DataFrame, refs: DataFrame, paper_fields: DataFrame, fields: DataFrame) -> DataFrame:
    """(paper_id, score): citations relative to the mean of all papers of the same year and top-level field.

    Papers with several top-level fields get the mean over them.  Fields whose
    papers of that year were never cited are left out; papers without a year or
    without a field that counts have no row.
    """
    top = fields.where("level = 0").select("field_of_study_id")
    links = paper_fields.select("paper_id", "field_of_study_id").join(top, "field_of_study_id", "left_semi").distinct()
    cited = citation_counts(refs, papers).join(papers.where("year IS NOT NULL").select("paper_id", "year"), "paper_id").join(links, "paper_id")
    usual = cited.groupBy("field_of_study_id", "year").agg(F.avg("citations").alias("expected")).where("expected > 0")
    return (join_spread(cited, usual, ["field_of_study_id", "year"])
            .groupBy("paper_id").agg(F.avg(F.col("citations") / F.col("expected")).alias("score")))


def institution_impact(affiliations: DataFrame, authorships: DataFrame, scores: DataFrame) -> DataFrame:
    """(affiliation_id, papers, impact) for every institution: its papers with a score, and their mean score.

    A paper counts once and in full for each of its institutions.
    """
    listed = authorships.where("affiliation_id IS NOT NULL").select("affiliation_id", "paper_id").distinct()
    found = (listed.join(scores, "paper_id").groupBy("affiliation_id")
             .agg(F.count("*").alias("papers"), F.avg("score").alias("impact")))
    return (affiliations.select("affiliation_id").join(found, "affiliation_id", "left")
            .select("affiliation_id", F.coalesce("papers", F.lit(0)).cast("long").alias("papers"), "impact"))


def citing_sentences(refs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Distinct (paper_id, paper_reference_id, citation_context) of known citations, texts unchanged.

    Null texts, empty ones and those of spaces alone are left out.
    """
    return (contexts.where("trim(citation_context) <> ''")
            .select("paper_id", "paper_reference_id", "citation_context").distinct()
            .join(citations(refs), ["paper_id", "paper_reference_id"], "left_semi"))


def citation_context_counts(papers: DataFrame, refs: DataFrame, sentences: DataFrame) -> DataFrame:
    """(paper_id, citations, citations_with_context, contexts) for every paper, from its ``citing_sentences``."""
    pair = ["paper_id", "paper_reference_id"]
    found = (citations(refs).join(sentences.groupBy(*pair).agg(F.count("*").alias("n")), pair, "left")
             .groupBy(F.col("paper_reference_id").alias("paper_id"))
             .agg(F.count("*").alias("citations"), F.count("n").alias("citations_with_context"), F.sum("n").alias("contexts")))
    return papers.select("paper_id").join(found, "paper_id", "left").na.fill(0, found.columns[1:])
