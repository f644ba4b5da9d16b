"""Small hand-built graphs with known answers, including odd rows."""

import pytest

from scigraph.operators import citations, fields, recommend, text


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def trend_tables(spark):
    papers = spark.createDataFrame([(1, "a", 2001), (2, "b", 2001), (3, "c", 2002), (4, "d", None), (5, "e", 2003)],
                                   "paper_id long, paper_title string, year int")
    links = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (3, 1), (1, 1)], "paper_id long, field_of_study_id long")
    fos = spark.createDataFrame([(1, "artificial intelligence", 0), (2, "x", 0), (3, "y", 1)],
                                "field_of_study_id long, normalized_name string, level int")
    return papers, links, fos


def test_trend_example(spark):
    papers, links, fos = trend_tables(spark)
    name = "artificial intelligence"
    assert rows(fields.papers_in_field(papers, links, fos, name), "paper_id") == [(1,), (3,)]
    assert rows(fields.field_papers_per_year(papers, links, fos, name), "year", "papers") == [(2001, 1), (2002, 1)]
    trend = fields.field_trend(papers, links, fos, name).select("year", "all_papers", "field_papers").collect()
    assert sorted(map(tuple, trend), key=str) == sorted([(None, 1, 0), (2001, 2, 1), (2002, 1, 1), (2003, 1, 0)], key=str)
    bounded = rows(fields.field_trend(papers, links, fos, name, 2001, 2002), "year", "all_papers", "field_papers")
    assert bounded == [(2001, 2, 1), (2002, 1, 1)]


ENTITY_ROWS = [(1, "conference", "AACgQAAAQEAAAIBA"), (2, "conference", "AACgQAAAgEAAAEBA"),
               (3, "journal", "AAAAQAAAAAAAAABA"), (4, "journal", "AACgQAAAQMAAAIDA"),
               (5, "journal", "AAAAAAAAAAAAAAAA"), (6, "journal", "AAAgQQAAQEAAAIBA"),
               (7, "journal", "AACAPwAAwH8AAAAA"), (8, "journal", "AACAPwAAgD8="), (9, "journal", "@@@")]


def test_cocitation_example(spark):
    data = [(1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (3, 20), (3, 30), (4, 10), (4, 20), (4, 40), (4, 40)]
    refs = spark.createDataFrame(data, "paper_id long, paper_reference_id long")
    papers = spark.createDataFrame([(i, f"t{i}") for i in (10, 20, 30, 40)], "paper_id long, paper_title string")
    assert rows(citations.cocitation_counts(refs), "reference_id", "co_reference_id", "score") == \
        [(10, 20, 3), (10, 30, 1), (10, 40, 1), (20, 30, 2), (20, 40, 1)]
    top = citations.top_cocited_pairs(refs, 3).orderBy("rank").collect()
    assert [(r.reference_id, r.co_reference_id, r.score) for r in top] == [(10, 20, 3), (20, 30, 2), (10, 30, 1)]
    by = recommend.recommend_by_cocitation(refs, papers, 20).collect()
    assert [(r.paper_id, r.score) for r in by] == [(10, 3), (30, 2), (40, 1)]
    capped = recommend.recommend_by_cocitation_capped(refs, papers, 20, pair_limit=2).collect()
    assert [(r.paper_id, r.score) for r in capped] == [(30, 2)]
    assert recommend.recommend_by_cocitation_capped(refs, papers, 40).count() == 0


def test_text_example(spark):
    docs = spark.createDataFrame([(1, "graph mining"), (2, "graph learning"), (3, "deep learning")],
                                 "paper_id long, abstract string")
    concepts = spark.createDataFrame([(100, "deep learning"), (200, "graph mining")],
                                     "field_of_study_id long, display_name string")
    model = text.TfIdfModel(docs)
    pairs = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "paper_id1 long, paper_id2 long")
    got = rows(text.text_similarity(model, pairs), "paper_id2", "score")
    assert got == [(1, 1.0), (2, 0.428046), (3, 0.0)]
    cpairs = spark.createDataFrame([(3, 100), (1, 100)], "paper_id long, field_of_study_id long")
    assert rows(text.text_concept_similarity(model, concepts, cpairs), "paper_id", "score") == [(1, 0.0), (3, 1.0)]
    labels = text.label_concepts(model, concepts)
    assert rows(labels.where("paper_id = 1"), "field_of_study_id", "score") == [(200, 1.0)]
    assert rows(labels.where("paper_id = 2"), "field_of_study_id", "score", "rank") == \
        [(100, 0.428046, 1), (200, 0.428046, 2)]


def test_field_hierarchy(spark):
    children = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4), (4, 4), (2, 3)],
                                     "field_of_study_id long, child_field_of_study_id long")
    got = rows(fields.field_descendants(children), "ancestor_id", "descendant_id", "distance")
    assert got == [(1, 2, 1), (1, 3, 1), (1, 4, 2), (2, 3, 1), (2, 4, 2), (3, 4, 1)]


def test_clean_references_partitions_rows(spark):
    refs = spark.createDataFrame([(1, 2), (1, 2), (1, 1), (1, None), (1, 9), (2, 1)],
                                 "paper_id long, paper_reference_id long")
    papers = spark.createDataFrame([(1,), (2,)], "paper_id long")
    kept, dropped = citations.clean_references(refs, papers)
    assert rows(kept, "paper_id", "paper_reference_id") == [(1, 2), (2, 1)]
    assert sorted(r.reason for r in dropped.collect()) == ["dangling", "null", "repeat", "self"]
    assert kept.count() + dropped.count() == refs.count()


def test_clean_references_takes_parts_of_bounded_size(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(citations, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(citations, "cut_lineage", lambda df: seen.append(df) or df)
    papers = spark.range(1000).withColumnRenamed("id", "paper_id")
    refs = papers.selectExpr("paper_id", "0L AS paper_reference_id")
    kept, dropped = citations.clean_references(refs, papers)
    assert kept.count() == 999 and [tuple(r) for r in dropped.collect()] == [(0, 0, "self")]
    # Citations are never sorted or gathered by the paper they cite, here the same for all.
    assert seen and seen[0].rdd.getNumPartitions() == 21
    assert "SortMergeJoin" not in seen[0]._jdf.queryExecution().executedPlan().toString()


def test_h_index(spark):
    refs = spark.createDataFrame([(c, p) for p, n in ((1, 3), (2, 2), (3, 1)) for c in range(10, 10 + n)],
                                 "paper_id long, paper_reference_id long")
    paa = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (3, 8)], "paper_id long, author_id long")
    assert rows(citations.author_h_index(refs, paa), "author_id", "total_citations", "h_index") == [(7, 6, 2), (8, 1, 1)]
