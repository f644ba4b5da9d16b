"""Exported records and triples on rows made up for the tests."""

from scigraph.operators import exports, impact
from scigraph.plans import snapshot_jobs as jobs


def test_records_carry_the_rebuilt_abstracts(spark, odd):
    records = jobs.paper_records(spark, odd)
    got = {r["paper_id"]: r["abstract"] for r in records.where("abstract IS NOT NULL").collect()}
    known = {r[0] for r in jobs.scan_graph_table(spark, odd).select("paper_id").collect()}
    expected = {r["paper_id"]: r["abstract"] for r in jobs.abstract_text(spark, odd).collect() if r["paper_id"] in known}
    assert got == expected and expected


def test_a_second_export_replaces_the_first(spark, tiny, tmp_path):
    first = jobs.knowledge_graph_triples(spark, tiny, str(tmp_path / "t")).count()
    assert jobs.knowledge_graph_triples(spark, tiny, str(tmp_path / "t")).count() == first > 0


def test_fields_without_a_score_come_last(spark):
    links = spark.createDataFrame([(1, 10, None), (1, 11, float("nan")), (1, 12, -0.5), (1, 13, 0.5), (1, 13, 0.1), (1, 14, 0.5), (1, 99, 9.0)],
                                  "paper_id long, field_of_study_id long, score float")
    names = spark.createDataFrame([(i, f"f{i}") for i in range(10, 15)], "field_of_study_id long, display_name string")
    assert exports.paper_field_names(links, names).first()["fields"] == ["f13", "f14", "f12", "f10", "f11"]


def test_sentences_count_only_with_a_known_citation(spark):
    refs = spark.createDataFrame([(1, 2), (1, 2), (3, 2), (2, 2), (4, None)], "paper_id long, paper_reference_id long")
    texts = spark.createDataFrame([(1, 2, "as in"), (1, 2, "as in"), (1, 2, "As in"), (3, 2, "  "), (3, 2, None), (2, 2, "own"), (5, 2, "unknown")],
                                  "paper_id long, paper_reference_id long, citation_context string")
    papers = spark.createDataFrame([(1,), (2,)], "paper_id long")
    found = impact.citation_context_counts(papers, refs, impact.citing_sentences(refs, texts))
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0, 0), (2, 2, 1, 2)]
