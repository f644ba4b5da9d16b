"""Search by words and concepts.  Texts, questions and concepts are made up for the test."""

import math
import re

import pytest

from scigraph.operators import search as search_module
from scigraph.operators.search import build_search_index, search

TEXTS = [
    (1, "Notes on graph theory and its history"), (2, "Trees and forests: an essay on spanning trees"), (3, "A cook book"),
    (4, "Mathematics for everybody"), (5, None), (6, ""), (7, "Graph THEORY, graph theory!"), (8, "theory of a graph"), (9, "history history history"),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    fields = spark.createDataFrame([(10, "Mathematics", "mathematics"), (11, "Graph theory", "graph theory"), (12, "Spanning trees", "spanning trees"),
                                    (13, "Cook-book", "cook book")], "field_of_study_id long, display_name string, normalized_name string")
    children = spark.createDataFrame([(10, 11), (11, 12), (11, 11)], "field_of_study_id long, child_field_of_study_id long")
    path = str(tmp_path_factory.mktemp("index"))
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    for _ in range(2):
        build_search_index(docs, fields, children, path)
    return path


def test_concepts_widen_a_question(spark, index):
    found = {r["doc_id"]: r for r in search(spark, index, "mathematics").collect()}
    # Only text 4 has the word; the others are on narrower concepts, the nearer ones first.
    assert set(found) == {1, 2, 4, 7} and found[4]["rank"] == 1
    assert found[1]["word_score"] == 0 and found[1]["concept_score"] > 0
    found = [r["doc_id"] for r in search(spark, index, "What is graph theory?").collect()]
    assert found[0] == 7 and found.index(1) < found.index(8) and {2, 4} <= set(found) and 3 not in found


def test_word_scores(spark, index):
    texts = {i: re.findall(r"\w+", (t or "").lower()) for i, t in TEXTS if t}
    mean = sum(map(len, texts.values())) / len(texts)
    df = sum("history" in t for t in texts.values())
    want = {i: math.log(1 + (len(texts) - df + 0.5) / (df + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(t) / mean))
            for i, t in texts.items() if (n := t.count("history"))}
    got = {r["doc_id"]: r["word_score"] for r in search(spark, index, "History").collect()}
    assert got == pytest.approx(want)


def test_nothing_to_find(spark, index, tmp_path):
    assert search(spark, index, "unheard").count() == search(spark, index, "").count() == 0
    assert [r["rank"] for r in search(spark, index, "theory", k=2).collect()] == [1, 2]
    none = spark.createDataFrame([], "doc_id long, text string")
    fields = spark.createDataFrame([], "field_of_study_id long, display_name string, normalized_name string")
    build_search_index(none, fields, spark.createDataFrame([], "field_of_study_id long, child_field_of_study_id long"), str(tmp_path))
    assert search(spark, str(tmp_path), "anything").count() == 0


def test_only_words_that_begin_a_name_are_looked_up(spark):
    phrases = spark.createDataFrame([("graph", 1, 10), ("graph theory", 2, 11), ("theory of sets", 3, 12)],
                                    "phrase string, length int, field_of_study_id long")
    texts = [(1, "a graph theory of sets".split()), (2, "sets of theory".split()), (3, ["graph"]), (4, [])]
    words = spark.createDataFrame([(i, len(t), t) for i, t in texts], "doc_id long, words int, list array<string>")
    found = search_module._named_concepts(words, phrases)
    assert sorted(map(tuple, found.collect())) == [(1, 5, 10), (1, 5, 11), (1, 5, 12), (3, 1, 10)]
