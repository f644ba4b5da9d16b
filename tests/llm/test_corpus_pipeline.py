"""The corpus pipeline and its stages on small tables with odd rows.

All texts, addresses and labels are made up for the tests.
"""

import os
import random

import pytest

import corpus_pipeline
from scigraph.llm import decontamination, near_duplicates, personal_data, repeated_passages, sharding

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operations could take for columns of their own.
EXTRA = ["row", "key", "ranges", "kept", "first", "part", "_row", "component", "found", "spans"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def store(spark, root, docs, labels, benchmark):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    texts = {i: prose(i, 80) for i in range(40)}
    item = prose(900, 30)
    texts |= {50: texts[3] + " end", 51: f"{prose(51, 40)} {item} {prose(52, 40)}", 52: f"{prose(53, 30)} mail ann@example.org now",
              53: "", 54: None}
    docs = [(i, t, "en", None if i % 7 == 0 else "s", len(t or "")) for i, t in texts.items()]
    docs += [docs[5], docs[5], (None, prose(60, 50), None, None, None), (None, None, None, None, None)]
    root = store(spark, str(tmp_path), docs, [(i, 0) for i in range(20)], [(1, item), (2, None)])
    rows = corpus_pipeline.run(spark, root).collect()
    ids = [r["doc_id"] for r in rows]
    assert sorted(i for i in ids if i is not None) == [*range(40), 52, 53, 54]
    assert ids.count(None) == 2
    kept = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    assert kept[52]["text"].endswith(" mail <email> now") and kept[52]["n_chars"] == len(kept[52]["text"])
    assert kept[54]["text"] is None and not kept[54]["token_ids"] and not kept[53]["token_ids"]
    assert all(kept[i]["text"] == texts[i] and kept[i]["token_ids"] for i in range(40))


def test_pipeline_without_rows(spark, tmp_path):
    done = corpus_pipeline.run(spark, store(spark, str(tmp_path), [], [], []))
    assert done.count() == 0 and {"doc_id", "text", "token_ids"} <= set(done.columns)


@pytest.mark.parametrize("operation", [
    near_duplicates.drop_near_duplicates,
    repeated_passages.remove_repeated_passages,
    personal_data.mask_personal_data,
    lambda docs: sharding.shuffle_into_shards(docs, 3),
    lambda docs: decontamination.drop_contaminated(docs, docs.sparkSession.createDataFrame([(1, prose(1, 30))], "item_id long, text string")),
], ids=["near copies", "passages", "personal data", "shards", "benchmark"])
def test_other_columns_stay(spark, operation):
    rows = [(i, prose(70 + i, 40), *[f"{name} {i}" for name in EXTRA]) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *EXTRA])
    assert sorted(tuple(r) for r in operation(docs).select(*docs.columns).collect()) == rows


def test_short_benchmark_items_count_only_in_full(spark):
    items = spark.createDataFrame([(1, "What is the capital of"), (2, "name the three largest moons of that planet in order of size")],
                                  "item_id long, text string")
    texts = ["he asked what is the matter with it", "so what is the capital of this land", "the three largest moons of it are named",
             "please name the three largest moons of that planet soon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (3, 2)}
