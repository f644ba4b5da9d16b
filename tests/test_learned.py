"""Resources that the learned operators need while they train."""

from __future__ import annotations

import re

from scigraph.operators import classify


def test_fields_are_predicted_without_sorting_all_scores(spark):
    docs = spark.createDataFrame([(i, "graph theory" if i % 2 else "cell biology") for i in range(8)], "paper_id long, abstract string")
    links = spark.createDataFrame([(i, 1 + i % 2) for i in range(8)], "paper_id long, field_of_study_id long")
    fields = spark.createDataFrame([(1, 0), (2, 0)], "field_of_study_id long, level int")
    found = classify.predict_fields(*classify.train_field_classifier(docs, links, fields, num_features=64, max_iter=5), docs)
    assert {(r.paper_id, r.field_of_study_id) for r in found.collect()} == {(i, 1 + i % 2) for i in range(8)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan.replace("ExchangeRDD", "")
