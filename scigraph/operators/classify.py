"""Top-level field prediction from abstracts with Spark ML.

Features are hashed term counts of the abstract reweighted by IDF; each
top-level field gets its own logistic regression (a paper may have several
top-level fields), trained on papers that have an abstract and field links.
All fitting and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scigraph.operators.citations import top_fields_of_papers


def _features(docs: DataFrame, num_features: int):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer

    stages = [RegexTokenizer(inputCol="abstract", outputCol="_tokens", pattern=r"[\p{L}\p{N}]+", gaps=False,
                             toLowercase=True),
              HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
              IDF(inputCol="_tf", outputCol="features")]
    return Pipeline(stages=stages).fit(docs)


def train_field_classifier(docs: DataFrame, pfos: DataFrame, fields: DataFrame,
                           num_features: int = 1 << 16, reg_param: float = 0.01, max_iter: int = 50,
                           parallel_fits: int = 4):
    """Fit the feature pipeline and one model per top-level field.

    ``docs`` holds (paper_id, abstract).  Returns (feature model, {field id: model}).
    """
    from pyspark.ml.classification import LogisticRegression

    tops = (top_fields_of_papers(pfos, fields).groupBy("paper_id")
            .agg(F.collect_set("field_of_study_id").alias("tops")))
    labelled = docs.join(tops, "paper_id")
    featurizer = _features(labelled, num_features)
    # A paper's fields stay beside its features, so that no fit has to join and sort them again.
    train = featurizer.transform(labelled).select("features", "tops").cache()
    field_ids = [r[0] for r in fields.where(F.col("level") == 0).select("field_of_study_id").collect()]

    def fit(fid):
        data = train.select("features", F.array_contains("tops", fid).cast("double").alias("label"))
        return fid, LogisticRegression(regParam=reg_param, maxIter=max_iter).fit(data)

    # The per-field fits are independent Spark jobs; submitting them from a few
    # threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_fits, len(field_ids)))) as pool:
        models = dict(pool.map(fit, field_ids))
    train.unpersist()
    return featurizer, models


def predict_fields(featurizer, models: dict, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(paper_id, field_of_study_id, probability): fields scoring at least ``threshold``, and always the best one.

    All models score a paper in the same row, so nothing is shuffled or sorted beyond one paper's fields.
    """
    from pyspark.ml.functions import vector_to_array

    if not models:
        return docs.select("paper_id", F.lit(None).cast("bigint").alias("field_of_study_id"),
                           F.lit(None).cast("double").alias("probability")).limit(0)
    scored = featurizer.transform(docs).select("paper_id", "features")
    fields = []
    for i, (fid, model) in enumerate(models.items()):
        scored = (model.copy().setProbabilityCol(f"_p{i}").setRawPredictionCol("").setPredictionCol("")
                  .transform(scored))
        fields.append(F.struct((-vector_to_array(f"_p{i}")[1]).alias("order"), F.lit(fid).cast("bigint").alias("id")))
    return (scored.select("paper_id", F.posexplode(F.array_sort(F.array(*fields))).alias("_place", "f"))
            .select("paper_id", F.col("f.id").alias("field_of_study_id"), (-F.col("f.order")).alias("probability"), "_place")
            .where((F.col("probability") >= threshold) | (F.col("_place") == 0)).drop("_place"))


def label_unlinked_papers(docs: DataFrame, pfos: DataFrame, fields: DataFrame) -> DataFrame:
    """Train on linked papers and label papers with an abstract but no top-level link."""
    featurizer, models = train_field_classifier(docs, pfos, fields)
    linked = top_fields_of_papers(pfos, fields).select("paper_id").distinct()
    unlinked = docs.join(linked, "paper_id", "left_anti")
    return predict_fields(featurizer, models, unlinked)
