"""Prepares a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, root) and returns the documents it keeps; all
but the last return the columns of ``documents``.  ``root`` is the folder with
the tables that stages learn from.

Documents with null or empty texts pass every stage.  Rows equal in id and text
count as one, and rows with a null id are judged by their own text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scigraph.llm.decontamination import drop_contaminated
from scigraph.llm.near_duplicates import drop_near_duplicates
from scigraph.llm.partitions import use_small_batches
from scigraph.llm.personal_data import mask_personal_data
from scigraph.llm.piece_codec import encode_documents
from scigraph.llm.toxicity import THRESHOLD, train_toxicity_model
from scigraph.session import shared_dir


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones takes for toxic."""
    use_small_batches(spark)
    model = train_toxicity_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return model.score(docs).where(F.col("toxicity") < THRESHOLD).drop("toxicity")


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    use_small_batches(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put placeholders where texts hold personal data or credentials."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the SentencePiece token ids of every text; null and empty texts have none."""
    use_small_batches(spark)
    # Executors still hold the memory of the stages before this one.
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
                            remembered=250_000, rows_at_once=64)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("encoding", encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared folder and read back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = shared_dir(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
