"""Token totals by source, language and tokenizer, kept current from batches of changes.

A store is a folder.  Every batch adds signed rows to it: +1 document and its
tokens for an insert, the same with a minus for a delete, and both for a
revised text or a move to another source or language.  Totals are sums over
all committed batches, so no batch rewrites what an earlier one stored.

A batch is committed when its totals are: a batch id that has committed is
skipped, and one that broke off is written anew, so replays change nothing.

Rows with a null ``doc_id`` count as inserts that can't be revised.  A document
that occurs several times in a batch counts once, with its latest change by
``version``.  Among changes of one version, or without versions, a delete wins
over an upsert and then the text with most tokens; a null version is the oldest.  Null texts have no tokens.  Null sources and
languages form groups of their own.
"""

from __future__ import annotations

import base64
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scigraph.plans.storage import path_exists
from scigraph.session import shared_dir

GROUP = ["source", "lang", "tokenizer"]
ENTRY = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"
# The published split of text into pieces for byte-level vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def with_token_counts(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Add ``tokens``, the number of byte-pair tokens of the text.  The rank file is read here, once."""
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding = {}

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        import tiktoken

        if not encoding:
            encoding["own"] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        encode = encoding["own"].encode_ordinary
        return texts.map(lambda t: len(encode(t)) if t else 0)

    return docs.withColumn("tokens", count(text_col))


def _committed(spark: SparkSession, store: str) -> list[str]:
    """Ids of the batches whose totals were committed."""
    if not path_exists(spark, f"{store}/totals"):
        return []
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{store}/totals")
    names = [s.getPath().getName() for s in folder.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]
    return [n for n in names if path_exists(spark, f"{store}/totals/{n}/_SUCCESS")]


def _read(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    paths = [f"{store}/{part}/{name}" for name in _committed(spark, store)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def apply_changes(spark: SparkSession, store: str, batch_id: str, changes: DataFrame, rank_file: str,
                  tokenizer: str) -> bool:
    """Commit one batch; False if it was committed before.

    ``changes`` has doc_id, text, source, lang and, optionally, ``deleted`` and
    ``version``, which orders the changes of one document within the batch.
    Other documents of the store stay as they are.
    """
    if batch_id in _committed(spark, store):
        return False
    if "deleted" not in changes.columns:
        changes = changes.withColumn("deleted", F.lit(False))
    if "version" not in changes.columns:
        changes = changes.withColumn("version", F.lit(0))
    counted = with_token_counts(changes, rank_file).select(
        "doc_id", "version", "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.coalesce("deleted", F.lit(False)).alias("deleted"),
        F.xxhash64("text").alias("text_hash"), F.lit(1).cast("long").alias("docs"), "tokens")
    keyed = counted.where("doc_id IS NOT NULL")
    # Nulls come before all values.
    latest = (keyed.groupBy("doc_id")
              .agg(F.max(F.struct("version", "deleted", "tokens", "text_hash", "source", "lang", "tokenizer", "docs")).alias("row"))
              .select("doc_id", "row.*"))
    added = latest.unionByName(counted.where("doc_id IS NULL")).where("NOT deleted").select(
        "doc_id", *GROUP, "docs", "tokens")
    stored = (_read(spark, store, "entries", ENTRY).where(F.col("tokenizer") == tokenizer)
              .join(latest.select("doc_id"), "doc_id", "left_semi")
              .groupBy("doc_id", *GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
              .where("docs <> 0"))
    removed = stored.select("doc_id", *GROUP, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens"))
    added.unionByName(removed).write.mode("overwrite").parquet(f"{store}/entries/{batch_id}")
    entries = spark.read.schema(ENTRY).parquet(f"{store}/entries/{batch_id}")
    (entries.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
     .coalesce(1).write.mode("overwrite").parquet(f"{store}/totals/{batch_id}"))
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current documents and tokens by source, language and tokenizer."""
    schema = ENTRY.removeprefix("doc_id long, ")
    return (_read(spark, store, "totals", schema).groupBy(*GROUP)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0"))


def document_token_totals(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Token totals of all documents, from a new store in the shared folder."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    store = shared_dir(spark, "token-counts", fresh=True)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source", "lang")
    apply_changes(spark, store, "snapshot", docs, rank_file, os.path.basename(rank_file))
    return token_totals(spark, store)
