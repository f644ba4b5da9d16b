"""Scoring texts for toxicity with boosted trees over a few dense features.

A lexicon of words and word beginnings that mark toxic texts is learned from
labelled documents.  Per text the features are the density and weight of
lexicon hits, how close they stand to second-person words, the shares of
capitals and of punctuation, and the rates of obfuscated words (digits or signs
in place of letters), all taken over the whole text.  Gradient-boosted trees
turn them into a score and isotonic regression into a probability.

Only the model is fitted on a bounded sample of labelled rows.  Null and empty
texts have all features at zero and get a score like any other text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scigraph.session import cut_lineage

THRESHOLD = 0.3
MAX_LABELLED = 12_000
MAX_STEMS = 5000

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
    "usted ustedes tus ti vosotros os".split())
# Common English insults; they count before any label has been seen.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "worthless", "pathetic", "disgusting", "trash", "clown",
           "dumbass", "imbecile", "retard", "bitch", "bastard", "asshole")
# Signs that stand in for letters.
STAND_INS = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                           "*": None, ".": None, "-": None, "_": None})

_WORD = re.compile(r"[^\W\d_]+").findall
_ODD_WORD = re.compile(r"(?<!\S)[^\W\d_]+(?:[0-9@$!*._-]+[^\W\d_]+)+").findall


def _stems(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings of four to six letters."""
    return [word + "$", *[word[:n] for n in (4, 5, 6) if len(word) >= n]]


def _count_stems(batches):
    """Partial counts of documents per stem, fold and label."""
    counts: Counter = Counter()

    def rows() -> pd.DataFrame:
        return pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["stem", "fold", "toxic", "n"])

    for pdf in batches:
        for text, fold, toxic in zip(pdf["text"], pdf["fold"], pdf["toxic"]):
            words = {w for w in _WORD((text or "").lower()) if len(w) > 3}
            for stem in {s for w in words for s in _stems(w)}:
                counts[stem, fold, toxic] += 1
            if len(counts) > 40_000:
                yield rows()
                counts.clear()
    yield rows()


def learn_lexicon(labelled: DataFrame, folds: tuple[int, ...], most: int = MAX_STEMS) -> dict[str, float]:
    """Stems that occur in toxic texts far more often than chance allows, with the log of their odds.

    ``labelled`` has stem, fold, toxic and n.  A stem enters when it is at least
    five times as frequent in toxic texts and that is unlikely by chance.  The
    lexicon is part of the fitted model and keeps the ``most`` stems with the
    strongest evidence.
    """
    total = dict(labelled.where(F.col("stem") == "").where(F.col("fold").isin(*folds)).groupBy("toxic").agg(F.sum("n")).collect())
    share = (total.get(1, 0) + 1) / (total.get(0, 0) + 1)
    rows = (labelled.where((F.col("stem") != "") & F.col("fold").isin(*folds)).groupBy("stem")
            .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"),
                 F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"))
            .withColumn("expected", (F.col("c") + 1) * share)
            .withColumn("evidence", F.col("t") * F.log(F.col("t") / F.col("expected")) - F.col("t") + F.col("expected"))
            .where("t >= 5 * expected AND evidence > 9")
            .orderBy(F.desc("evidence"), "stem").limit(most))
    learned = {r["stem"]: math.log(r["t"] / r["expected"]) for r in rows.collect()}
    return {**{w + "$": 3.0 for w in INSULTS}, **learned}


def text_features(text: str | None, weigh) -> list[float]:
    """The dense features of one text; ``weigh`` gives a lower-case word's lexicon weight, 0 outside it."""
    text = text or ""
    words = _WORD(text.lower())
    hits = [(i, w) for i, w in enumerate(map(weigh, words)) if w]
    near = sum(any(x in SECOND_PERSON for x in words[max(0, i - 4):i + 5]) for i, _ in hits)
    odd = _ODD_WORD(text)
    hidden = sum(weigh(w.lower().translate(STAND_INS)) for w in odd)
    n, chars = max(len(words), 1), max(len(text), 1)
    marks = sum(map(text.count, "!?*#$%&"))
    capitals = len(re.findall(r"\b[A-Z]{2,}\b", text))
    return [100.0 * len(hits) / n, sum(w for _, w in hits), float(len({words[i] for i, _ in hits})), 100.0 * near / n,
            capitals / n, marks / chars, len(odd) / n, hidden, math.log1p(len(words))]


def with_features(docs: DataFrame, lexicons: dict[int, dict[str, float]], text_col: str, lexicon_col: Column) -> DataFrame:
    """Add ``features``; ``lexicon_col`` names the lexicon to use for each row."""
    held: dict[int, dict[str, float]] = {}

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series, which: pd.Series) -> pd.Series:
        def weigher(number: int):
            lexicon, known = lexicons[number], held.setdefault(number, {})

            def weigh(word: str) -> float:
                weight = known.get(word)
                if weight is None:
                    if len(known) > 100_000:
                        known.clear()
                    weight = known[word] = max([lexicon.get(s, 0.0) for s in _stems(word)]) if len(word) > 3 else 0.0
                return weight

            return weigh

        weighers = {n: weigher(n) for n in set(which)}
        return pd.Series([text_features(t, weighers[n]) for t, n in zip(texts, which)])

    return docs.withColumn("features", features(text_col, lexicon_col))


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: object | None
    calibration: object | None

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``toxicity``, the probability (0 to 1) that a text is toxic; a column of that name is replaced.

        A trace of the trees' own score keeps the order of texts that share a calibrated value.
        """
        kept = [c for c in docs.columns if c != "toxicity"]
        boxed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.col(text_col).alias("_text"))
        rows = with_features(boxed, {0: self.lexicon}, "_text", F.lit(0)).drop("_text")
        if self.trees is None:
            raw = F.col("features")[1]
            return rows.select("_row.*", (1 - F.exp(-raw / 4)).alias("toxicity"))
        rows = self.trees.transform(rows.withColumn("features", array_to_vector("features")))
        rows = self.calibration.transform(rows.select("_row", vector_to_array("probability")[1].alias("raw")))
        return rows.select("_row.*", (0.999 * F.col("prediction") + 0.001 * F.col("raw")).alias("toxicity"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit lexicon, trees and calibration on at most ``max_labelled`` labelled rows, picked by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; others
    are ignored).  Each half of the rows gets its features from the lexicon of
    the other half.  Every fourth row is kept for calibration.  Without both
    labels the score follows the built-in lexicon alone.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = cut_lineage(docs.select("doc_id", "text").join(picked, "doc_id")
                       .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int"))
                       .withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(4)) == 0))
    sizes = {(r[0], r[1]): r[2] for r in rows.groupBy("held", "toxic").count().collect()}
    if len(sizes) < 4:
        return ToxicityModel({w + "$": 3.0 for w in INSULTS}, None, None)
    totals = rows.groupBy("fold", "toxic").agg(F.count("*").alias("n")).select(F.lit("").alias("stem"), "fold", "toxic", "n")
    counts = (rows.select("text", "fold", "toxic")
              .mapInPandas(_count_stems, "stem string, fold int, toxic int, n long")
              .groupBy("stem", "fold", "toxic").agg(F.sum("n").alias("n")))
    counts = cut_lineage(counts.unionByName(totals))
    lexicons = {0: learn_lexicon(counts, (1,)), 1: learn_lexicon(counts, (0,))}
    table = cut_lineage(with_features(rows, lexicons, "text", F.col("fold"))
                        .select("held", F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features"))
                        .coalesce(4))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, maxBins=64, seed=7).fit(table.where("NOT held"))
    raw = trees.transform(table.where("held")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw)
    return ToxicityModel(learn_lexicon(counts, (0, 1)), trees, calibration)


def _held_out() -> Column:
    """A fixed quarter of all documents whose labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark, root: str) -> DataFrame:
    """Score and prediction for every document, from a model that has seen three quarters of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity_model(docs, labels.where(~_held_out()))
    return model.score(docs).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
