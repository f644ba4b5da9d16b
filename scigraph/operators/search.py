"""Search in one's own texts by words and by concepts of the graph.

An index holds three tables.  ``terms`` lists for every word the texts that have it, ``concepts`` the same
for every field of study whose name occurs in a text, and ``related`` the narrower and broader concepts of
each concept.  A question is linked to concepts like the texts are, and widened: a text on a narrower
concept answers it nearly as well as one on the concept itself, a text on a broader one less so.

Postings hold how often a text has the word and how long it is, which is all that a score (Okapi BM25)
needs besides the word's rarity.  A search reads all postings of its words anyway, so it counts rarity
itself, and the index costs a single shuffle.  Files are sorted by word and concept, so that a search
reads the few row groups that hold its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scigraph.functions.text import terms
from scigraph.operators.fields import field_descendants
from scigraph.operators.pairs import join_spread
from scigraph.plans.storage import read_back, replace_table
from scigraph.session import scalar

SATURATION, LENGTH_SHARE = 1.2, 0.75      # the usual k1 and b of BM25
NARROWER, BROADER = 0.7, 0.35             # what a concept one step away is worth; powers of it farther on
CONCEPT_WEIGHT = 2.0                      # a concept in common counts as two words of its rarity


def concept_phrases(fields: DataFrame) -> DataFrame:
    """(phrase, length, field_of_study_id): the names a concept is found by, as lower-case words."""
    names = fields.select("field_of_study_id", F.explode(F.array("display_name", "normalized_name")).alias("name"))
    words = terms(F.col("name"))
    return (names.select(F.concat_ws(" ", words).alias("phrase"), F.size(words).alias("length"), "field_of_study_id")
            .where("length > 0").distinct())


def _phrases_of(words: Column, longest: int) -> Column:
    """All runs of up to ``longest`` words."""
    def runs(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat_ws(" ", F.slice(words, i, F.lit(n))))

    return F.flatten(F.array(*[runs(n) for n in range(1, longest + 1)]))


def _named_concepts(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """(doc_id, words, field_of_study_id) for every place where a text (doc_id, words, list) names a concept.

    Few words begin a concept's name; runs of words are built only from those on.
    """
    starts = phrases.groupBy(F.substring_index("phrase", " ", 1).alias("first")).agg(F.max("length").alias("reach"))
    places = words.select("doc_id", "words", "list", F.posexplode("list").alias("at", "first")).join(F.broadcast(starts), "first")
    runs = F.transform(F.sequence(F.lit(1), F.least("reach", F.col("words") - F.col("at"))),
                       lambda n: F.concat_ws(" ", F.slice("list", F.col("at") + 1, n)))
    return (places.select("doc_id", "words", F.explode(runs).alias("phrase"))
            .join(phrases.select("phrase", "field_of_study_id"), "phrase").drop("phrase"))


def _store_postings(found: DataFrame, key: str, path: str) -> None:
    """Write (key, doc_id, words, tf) from one row per occurrence."""
    replace_table(found.groupBy(key, "doc_id", "words").agg(F.count("*").alias("tf")).sortWithinPartitions(key), path)


def build_search_index(docs: DataFrame, fields: DataFrame, children: DataFrame, out: str) -> None:
    """Write the index of ``docs`` (doc_id, text) under ``out``, replacing an earlier one.

    Null and empty texts are never found.  A repeated id's texts each add to its score.
    """
    spark = docs.sparkSession
    words = docs.select("doc_id", terms(F.coalesce("text", F.lit(""))).alias("list")).withColumn("words", F.size("list"))
    _store_postings(words.select("doc_id", "words", F.explode("list").alias("term")), "term", f"{out}/terms")
    # The shares that a text's words have of it add up to one, so the postings tell the number of texts.
    texts = F.coalesce(F.round(F.sum(F.col("tf") / F.col("words"))).cast("long"), F.lit(0))
    replace_table(read_back(spark, f"{out}/terms").agg(texts.alias("texts"), (F.sum("tf") / texts).alias("mean")), f"{out}/size")

    replace_table(concept_phrases(fields), f"{out}/phrases")
    phrases = read_back(spark, f"{out}/phrases")
    _store_postings(_named_concepts(words, phrases), "field_of_study_id", f"{out}/concepts")

    steps = field_descendants(children)
    related = (fields.select(F.col("field_of_study_id").alias("concept"), F.col("field_of_study_id").alias("related"), F.lit(1.0).alias("share"))
               .unionByName(steps.select(F.col("ancestor_id").alias("concept"), F.col("descendant_id").alias("related"),
                                         F.pow(F.lit(NARROWER), "distance").alias("share")))
               .unionByName(steps.select(F.col("descendant_id").alias("concept"), F.col("ancestor_id").alias("related"),
                                         F.pow(F.lit(BROADER), "distance").alias("share"))))
    replace_table(related.groupBy("concept", "related").agg(F.max("share").alias("share")), f"{out}/related")


def _scored(postings: DataFrame, key: str, texts: int, mean: float) -> DataFrame:
    """Adds ``score``, the BM25 contribution of every posting; all postings of each key must be there."""
    having = postings.groupBy(key).agg(F.count_distinct("doc_id").alias("having"))
    rarity = F.log(1 + (texts - F.col("having") + 0.5) / (F.col("having") + 0.5))
    damp = F.col("tf") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("words") / mean)
    return join_spread(postings, having, key).withColumn("score", rarity * F.col("tf") * (SATURATION + 1) / damp)


def search(spark: SparkSession, index: str, question: str, k: int = 20) -> DataFrame:
    """(rank, doc_id, score, word_score, concept_score): the ``k`` texts that best answer ``question``.

    Ties go to the smaller id.  Texts that share neither a word nor a related concept aren't returned.
    """
    phrases = read_back(spark, f"{index}/phrases")
    longest = scalar(phrases.agg(F.max("length")), 1)
    asked = spark.range(1).select(terms(F.lit(question)).alias("words")).select("words", _phrases_of(F.col("words"), longest).alias("runs")).first()
    # Both lists are as short as the question, so they reach the scans as filters.
    linked = [r[0] for r in phrases.where(F.col("phrase").isin(asked["runs"])).select("field_of_study_id").distinct().collect()]
    wanted = (read_back(spark, f"{index}/related").where(F.col("concept").isin(linked))
              .groupBy(F.col("related").alias("field_of_study_id")).agg(F.max("share").alias("share")))
    texts, mean = read_back(spark, f"{index}/size").first()
    by_word = (_scored(read_back(spark, f"{index}/terms").where(F.col("term").isin(asked["words"])), "term", texts, mean or 1.0)
               .select("doc_id", F.col("score").alias("word_score"), F.lit(0.0).alias("concept_score")))
    on_concepts = read_back(spark, f"{index}/concepts").join(wanted, "field_of_study_id")
    by_concept = (_scored(on_concepts, "field_of_study_id", texts, mean or 1.0)
                  .select("doc_id", F.lit(0.0).alias("word_score"), (CONCEPT_WEIGHT * F.col("share") * F.col("score")).alias("concept_score")))
    scores = (by_word.unionByName(by_concept).groupBy("doc_id")
              .agg(F.sum("word_score").alias("word_score"), F.sum("concept_score").alias("concept_score"))
              .withColumn("score", F.round(F.col("word_score") + F.col("concept_score"), 6)))
    best = scores.orderBy(F.desc("score"), "doc_id").limit(k).agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "doc_id", "word_score", "concept_score"))).alias("best"))
    return (best.select(F.posexplode("best").alias("at", "b"))
            .select((F.col("at") + 1).alias("rank"), "b.doc_id", (-F.col("b.order")).alias("score"), "b.word_score", "b.concept_score"))
