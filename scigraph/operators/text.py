"""Lexical text similarity and concept labelling with TF-IDF vectors.

Terms are the runs of letters or digits in the lower-cased text.  A text's
weight for term t is ``count(t) * (ln((1 + N) / (1 + df(t))) + 1)``, with N the
number of documents and df(t) the documents containing t (0 for a term no
document has), scaled to unit length.  A score is the dot product of two such
vectors rounded to 6 places; it lies in [0, 1] and is 0.0 without a shared term.

Texts are stored as sparse (id, term, weight) rows.  Tables of pairs are scored by
a join on term followed by a sum; terms that most texts have, and papers that most
others cite, are split across tasks.  The best concepts of all texts are found block
against block with numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scigraph.functions.text import terms
from scigraph.operators.pairs import join_spread


def term_counts(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, tf) for each text."""
    return (texts.select(id_col, F.explode(terms(F.col(text_col))).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


class TfIdfModel:
    """Document frequencies of a corpus, used to weigh that corpus and other texts."""

    def __init__(self, documents: DataFrame, id_col: str = "paper_id", text_col: str = "abstract"):
        from pyspark import StorageLevel

        self.id_col = id_col
        # Documents are often rebuilt from other columns, so they are kept as well.
        self.documents = documents.select(id_col, text_col).persist(StorageLevel.MEMORY_AND_DISK)
        self.n_docs = self.documents.count()
        # Term counts feed the document frequencies and the weights; they are kept
        # (memory, then disk) so the texts are split into terms once.
        self.doc_tf = term_counts(self.documents, id_col, text_col).persist(StorageLevel.MEMORY_AND_DISK)
        self.df = self.doc_tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        self._weights = None

    def release(self) -> None:
        """Drop the kept documents, term counts and weights."""
        self.documents.unpersist()
        self.doc_tf.unpersist()
        if self._weights is not None:
            self._weights.unpersist()

    def weigh(self, tf: DataFrame, id_col: str) -> DataFrame:
        """(id, term, weight) scaled to unit length per id."""
        idf = F.log((F.lit(1.0 + self.n_docs)) / (1.0 + F.coalesce(F.col("df"), F.lit(0)))) + 1.0
        raw = (join_spread(tf, self.df, "term", "left")
               .select(id_col, "term", (F.col("tf") * idf).alias("w")))
        # A text's norm over its own terms: one window per text, whose rows are
        # bounded by the text's distinct terms, instead of an aggregate joined back.
        norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
        return raw.select(id_col, "term", (F.col("w") / norm).alias("weight"))

    def document_weights(self) -> DataFrame:
        """(id, term, weight) of every document, kept after first use."""
        from pyspark import StorageLevel

        if self._weights is None:
            self._weights = self.weigh(self.doc_tf, self.id_col).persist(StorageLevel.MEMORY_AND_DISK)
        return self._weights

    def text_weights(self, texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
        return self.weigh(term_counts(texts, id_col, text_col), id_col)


def _rounded(col):
    return F.round(col, 6).cast("double")


def text_similarity(model: TfIdfModel, pairs: DataFrame) -> DataFrame:
    """(paper_id1, paper_id2, score) for a table of document pairs."""
    w = model.document_weights()
    left = w.select(F.col(model.id_col).alias("paper_id1"), "term", F.col("weight").alias("w1"))
    right = w.select(F.col(model.id_col).alias("paper_id2"), "term", F.col("weight").alias("w2"))
    sums = (join_spread(pairs.join(left, "paper_id1"), right, ["paper_id2", "term"])
            .groupBy("paper_id1", "paper_id2").agg(F.sum(F.col("w1") * F.col("w2")).alias("s")))
    return (pairs.join(sums, ["paper_id1", "paper_id2"], "left")
            .select("paper_id1", "paper_id2", _rounded(F.coalesce("s", F.lit(0.0))).alias("score")))


def concept_weights(model: TfIdfModel, fields: DataFrame) -> DataFrame:
    """(field_of_study_id, term, weight) of each concept's display name."""
    return model.text_weights(fields.select("field_of_study_id", "display_name"),
                              "field_of_study_id", "display_name")


def text_concept_similarity(model: TfIdfModel, fields: DataFrame, pairs: DataFrame) -> DataFrame:
    """(paper_id, field_of_study_id, score) for a table of (document, concept) pairs."""
    docs = model.document_weights().select(
        F.col(model.id_col).alias("paper_id"), "term", F.col("weight").alias("w1"))
    concepts = concept_weights(model, fields).withColumnRenamed("weight", "w2")
    sums = (join_spread(pairs.join(docs, "paper_id"), concepts, ["field_of_study_id", "term"])
            .groupBy("paper_id", "field_of_study_id").agg(F.sum(F.col("w1") * F.col("w2")).alias("s")))
    return (pairs.join(sums, ["paper_id", "field_of_study_id"], "left")
            .select("paper_id", "field_of_study_id",
                    _rounded(F.coalesce("s", F.lit(0.0))).alias("score")))


def _postings(rows: pa.StructArray) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """Distinct ids in order, and each row's place among them, term and weight."""
    ids = rows.field("id").dictionary_encode(null_encoding="encode")
    order = pc.array_sort_indices(ids.dictionary, null_placement="at_start").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return ids.dictionary.take(pa.array(order)), place[ids.indices.to_numpy()], rows.field("term"), rows.field("weight").to_numpy()


def _best_concepts(k: int, min_score: float):
    """mapInArrow kernel: one row is a block of documents beside a block of concepts."""

    def best(docs: pa.StructArray, concepts: pa.StructArray) -> pa.RecordBatch:
        doc_ids, doc, doc_terms, w1 = _postings(docs)
        concept_ids, concept, concept_terms, w2 = _postings(concepts)
        words = concept_terms.dictionary_encode()
        by_term = np.argsort(words.indices.to_numpy(), kind="stable")
        concept, w2 = concept[by_term], w2[by_term]
        sizes = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        starts = np.cumsum(sizes) - sizes
        found = pc.index_in(doc_terms, value_set=words.dictionary)
        known = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        known = known[np.argsort(doc[known], kind="stable")]
        term, w1 = found.take(pa.array(known)).to_numpy(), w1[known]
        bounds = np.searchsorted(doc[known], np.arange(len(doc_ids) + 1))
        of, which, scores = [], [], []
        for d in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[d], bounds[d + 1])
            n = sizes[term[own]]
            at = np.arange(n.sum()) + np.repeat(starts[term[own]] - (np.cumsum(n) - n), n)
            sums = np.bincount(concept[at], np.repeat(w1[own], n) * w2[at], len(concept_ids))
            # Ascending places, so that a stable sort leaves ties to the smaller id.
            sharing = np.flatnonzero(sums)
            score = np.floor(sums[sharing] * 1e6 + 0.5) / 1e6
            kept = score >= min_score
            if len(score) > k:
                kept &= score >= np.partition(score, len(score) - k)[len(score) - k]
            sharing, score = sharing[kept], score[kept]
            order = np.argsort(-score, kind="stable")[:k]
            of.append(np.full(len(order), d))
            which.append(sharing[order])
            scores.append(score[order])
        none = [np.empty(0, np.int64)]
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(np.concatenate(of or none))), concept_ids.take(pa.array(np.concatenate(which or none))),
             pa.array(np.concatenate(scores or none), pa.float64())], ["paper_id", "field_of_study_id", "score"])

    def run(batches):
        for batch in batches:
            for docs, concepts in zip(batch.column("docs"), batch.column("concepts")):
                yield best(docs.values, concepts.values)

    return run


def _weight_blocks(weights: DataFrame, id_col: str, blocks: int, name: str) -> DataFrame:
    """One row per block of texts with all their (id, term, weight)."""
    entry = F.struct(F.col(id_col).alias("id"), "term", "weight")
    return (weights.groupBy(F.pmod(F.xxhash64(id_col), F.lit(blocks)).alias("_block"))
            .agg(F.collect_list(entry).alias(name)).drop("_block"))


def label_concepts(model: TfIdfModel, fields: DataFrame, k: int = 20,
                   min_score: float = 0.0, block_docs: int = 512, block_concepts: int = 8192) -> DataFrame:
    """(paper_id, field_of_study_id, score, rank): each document's best concepts.

    Concepts sharing no term with a document are omitted.  Common terms link a
    document to a large share of all concepts, so these pairs are never rows:
    blocks of documents meet blocks of concepts, each pair of blocks adds up
    its scores and keeps ``k`` per document, and a window limit merges them.
    """
    docs = _weight_blocks(model.document_weights(), model.id_col, -(-model.n_docs // block_docs) or 1, "docs")
    concepts = _weight_blocks(concept_weights(model, fields), "field_of_study_id",
                              -(-fields.count() // block_concepts) or 1, "concepts")
    scores = docs.crossJoin(concepts).mapInArrow(
        _best_concepts(k, min_score), "paper_id bigint, field_of_study_id bigint, score double")
    w = Window.partitionBy("paper_id").orderBy(F.desc("score"), F.asc("field_of_study_id"))
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("paper_id", "field_of_study_id", "score", F.col("rank").cast("int")))


def named_labels(labels: DataFrame, fields: DataFrame) -> DataFrame:
    """Adds display_name, joined on the concept id."""
    return (labels.join(fields.select("field_of_study_id", "display_name"), "field_of_study_id")
            .select("paper_id", "field_of_study_id", "display_name", "score", "rank"))
