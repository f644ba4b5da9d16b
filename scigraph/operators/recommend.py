"""Paper recommendation by co-citation or by embedding.

The two rankings are separate and never blended.  Single-seed rankings start
from the seed (its citing papers, or its vector), so the seed filter reaches
the scan; the batch report ranks every cited paper at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scigraph.operators.citations import reference_sets, top_cocited_pairs
from scigraph.operators.pairs import member_pairs
from scigraph.operators.similarity import _no_nan, _vector_literal
from scigraph.functions.vectors import dot
from scigraph.session import scalar

METHODS = ("embedding", "cocitation")


def _titled_top_k(scored: DataFrame, papers: DataFrame, k: int, min_score: float) -> DataFrame:
    return (scored.join(papers.select("paper_id", "paper_title"), "paper_id")
            .where(F.col("score") >= F.lit(min_score))
            .orderBy(F.desc("score"), F.asc("paper_id")).limit(k)
            .select("paper_id", "paper_title", "score"))


def most_cited_reference(refs: DataFrame):
    """The cited id with the most distinct citing papers, ties to the smallest id."""
    return scalar(reference_sets(refs).groupBy("paper_reference_id").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.desc("n"), F.asc("paper_reference_id")).select("paper_reference_id").limit(1))


def recommend_by_cocitation(refs: DataFrame, papers: DataFrame, seed: int, k: int = 20,
                            min_score: float = 0.0) -> DataFrame:
    """(paper_id, paper_title, score): papers most often cited together with ``seed``."""
    sets = reference_sets(refs)
    citers = sets.where(F.col("paper_reference_id") == F.lit(seed)).select("paper_id")
    scored = (sets.join(citers, "paper_id", "left_semi")
              .where(F.col("paper_reference_id") != F.lit(seed))
              .groupBy(F.col("paper_reference_id").alias("paper_id"))
              .agg(F.count(F.lit(1)).alias("score")))
    return _titled_top_k(scored, papers, k, min_score)


def recommend_by_cocitation_capped(refs: DataFrame, papers: DataFrame, seed: int, k: int = 20,
                                   min_score: float = 0.0, pair_limit: int = 50) -> DataFrame:
    """Co-citation ranking restricted to the strongest ``pair_limit`` pairs of the graph.

    Only partners with a larger id than the seed can appear, as the kept pairs
    store the smaller id first.
    """
    kept = top_cocited_pairs(refs, pair_limit)
    scored = (kept.where(F.col("reference_id") == F.lit(seed))
              .select(F.col("co_reference_id").alias("paper_id"), "score"))
    return _titled_top_k(scored, papers, k, min_score)


def default_capped_seed(refs: DataFrame, pair_limit: int = 50):
    """Smaller id of the strongest co-cited pair."""
    return scalar(top_cocited_pairs(refs, pair_limit).where(F.col("rank") == 1).select("reference_id"))


def default_embedding_seed(vectors: DataFrame):
    """Smallest paper id whose vector is valid and free of NaN."""
    return scalar(vectors.where(F.col("vector").isNotNull() & _no_nan(F.col("vector")))
                  .agg(F.min("entity_id")))


def recommend_by_embedding(vectors: DataFrame, papers: DataFrame, seed: int, k: int = 20,
                           min_score: float = 0.0) -> DataFrame:
    """(paper_id, paper_title, score): other papers by dot product with the seed's vector.

    ``KeyError`` when the seed has no embedding row; no rows when its payload is invalid.
    """
    rows = vectors.where(F.col("entity_id") == F.lit(seed)).select("vector").limit(1).collect()
    if not rows:
        raise KeyError(f"unknown paper id: {seed}")
    seed_vector = rows[0]["vector"]
    candidates = vectors.where(F.col("entity_id") != F.lit(seed))
    if seed_vector is None:
        scored = candidates.select(F.col("entity_id").alias("paper_id"),
                                   F.lit(None).cast("double").alias("score")).limit(0)
    else:
        scored = candidates.select(F.col("entity_id").alias("paper_id"),
                                   dot(F.col("vector"), _vector_literal(seed_vector)).alias("score"))
    scored = scored.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return _titled_top_k(scored, papers, k, min_score)


def recommend_papers(refs: DataFrame, vectors: DataFrame, papers: DataFrame, seed: int,
                     method: str = "embedding", k: int = 20, min_score: float = 0.0) -> DataFrame:
    """Public entry point: ``method`` is 'embedding' or 'cocitation'; scores are doubles."""
    if method not in METHODS:
        raise ValueError(f"unknown recommendation method: {method!r}")
    if method == "cocitation":
        ranked = recommend_by_cocitation(refs, papers, seed, k, min_score)
    else:
        ranked = recommend_by_embedding(vectors, papers, seed, k, min_score)
    return ranked.select("paper_id", "paper_title", F.col("score").cast("double").alias("score"))


def cocitation_recommendations(refs: DataFrame, papers: DataFrame, k: int = 20) -> DataFrame:
    """(seed_id, paper_id, score, rank): the k best co-cited partners of every cited paper.

    Pairs are generated once per citing paper (salted for long reference
    lists), counted with map-side combining, mirrored to both directions and
    cut to k per seed with a window limit applied before the final shuffle.
    """
    pairs = (member_pairs(reference_sets(refs), "paper_id", "paper_reference_id", relation="<",
                          left="a", right="b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("score")))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("seed_id"), F.col("b").alias("paper_id"), "score"),
        F.struct(F.col("b").alias("seed_id"), F.col("a").alias("paper_id"), "score"),
    )).alias("e")).select("e.*")
    titled = both.join(papers.select("paper_id"), "paper_id", "left_semi")
    w = Window.partitionBy("seed_id").orderBy(F.desc("score"), F.asc("paper_id"))
    return (titled.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("seed_id", "paper_id", "score", F.col("rank").cast("int")))


def recommend_by_embedding_batch(vectors: DataFrame, papers: DataFrame, seeds: DataFrame, k: int = 20,
                                 min_score: float = 0.0) -> DataFrame:
    """(seed_id, paper_id, paper_title, score, rank): :func:`recommend_by_embedding` per seed.

    Candidates need a papers row (titles join before the cut); seeds with an
    invalid vector give no rows.  Scored block against block.
    """
    from scigraph.operators.similarity import block_top_k

    with_len = vectors.where(F.col("vector").isNotNull()).withColumn("_len", F.size("vector"))
    cands = with_len.join(papers.select(F.col("paper_id").alias("entity_id")), "entity_id", "left_semi")
    seed_rows = seeds.select(F.col("seed_id").alias("entity_id")).distinct().join(with_len, "entity_id")
    top = block_top_k(seed_rows, cands, ["_len"], k, min_score, cosine=False)
    return (top.join(papers.select(F.col("paper_id").alias("neighbor_id"), "paper_title"), "neighbor_id")
            .select(F.col("entity_id").alias("seed_id"), F.col("neighbor_id").alias("paper_id"),
                    "paper_title", "score", "rank"))


def recommend_by_cocitation_batch(refs: DataFrame, papers: DataFrame, seeds: DataFrame, k: int = 20,
                                  min_score: float = 0.0) -> DataFrame:
    """(seed_id, paper_id, paper_title, score, rank): :func:`recommend_by_cocitation` per seed.

    Only citing papers that cite a seed are expanded, each into its own
    reference set, so the work is linear in the seeds' citations times the
    citing papers' reference counts.
    """
    sets = reference_sets(refs)
    seed_ids = seeds.select(F.col("seed_id").alias("paper_reference_id")).distinct()
    seed_citers = sets.join(seed_ids, "paper_reference_id").select("paper_id",
                                                                     F.col("paper_reference_id").alias("seed_id"))
    scored = (seed_citers.join(sets, "paper_id")
              .where(F.col("paper_reference_id") != F.col("seed_id"))
              .groupBy("seed_id", F.col("paper_reference_id").alias("paper_id"))
              .agg(F.count(F.lit(1)).alias("score"))
              .join(papers.select("paper_id", "paper_title"), "paper_id")
              .where(F.col("score") >= F.lit(min_score)))
    w = Window.partitionBy("seed_id").orderBy(F.desc("score"), F.asc("paper_id"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("seed_id", "paper_id", "paper_title", "score", F.col("rank").cast("int")))
