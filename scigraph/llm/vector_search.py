"""Exact top-k search by inner product with a pivot table.

Every vector is stored with its distances to a fixed set of pivots.  By the
triangle inequality the largest difference between a query's and a candidate's
pivot distances is a lower bound on their distance, and so gives an upper bound
on their inner product.  Candidates are scored in the order of that bound until
no remaining bound can reach the k-th best score, so results are exact.

Vectors are compared as integers: component x becomes floor(scale * x).
Queries and candidates meet block by block, each pair of blocks in one group of
bounded size.  Vectors that are null, empty or hold null or non-finite
components take no part; vectors of different lengths are never compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 24
BLOCK = 8192


def _block_top_k(queries: np.ndarray, query_ids: np.ndarray, query_far: np.ndarray, rows: np.ndarray,
                 row_ids: np.ndarray, row_far: np.ndarray, k: int, step: int = 512) -> list[tuple]:
    """Best k of one block of candidates for every query: (query_id, vec_id, score)."""
    found = []
    exact = np.abs(rows).max(initial=0).astype(float) * np.abs(queries).max(initial=0) * rows.shape[1] < 2 ** 52
    left, right = (rows.astype(float), queries.astype(float)) if exact else (rows, queries)
    row_norm = (rows.astype(float) ** 2).sum(axis=1)
    query_norm = (queries.astype(float) ** 2).sum(axis=1)
    for i, own in enumerate(query_ids):
        nearest = np.abs(row_far[0] - query_far[0, i])
        for far, q in zip(row_far[1:], query_far[1:, i]):
            np.maximum(nearest, np.abs(far - q), out=nearest)
        size = row_norm + query_norm[i]
        # A margin far above rounding errors keeps the bound safe.
        bound = (size - nearest ** 2) / 2 + 1e-9 * size + 1e-6
        order = np.argsort(-bound)
        best_score, best_id = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for at in range(0, len(order), step):
            if len(best_score) == k and bound[order[at]] < best_score[-1]:
                break
            some = order[at:at + step]
            some = some[row_ids[some] != own]
            scores = np.concatenate([best_score, (left[some] @ right[i]).astype(np.int64)])
            ids = np.concatenate([best_id, row_ids[some]])
            top = np.lexsort((ids, -scores))[:k]
            best_score, best_id = scores[top], ids[top]
        found += zip([own] * len(best_id), best_id.tolist(), best_score.tolist())
    return found


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                        vector_col: str = "embedding", scale: float = 256.0, pivots: int = PIVOTS,
                        block: int = BLOCK) -> DataFrame:
    """The k highest-scoring vectors for every query except itself: query_id, rank, vec_id, score.

    Ties go to the smaller id.  Both tables hold ``id_col`` and ``vector_col``.
    The pivots are ``pivots`` vectors per length, picked by a hash of their ids.
    """
    def valid(df: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        ok = x.isNotNull() & (F.size(x) > 0) & F.forall(
            x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return (df.where(ok & F.col(id_col).isNotNull())
                .select(F.col(id_col).cast("long").alias("id"),
                        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("x"))
                .withColumn("dim", F.size("x")))

    rows, asked = valid(vectors), valid(queries)
    by_hash = Window.partitionBy("dim").orderBy(F.xxhash64("id"), "id")
    chosen = rows.withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= pivots)
    table: dict[int, list] = {}
    for dim, x in chosen.select("dim", "x").collect():
        table.setdefault(dim, []).append(x)
    table = {dim: np.array(x, dtype=float) for dim, x in table.items()}

    def with_distances(batches):
        for pdf in batches:
            for dim, part in pdf.groupby("dim"):
                x, p = np.array(part["x"].tolist(), dtype=float), table.get(dim, np.zeros((1, dim)))
                far = np.sqrt(np.stack([((x - one) ** 2).sum(axis=1) for one in p], axis=1))
                yield part.assign(far=list(far))

    schema = "id long, x array<long>, dim int, far array<double>"
    n_rows, n_asked = rows.count(), asked.count()
    row_blocks, ask_blocks = n_rows // block + 1, n_asked // block + 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, others: int, is_query: bool) -> DataFrame:
        return (df.mapInPandas(with_distances, schema)
                .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .withColumn("is_query", F.lit(is_query)))

    both = dealt(rows, "row_block", row_blocks, "ask_block", ask_blocks, False).unionByName(
        dealt(asked, "ask_block", ask_blocks, "row_block", row_blocks, True))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        q, r = pdf[pdf["is_query"]], pdf[~pdf["is_query"]]
        found = []
        if len(q) and len(r):
            matrix = lambda part, col: np.array(part[col].tolist())
            found = _block_top_k(matrix(q, "x"), q["id"].to_numpy(), matrix(q, "far").T.copy(),
                                 matrix(r, "x"), r["id"].to_numpy(), matrix(r, "far").T.copy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = both.groupBy("dim", "row_block", "ask_block").applyInPandas(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches, over all embeddings, of every vector whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return top_k_inner_product(vectors, vectors.where(F.col("vec_id") % every == 0), k)
