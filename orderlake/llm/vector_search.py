"""Exact top-k search by inner product with vector-approximation files.

The table is dealt into slots of bounded size. In each slot every component is quantised to
one of 256 cells, and the small cell table is scanned first: cell borders give each vector a
lowest and a highest possible score for a query. Exact vectors are then read in order of
their highest possible score, until the k-th best score found exceeds what any unread vector
could reach. The bests of all slots are merged, so the result is that of a full comparison.

Queries are dealt into blocks, and each pair of query block and slot is one group of work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READ_AT_ONCE = 64


class ApproximationFile:
    """Cells of the vectors of one slot, and the borders that a cell stands for."""

    def __init__(self, vectors: np.ndarray):
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.width = np.maximum(1.0, np.ceil((high - low + 1) / 256))
        self.low = low.astype(np.float64)
        self.cells = ((vectors - self.low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest possible score of every vector for every query."""
        floor = self.low + self.cells * self.width
        ceiling = floor + self.width - 1
        up, down = np.maximum(queries, 0.0), np.minimum(queries, 0.0)
        return up @ floor.T + down @ ceiling.T, up @ ceiling.T + down @ floor.T


def search_slot(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of each query's k best vectors in the slot, without its own."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    approximation, found = ApproximationFile(vectors), []
    for first in range(0, len(queries), 128):
        lows, highs = approximation.bounds(queries[first : first + 128].astype(np.float64))
        for query, query_id, low, high in zip(queries[first:], query_ids[first:], lows, highs):
            other = ids != query_id
            sure = np.sort(low[other])[-k:][0] if other.any() else np.inf
            candidates = np.flatnonzero(other & (high >= sure))
            candidates = candidates[np.argsort(-high[candidates], kind="stable")]
            best_scores, best = np.empty(0, np.int64), np.empty(0, np.int64)
            for at in range(0, len(candidates), READ_AT_ONCE):
                if len(best) == k and high[candidates[at]] < best_scores[-1]:
                    break
                read = candidates[at : at + READ_AT_ONCE]
                best = np.concatenate([best, read])
                best_scores = np.concatenate([best_scores, vectors[read] @ query])
                top = np.lexsort((best, -best_scores))[:k]
                best, best_scores = best[top], best_scores[top]
            found += zip([query_id] * len(best), ids[best].tolist(), best_scores.tolist())
    return found


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, slot_rows: int = 8192, query_rows: int = 4096
) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows of ``vectors`` that score highest for each query.

    Both tables have vec_id (long) and vector (array of longs); scores are exact while sums of
    products stay below 2^53. Ties go to the smaller vec_id, and a query never finds its own
    vec_id. Only vectors of the query's length are compared. Rows with a null id, vector or
    component take no part. Of queries that repeat a vec_id the smallest vector counts;
    searched rows that repeat one are found each.
    """
    whole = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    vectors = vectors.where(whole).select("vec_id", "vector")
    queries = queries.where(whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    slots = max(1, -(-vectors.count() // slot_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    slot, block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(slots)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    searched = vectors.select("vec_id", "vector", size, slot.cast("int").alias("slot"), every(blocks).alias("block"))
    asked = queries.select("vec_id", "vector", size, every(slots).alias("slot"), block.cast("int").alias("block"))

    def search(right: pd.DataFrame, left: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            matrix = lambda rows: np.array(rows["vector"].tolist(), dtype=np.int64).reshape(len(rows), -1)
            found = search_slot(matrix(left), left["vec_id"].to_numpy(), matrix(right), right["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ("size", "slot", "block")
    pairs = searched.groupBy(*keys).cogroup(asked.groupBy(*keys))
    bests = pairs.applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = bests.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and vector: every component of ``embedding`` as floor(scale x component).

    Vectors that are null or hold a null, infinite or undefined component are left out.
    """
    broken = "exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    kept = embeddings.where(f"embedding IS NOT NULL AND NOT {broken}")
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
