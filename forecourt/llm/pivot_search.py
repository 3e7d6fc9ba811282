"""Exact top-k search by inner product with a pivot table.

The distances of every vector to a fixed set of pivots are computed once.  By
the triangle inequality, the difference of two vectors' distances to a pivot is
at most their own distance, which bounds their inner product from above.
Candidates are evaluated in the order of the lowest of these bounds, until the
next bound is below the k-th best score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.vectors import best_rows, nearest, pair_blocks, usable

PIVOTS = 32
STEP = 256


def scaled(vectors: DataFrame, factor: int) -> DataFrame:
    """Vectors of whole numbers: each component times ``factor``, rounded down."""
    return vectors.withColumn("v", F.transform("v", lambda x: F.floor(x * F.lit(float(factor))).cast("double")))


def top_k(vectors: DataFrame, every: int = 100, k: int = 10, factor: int = 1024, pivots: int = PIVOTS) -> DataFrame:
    """The k highest inner products of each query vector, exactly.

    Queries are the rows whose vec_id is divisible by ``every``; candidates are
    all rows but those with the query's own vec_id.  Scores are integers, exact
    below 2^53.  Vectors that are null, empty or hold a null or non-finite
    component take no part, and only vectors of equal length are compared.
    Rows that repeat a vec_id each count as a candidate.  Returns query_id,
    rank, vec_id, score.
    """
    rows = scaled(usable(vectors), factor)
    chosen = [np.array(r["v"]) for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]

    def to_pivots(matrix: np.ndarray) -> bytes:
        same = [p for p in chosen if len(p) == matrix.shape[1]] or [np.zeros(matrix.shape[1])]
        return np.stack([np.sqrt(((matrix - p) ** 2).sum(1)) for p in same], axis=1).tobytes()

    def search(q: tuple, c: tuple) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        (q_ids, q_rows, q_far), (c_ids, c_rows, c_far) = q, c
        q_far = np.frombuffer(q_far).reshape(len(q_ids), -1)
        c_far = np.ascontiguousarray(np.frombuffer(c_far).reshape(len(c_ids), -1).T)
        c_norm = (c_rows ** 2).sum(1)
        for query, row, far in zip(q_ids.tolist(), q_rows, q_far):
            gap = np.abs(c_far[0] - far[0])
            for p in range(1, len(far)):
                np.maximum(gap, np.abs(c_far[p] - far[p]), out=gap)
            # Half a unit covers the rounding of the distances; scores are whole numbers.
            bound = (c_norm + row @ row - gap ** 2) / 2 + 0.5
            bound[c_ids == query] = -np.inf
            order = np.argsort(-bound)[:np.count_nonzero(c_ids != query)]
            ids, scores = c_ids[:0], np.empty(0)
            for at in range(0, len(order), STEP):
                if len(scores) >= k and bound[order[at]] < scores[-1]:
                    break
                part = order[at:at + STEP]
                ids = np.concatenate([ids, c_ids[part]])
                scores = np.concatenate([scores, c_rows[part] @ row])
                best = best_rows(scores, ids, k)
                ids, scores = ids[best], scores[best]
            yield query, ids, scores.astype("i8")

    return nearest(pair_blocks(vectors, rows, every, to_pivots), search, k, "long")
