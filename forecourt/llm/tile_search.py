"""Nearest neighbours by a block matrix join over int8 codes.

Vectors are rounded to int8 codes with one scale each.  The product of two
code blocks gives all inner products of a tile at once, each with a proven
error bound from the lengths of the rounding errors.  Only pairs that can be
among the k nearest within these bounds are recomputed from the vectors
themselves, and heaps merge the tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from forecourt.llm.vectors import best_rows, nearest, pair_blocks, usable

QUERY_ROWS = 256


def _coded(matrix: np.ndarray) -> bytes:
    """int8 codes of a block, as one byte per component."""
    top = np.abs(matrix).max(axis=1, keepdims=True)
    return np.rint(matrix / np.where(top > 0, top, 1) * 127).astype(np.int8).tobytes()


def _read_codes(rows: np.ndarray, codes: bytes) -> tuple[np.ndarray, ...]:
    """Codes as floats that multiply exactly, scale, length, and length of the rounding error of each row."""
    code = np.frombuffer(codes, dtype=np.int8).reshape(rows.shape)
    scale = np.abs(rows).max(axis=1) / 127
    error = np.sqrt(((rows - code * scale[:, None]) ** 2).sum(1))
    exact = np.float32 if rows.shape[1] * 127 * 127 < 1 << 24 else np.float64
    return code.astype(exact), scale, np.sqrt((rows ** 2).sum(1)), error


def neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The k nearest vectors of each query by inner product.

    Queries are the rows whose vec_id is divisible by ``every``; candidates are
    all rows but those with the query's own vec_id.  The error bounds lose no
    neighbour, so recall is 1.  Vectors that are null, empty or zero, or hold a
    null or non-finite component, take no part, and only vectors of equal
    length are compared.  Returns query_id, rank, vec_id, score (double).
    """
    def search(q: tuple, c: tuple) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        (q_ids, q_rows, q_codes), (c_ids, c_rows, c_codes) = q, c
        c_code, c_scale, c_length, c_error = _read_codes(c_rows, c_codes)
        q_code, q_scale, q_length, q_error = _read_codes(q_rows, q_codes)
        for at in range(0, len(q_ids), QUERY_ROWS):
            part = slice(at, at + QUERY_ROWS)
            about = (q_code[part] @ c_code.T) * q_scale[part, None] * c_scale
            off = q_error[part, None] * c_length + (q_length + q_error)[part, None] * c_error
            off += 1e-12 * q_length[part, None] * c_length
            for i, query in enumerate(q_ids[part].tolist()):
                other = c_ids != query
                low = np.where(other, about[i] - off[i], -np.inf)
                least = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
                near = np.flatnonzero(other & (about[i] + off[i] >= least))
                # Summed row by row in one order, so that equal vectors score equally to the last bit.
                scores = (c_rows[near] * q_rows[at + i]).sum(1)
                best = best_rows(scores, c_ids[near], k)
                yield query, c_ids[near][best], scores[best]

    rows = usable(vectors, nonzero=True)
    return nearest(pair_blocks(vectors, rows, every, _coded), search, k, "double")
