"""Blocks of vectors, and the pairing of query blocks with candidate blocks.

A block is one row with packed arrays.  Query blocks form the rows of a grid
and stripes of candidate blocks its columns.  Each cell of the grid is one key of
a join, so a task reads a bounded part of both tables and nothing that grows is
broadcast.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.common import settled

BLOCK_ROWS = 2048
STRIPE_ROWS = 8192  # candidates of one cell, about
LEAST_BLOCKS = 4    # keeps the search of a small table parallel
BLOCK_TYPE = "ids binary, vectors binary, extra binary"
_BLOCK = pa.schema([("ids", pa.binary()), ("vectors", pa.binary()), ("extra", pa.binary())])

Vectors = np.ndarray


def usable(vectors: DataFrame, column: str = "embedding", nonzero: bool = False) -> DataFrame:
    """Rows as vec_id and ``v``, without vectors that are null or empty or hold a null or non-finite component."""
    v = F.col(column).cast("array<double>")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", v.alias("v")).where(
        F.col("vec_id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0) & ~bad)
    return rows.where(F.exists("v", lambda x: x != 0)) if nonzero else rows


def blocks(rows: DataFrame, extra: Callable[[Vectors], bytes]) -> DataFrame:
    """Pack vec_id and v into blocks of up to BLOCK_ROWS rows, as they lie in each partition.

    ``extra`` computes what the search wants to know of a block beforehand.
    Vectors of different lengths go to different blocks.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["vec_id"], dtype="<i8")
            lengths = np.diff(np.asarray(batch["v"].offsets))
            flat = batch["v"].flatten().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                matrix = flat[np.repeat(lengths == length, lengths)].reshape(-1, length)
                for at in range(0, len(same), BLOCK_ROWS):
                    part = np.ascontiguousarray(matrix[at:at + BLOCK_ROWS], dtype="<f8")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x], type=pa.binary()) for x in
                         (ids[same[at:at + BLOCK_ROWS]].tobytes(), part.tobytes(), extra(part))], schema=_BLOCK)

    return rows.mapInArrow(pack, BLOCK_TYPE)


def pair_blocks(vectors: DataFrame, rows: DataFrame, every: int, extra: Callable[[Vectors], bytes]) -> DataFrame:
    """Every candidate block beside every query block, once: columns ``q`` and ``c``.

    ``rows`` are the usable rows of ``vectors``; queries are those whose vec_id
    is divisible by ``every``.  They are gathered into full blocks first, so the
    candidates are copied once per BLOCK_ROWS queries, however many files the
    table has.
    """
    asked = F.col("vec_id") % every == 0
    # Counts of ids alone; unusable vectors among them only make the blocks smaller.
    total, wanted = vectors.select(F.count("vec_id"), F.count_if(asked)).first()
    height, width = max(LEAST_BLOCKS, -(-wanted // BLOCK_ROWS)), max(1, -(-total // STRIPE_ROWS))

    def place(parts: int) -> Column:
        return F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    queries = settled(blocks(rows.where(asked).repartition(height), extra))
    q = queries.select(place(height).alias("line"), F.struct("*").alias("q")).select("line", each(width).alias("stripe"), "q")
    c = blocks(rows, extra).select(place(width).alias("stripe"), F.struct("*").alias("c")) \
        .select(each(height).alias("line"), "stripe", "c")
    return c.join(q, ["line", "stripe"]).select("q", "c")


def nearest(pairs: DataFrame, search: Callable[..., Iterator[tuple[int, Vectors, Vectors]]], k: int,
            score: str) -> DataFrame:
    """Run ``search`` on each pair of blocks and keep the k best candidates of each query.

    ``search`` gets ids, vectors and extra bytes of both blocks and yields
    (query id, candidate ids, scores).  Each task keeps a heap of k for every
    query of a batch; the heaps of all tasks are merged by query.  Ties go to
    the smaller vec_id.  Returns query_id, rank, vec_id, score.
    """
    number = pa.int64() if score == "long" else pa.float64()
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", number)])

    def unpacked(block: pa.StructScalar) -> tuple[Vectors, Vectors, bytes]:
        ids = np.frombuffer(block["ids"].as_py(), dtype="<i8")
        return ids, np.frombuffer(block["vectors"].as_py(), dtype="<f8").reshape(len(ids), -1), block["extra"].as_py()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heaps = defaultdict(list)
            for q, c in zip(batch["q"], batch["c"]):
                q, c = unpacked(q), unpacked(c)
                if q[1].shape[1] != c[1].shape[1]:
                    continue
                for query, ids, scores in search(q, c):
                    found = zip(scores.tolist(), (-ids).tolist())
                    heaps[query] = heapq.nlargest(k, [*heaps[query], *found])
            rows = [(query, -low, best) for query, heap in heaps.items() for best, low in heap]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], type=f.type) for i, f in enumerate(schema)], schema=schema)

    found = pairs.mapInArrow(run, f"query_id long, vec_id long, score {score}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_rows(score: Vectors, ids: Vectors, k: int) -> Vectors:
    """Positions of the k highest scores, ties to smaller ids."""
    near = np.arange(len(score))
    if len(score) > k:
        near = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    return near[np.lexsort((ids[near], -score[near]))[:k]]
