"""Hard negatives by exact inner products, with candidates pruned coordinate by coordinate.

Candidates lie in buckets of similar length, each with one sorted list per
coordinate.  To reach a wanted score, a candidate's angle to the anchor must be
small, which leaves a feasible value range for every coordinate.  The ranges of
the anchor's few largest coordinates are looked up in the sorted lists and
intersected; only what is left is multiplied out.

Candidates are spread over stripes of bounded size, and every anchor visits
every stripe, so a task holds one stripe and reads anchors past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.common import settled
from forecourt.llm.pivot_search import scaled
from forecourt.llm.vectors import best_rows, usable

BUCKET_ROWS = 2048
STRIPE_NUMBERS = 8_000_000
FOCUS = 5
# Covers the rounding of lengths, angles and single-precision coordinates.
SLACK = 1e-5
_FAR = 1 << 62
_FOUND = pa.schema([("anchor_id", pa.int64()), ("near", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def same_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors ``v`` of a batch, for each number of components."""
    width = np.diff(np.asarray(batch["v"].offsets))
    flat = batch["v"].flatten().to_numpy(zero_copy_only=False)
    for n in np.unique(width):
        yield np.flatnonzero(width == n), flat[np.repeat(width == n, width)].reshape(-1, n)


class Bucket:
    """Candidates of similar length with a sorted list for every coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        length = np.sqrt((rows ** 2).sum(1))
        self.longest = length.max()
        self.unit = (rows / np.where(length > 0, length, 1)[:, None]).T.astype("f4")
        self.order = self.unit.argsort(axis=1).astype("u2")
        self.values = np.take_along_axis(self.unit, self.order.astype("i8"), axis=1)

    def feasible(self, anchor: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Rows that can have at least this cosine with the anchor (a unit vector), by its focus coordinates."""
        angle, at = np.arccos(max(cosine, -1.0)), np.arccos(np.clip(anchor[focus], -1, 1))
        low = np.cos(np.minimum(np.pi, at + angle)) - SLACK
        high = np.cos(np.maximum(0, at - angle)) + SLACK
        ranges = [(np.searchsorted(self.values[f], a), np.searchsorted(self.values[f], b, "right"))
                  for f, a, b in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        rows = self.order[focus[first], slice(*ranges[first])]
        for i, f in enumerate(focus):
            if i != first:
                value = self.unit[f, rows]
                rows = rows[(value >= low[i]) & (value <= high[i])]
        return rows


def search(anchor: np.ndarray, anchor_id: int, label: int, windows: list[tuple[int, int]], buckets: list[Bucket],
           k: int, same: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (lowest, highest score), the ids and scores of the k best candidates inside it.

    Buckets come longest first, so the first one that is too short ends the search.
    """
    length = np.sqrt(anchor @ anchor)
    unit = anchor / (length or 1)
    focus = np.argsort(-np.abs(unit))[:FOCUS]
    best = [(np.empty(0, "i8"), np.empty(0, "i8")) for _ in windows]
    for bucket in buckets:
        wanted = min(max(low, scores[-1]) if len(scores) == k else low
                     for (low, _), (_, scores) in zip(windows, best))
        reach = length * bucket.longest * (1 + 1e-9)
        if wanted > reach:
            break
        rows = bucket.feasible(unit, focus, wanted / reach) if wanted > 0 else np.arange(len(bucket.ids))
        rows = rows[((bucket.labels[rows] == label) == same) & (bucket.ids[rows] != anchor_id)]
        scores = (bucket.rows[rows] @ anchor).astype("i8")
        for i, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            ids = np.concatenate([best[i][0], bucket.ids[rows[inside]]])
            both = np.concatenate([best[i][1], scores[inside]])
            top = best_rows(both, ids, k)
            best[i] = ids[top], both[top]
    return best


def _best_in_windows(anchors: DataFrame, candidates: DataFrame, stripes: int, k: int, same: bool) -> DataFrame:
    """The k best candidates with the anchor's label (``same``) or another one, for each window of an anchor.

    ``anchors`` has vec_id, label, v and ``windows``, an array of (near, low,
    high), where ``near`` names the window.  Returns anchor_id, near, vec_id,
    score, rank.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripe, parts, buckets = None, {}, {}
        for batch in batches:
            at, kind = (batch[c].to_numpy() for c in ("stripe", "kind"))
            cuts = np.flatnonzero(np.diff(at * 2 + kind, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if stripe != at[a]:
                    stripe, parts, buckets = at[a], {}, {}
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                if kind[a] == 0:
                    for rows, matrix in same_length(part):
                        parts.setdefault(matrix.shape[1], []).append((ids[rows], labels[rows], matrix))
                    continue
                for width, found in parts.items():
                    whole = [np.concatenate(x) for x in zip(*found)]
                    buckets[width] = [Bucket(*(x[i:i + BUCKET_ROWS] for x in whole))
                                      for i in range(0, len(whole[0]), BUCKET_ROWS)]
                parts = {}
                windows, out = part["windows"].to_pylist(), []
                for rows, matrix in same_length(part):
                    for row, anchor in zip(rows, matrix):
                        limits = [(w["low"], w["high"]) for w in windows[row]]
                        best = search(anchor, ids[row], labels[row], limits, buckets.get(len(anchor), []), k, same)
                        out += [(ids[row], w["near"], i, s) for w, (near, scores) in zip(windows[row], best)
                                for i, s in zip(near, scores)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)] or
                                                 [pa.array([], pa.int64())] * 4, schema=_FOUND)

    columns = ["stripe", "kind", "vec_id", "label", "v", "windows"]
    held = candidates.select(F.pmod(F.xxhash64("vec_id"), F.lit(stripes)).cast("int").alias("stripe"),
                             F.lit(0).alias("kind"), "vec_id", "label", "v",
                             F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"),
                           F.lit(1).alias("kind"), "vec_id", "label", "v", "windows")
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    found = (held.union(asked).repartition(stripes, "stripe").sortWithinPartitions("stripe", "kind", length.desc())
             .select(*columns).mapInArrow(run, "anchor_id long, near long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "near").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, lowest: int = 80,
         highest: int = 100, factor: int = 256, stripe_numbers: int = STRIPE_NUMBERS) -> DataFrame:
    """Vectors of another label that score almost as high as an anchor's nearest vectors of its own label.

    ``vectors`` has vec_id, label (whole numbers) and embedding.  Components
    are multiplied by ``factor`` and rounded down, and scores are inner
    products, exact below 2^53.  Anchors are the rows whose vec_id is
    divisible by ``every``; each anchor's positives are its ``positives``
    highest-scoring other rows of the same label.  For every positive, the
    result has the ``negatives`` highest-scoring rows of other labels between
    ``lowest`` and ``highest`` percent of the positive's score.  Ties go to the
    smaller vec_id.

    Rows take no part if their id, label or vector is null, or the vector is
    empty or holds a null or non-finite component; vectors of different
    lengths are never compared.  Rows that repeat a vec_id each count as a
    candidate, but never for an anchor of that id, and such an anchor is
    asked for once.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score; an anchor without positives or negatives
    has no row.
    """
    # The label travels inside the id through the shared check of vectors.
    named = vectors.where("vec_id is not null and label is not null").select(
        F.struct("vec_id", F.col("label").cast("long").alias("label")).alias("vec_id"), "embedding")
    rows = settled(scaled(usable(named), factor).select("vec_id.vec_id", "vec_id.label", "v"))
    count, numbers = rows.agg(F.count("*"), F.coalesce(F.sum(F.size("v")), F.lit(0))).first()
    # Small tables are still spread over all cores while a stripe fills a bucket.
    stripes = 1 + max(numbers // stripe_numbers, min(vectors.sparkSession.sparkContext.defaultParallelism, count // BUCKET_ROWS))
    anchors = (rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("own"))
               .select("vec_id", "own.*"))
    window = "named_struct('near', {}, 'low', {}, 'high', {})"
    anywhere = F.array(F.expr(window.format("0L", f"{-_FAR}L", f"{_FAR}L")))
    near = settled(_best_in_windows(anchors.withColumn("windows", anywhere), rows, stripes, positives, True)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Whole scores between the two shares: the lower end rounded up, the upper one down.
    low = f"-((-{lowest} * near - pmod(-{lowest} * near, 100L)) div 100)"
    high = f"(({highest} * near - pmod({highest} * near, 100L)) div 100)"
    limits = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("nears")).select(
        F.col("anchor_id").alias("vec_id"),
        F.expr(f"filter(transform(nears, near -> {window.format('near', low, high)}), w -> w.low <= w.high)").alias("windows")
        ).where("size(windows) > 0")
    below = _best_in_windows(anchors.join(limits, "vec_id"), rows, stripes, negatives, False)
    return near.join(below.withColumnRenamed("near", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
