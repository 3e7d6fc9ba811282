"""Near duplicates by word shingles: an exact Jaccard join with vertical partitioning.

The order of all shingles (by hash) is cut into fragments.  Each fragment
counts on its own, and the partial counts are summed.

1. Texts with the same shingles form a class; only classes are compared.
2. For every class, the fragments count the shingles that some other class
   has too.  A class that shares less than the threshold of its shingles can
   have no partner, and drops out.  Few are left.
3. Among these, shingles are ordered from rare to common.  Two similar sets
   must share one of their first few, so only these make candidate pairs.
   At first, all classes with a shingle meet one leader only; where that
   leaves several components, those outside the largest meet all others.
4. Candidate pairs are checked by their overlap in each fragment, summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common import connected_components, settled, small_enough
from forecourt.llm.hashing import chunks, mixed, spans_hash

WORDS = 5
BATCH_ROWS = 2_000_000
FRAGMENT_ROWS = 1_500_000
SEGMENT_BITS = 2
LEADER_TURNS = 2
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PLACE = mixed(np.arange(WORDS), 11) | np.uint64(1)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A-Z count as lower case, words part at ASCII white space.  A text of fewer
    than WORDS words has one shingle, all its words; one without words none.
    """
    parts = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", dtype="u1")
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    word = spans_hash(data, starts, ends)
    first = np.searchsorted(starts, np.cumsum([0] + [len(p) + 1 for p in parts]))
    rolled = np.zeros(max(0, len(word) - WORDS + 1), dtype="u8")
    for i in range(WORDS):
        rolled += word[i:i + len(rolled)] * _PLACE[i]
    rolled = mixed(rolled, 1)
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(rolled[a:b - WORDS + 1]))
        else:
            sets.append(mixed((word[a:b] * _PLACE[:b - a]).sum(keepdims=True, dtype="u8"), 2 + b - a)[:b - a])
    return sets


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Small parts of the batches with their shingle sets."""
    for batch in batches:
        for part in chunks(batch):
            yield part, shingle_sets(part["text"].to_pylist())


def _set_key(shingles: np.ndarray) -> bytes | None:
    """128 bits that stand for a set."""
    if not len(shingles):
        return None
    return np.array([mixed(shingles, 3).sum(dtype="u8"), mixed(shingles, 4).sum(dtype="u8")], dtype=">u8").tobytes()


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, sets in _set_batches(batches):
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(map(_set_key, sets), pa.binary())],
            names=["doc_id", "n", "key"])


def _postings(fragments: int):
    """Shingles of each batch by fragment, with the sets that have them.

    A shingle that several sets of the batch have is sent once, without owner,
    and counted for them at once: such a row goes past the last fragment.
    """
    names = ["fragment", "hashes", "owner", "owners"]

    def rows_of(sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.array([0, *sets], dtype="u8")
        shingle = np.concatenate(list(sets.values()))
        owner = np.repeat(np.arange(1, len(keys), dtype="u4"), [len(s) for s in sets.values()])
        order = np.argsort(shingle)
        shingle, owner = shingle[order], owner[order]
        new = np.diff(shingle, prepend=~shingle[:1]) != 0
        alone = new & np.append(new[1:], True)
        count = np.bincount(owner[~alone], minlength=len(keys))
        known = np.flatnonzero(count)
        rows = [(fragments + int(keys[1] % np.uint64(fragments)), b"", count[known].astype("<u4").tobytes(),
                 keys[known].tobytes())]
        owner[~alone] = 0
        shingle, owner = shingle[new], owner[new]
        fragment = ((shingle >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(fragment.astype("i8"), prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            own, at = np.unique(owner[a:b], return_inverse=True)
            rows.append((int(fragment[a]), shingle[a:b].astype("<u4").tobytes(),
                         at.astype("<u2" if len(own) <= 1 << 16 else "<u4").tobytes(), keys[own].tobytes()))
        for a in range(0, len(rows), 64):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows[a:a + 64]), [pa.int32()] + 3 * [pa.binary()])], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = {}, 0
        for _, found in _set_batches(batches):
            sets.update((int.from_bytes(_set_key(s)[:8]), s) for s in found if len(s))
            size += sum(map(len, found))
            if size > BATCH_ROWS:
                yield from rows_of(sets)
                sets, size = {}, 0
        if sets:
            yield from rows_of(sets)

    return run


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """For each set, how many of its shingles in this fragment another set has too.

    Counts are packed, one row for each range of sets.
    """
    hashes, owners, count = [], [], []
    for row in group.itertuples():
        own = np.frombuffer(row.owners, dtype="u8")
        if row.hashes:
            hashes.append(np.frombuffer(row.hashes, dtype="<u4"))
            owners.append(own[np.frombuffer(row.owner, dtype=f"<u{len(row.owner) // len(hashes[-1])}")])
        else:
            count.append((own, np.frombuffer(row.owner, dtype="<u4")))
    if hashes:
        shingle, owner = np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort((owner, shingle))
        shingle, owner = shingle[order], owner[order]
        new = np.diff(shingle.astype("i8"), prepend=-1) != 0
        other = new | (np.diff(owner, prepend=~owner[:1]) != 0)
        shingle, owner, new = shingle[other], owner[other], new[other]
        many = ~(new & np.append(new[1:], True)) & (owner != 0)
        count.append(np.unique(owner[many], return_counts=True))
    own, times = (np.concatenate(x) for x in zip(*count))
    ranges = max(1, int(group["fragments"].iloc[0]) // 4)
    part = ((own >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    return pd.DataFrame([(int(r), own[part == r].tobytes(), times[part == r].astype("<u4").tobytes()) for r in np.unique(part)],
                        columns=["sets", "keys", "counts"])


def _summed(group: pd.DataFrame) -> pd.DataFrame:
    """Partial counts of a range of sets, summed per set."""
    keys, at = np.unique(np.frombuffer(b"".join(group["keys"]), dtype="u8"), return_inverse=True)
    counts = np.bincount(at, np.frombuffer(b"".join(group["counts"]), dtype="<u4"), len(keys))
    return pd.DataFrame({"set": keys.view("i8"), "shared": counts.astype("i8")})


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
    for part, sets in _set_batches(batches):
        rows = []
        for key, node, shingles in zip(part["key"].to_pylist(), part["node"].to_pylist(), sets):
            if _set_key(shingles) == key:
                cuts = np.searchsorted(shingles >> np.uint64(64 - SEGMENT_BITS), np.arange((1 << SEGMENT_BITS) + 1))
                rows += [(node, len(shingles), i, shingles[a:b].view("i8"))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                             names=["node", "n", "segment", "shingles"])


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose overlaps, counted by segment and summed, reach the threshold."""
    a = segments.select(F.col("node").alias("a"), F.col("n").alias("n_a"), "segment", F.col("shingles").alias("of_a"))
    b = segments.select(F.col("node").alias("b"), F.col("n").alias("n_b"), "segment", F.col("shingles").alias("of_b"))
    same = F.sum(F.size(F.array_intersect("of_a", "of_b")))
    return (pairs.join(a, "a").join(b, ["b", "segment"]).groupBy("a", "b", "n_a", "n_b").agg(same.alias("same"))
            .where(100 * F.col("same") >= percent * (F.col("n_a") + F.col("n_b") - F.col("same"))).select("a", "b"))


def _pairs(x: DataFrame, y: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that meet in a shingle and can still reach the threshold.

    ``place`` is where the shingle stands in a set's order, so it bounds the overlap.
    """
    most = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    return (x.alias("x").join(y.alias("y"), "shingle").where("x.component != y.component")
            .where((100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n")))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, links chained.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group, one row per row of ``docs``.  No link is lost and none is guessed,
    but for hash collisions, which 64 bits make negligible.  A text without
    words, null or empty, is linked with nothing; so is a row without doc_id,
    whose component_id is null.  Very long texts are compared whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    classes = settled(texts.mapInArrow(_classes, "doc_id long, n long, key binary"))
    fragments = max(1, round((classes.agg(F.sum("n")).first()[0] or 0) / FRAGMENT_ROWS))
    shared = (texts.select("text").mapInArrow(_postings(fragments), "fragment int, hashes binary, owner binary, owners binary")
              .withColumn("fragments", F.lit(fragments))
              .groupBy("fragment").applyInPandas(_shared, "sets int, keys binary, counts binary")
              .groupBy("sets").applyInPandas(_summed, "set long, shared long"))
    sets = classes.where("doc_id is not null and key is not null").groupBy("key", "n").agg(F.min("doc_id").alias("doc_id"))
    start = F.conv(F.hex(F.substring("key", 1, 8)), 16, -10).cast("long")
    left = settled(sets.join(shared, start == F.col("set")).where(100 * F.col("shared") >= percent * F.col("n"))
                   .select("doc_id", "key", F.monotonically_increasing_id().alias("node")))
    segments = settled(texts.join(small_enough(left), "doc_id").dropDuplicates(["node", "text"])
                       .mapInArrow(_segments, "node long, n long, segment int, shingles array<long>"))

    postings = segments.select("node", "n", F.explode("shingles").alias("shingle"))
    common = postings.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = (postings.join(common, "shingle").groupBy("node", "n")
              .agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("order")))
    # Shingles that no other set has come first in the order; they can't match.
    own = F.col("n") - F.size("order")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    lists = settled(ranked.where(first > own).select(
        "node", "n", own.alias("own"), F.posexplode(F.slice("order", F.lit(1), (first - own).cast("int"))).alias("at", "x"))
        .select("node", "n", (F.col("own") / F.col("n")).alias("apart"), F.col("x.shingle").alias("shingle"),
                (F.col("own") + F.col("at") + 1).alias("place")))

    placed, links = lists.withColumn("component", F.col("node")), None
    for turn in range(LEADER_TURNS + 1):
        size = placed.groupBy("shingle", "component").agg(
            F.count("*").alias("size"), F.min(F.struct("apart", F.xxhash64("node"), "node", "n", "place", "component")).alias("y"))
        # The set that differs least from the others in the largest component leads.
        largest = size.groupBy("shingle").agg(
            F.max_by("y", F.struct("size", -F.col("y.apart"), -F.col("y.col2"))).alias("y"), F.count("*").alias("components")
        ).where("components > 1").select("shingle", "y.*")
        if turn < LEADER_TURNS:
            pairs = _pairs(placed, largest, percent)
        else:
            split = placed.join(largest.select("shingle", F.col("component").alias("most")), "shingle")
            pairs = _pairs(split.where("component != most"), split, percent)
        found = _linked(pairs, segments, percent)
        links = settled(links.union(found) if links else found)
        groups = connected_components(links)
        placed = settled(lists.join(groups.withColumnRenamed("component", "group"), "node", "left")
                         .withColumn("component", F.coalesce("group", "node")).drop("group"))
    groups = groups.join(left, "node").select("key", "component")

    labelled = settled(classes.join(groups, "key", "left").select(
        "doc_id", "n", F.coalesce(F.col("component").cast("string").cast("binary"), "key").alias("label")))
    lowest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id")).alias("component_id"))
