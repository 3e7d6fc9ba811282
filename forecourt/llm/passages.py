"""Passages that repeat across documents, cut where they repeat.

A byte goes when it lies in a string of 50 bytes that also starts in a document
with a smaller doc_id.  The work is split by anchors: of the 20-byte strings
within 50 bytes, the one with the smallest hash.  Equal strings of 50 bytes have
equal anchors, so only places with the same anchor need comparing.

1. Fragments of the anchors' hash range find anchors that several documents
   have.  Where all bytes around an anchor are equal too, the later documents
   lose them all.  This settles the inside of long repeats.
2. What is left are the edges of repeats.  The bytes around these anchors go to
   bins, each with a suffix array and its Burrows-Wheeler transform.  Starting
   from the empty string, intervals of equal suffixes are extended backwards by
   two bytes at a time, breadth first, so common prefixes come by increasing
   length.  Intervals of a single string are dropped on the way, and the
   expansion stops at 50 bytes.
3. An anchor with more edges than a bin should hold, such as a line that very
   many documents continue differently, would crowd one bin.  Its strings of 50
   bytes are told apart by their hashes instead.  These are dealt out by hash, packed,
   and of equal strings in a batch only those of the first document are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common import settled
from forecourt.llm.hashing import chunks, mixed, spans_hash

LEAST = 50
GRAM = 20
REACH = LEAST - GRAM
FRAGMENT_ROWS = 500_000
BATCH_ROWS = 400_000
BIN_ROWS = 12_000  # edges of one anchor that a bin takes
USUAL_ROWS = 3_000  # rows of an ordinary bin, whose arrays fit a processor's cache
DOCS_PER_RANGE = 8_000
STRING = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("content", "<i8"), ("start", "<u4")])


def _sliding(pick: np.ufunc, x: np.ndarray) -> np.ndarray:
    """Minimum or maximum of each REACH + 1 neighbours."""
    width = 1
    while 2 * width <= REACH + 1:
        x = pick(x[:-width], x[width:])
        width *= 2
    rest = REACH + 1 - width
    return pick(x[:len(x) - rest], x[rest:]) if rest else x


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, place in the text, hash, and hash of the bytes around, of every anchor.

    Anchors are chosen for small hashes, so theirs are mixed again to spread evenly.
    """
    size = np.array([len(t) for t in texts])
    end = np.cumsum(size)
    data = np.frombuffer(b"".join(texts), dtype="u1")
    none = np.empty(0, dtype="i8")
    if len(data) < LEAST:
        return none, none, none.astype("u8"), none.astype("u8")
    at = np.arange(len(data) - GRAM + 1)
    gram = spans_hash(data, at, at + GRAM) | np.uint64(1)
    text = np.repeat(np.arange(len(texts)), size)
    low = _sliding(np.minimum, gram)
    low[end[text[:len(low)]] - np.arange(len(low)) < LEAST] = 0  # these would run into the next text
    around = np.concatenate([np.zeros(REACH, dtype="u8"), low, np.zeros(REACH, dtype="u8")])
    at = np.flatnonzero(_sliding(np.maximum, around) == gram)
    text, start = text[at], (end - size)[text[at]]
    left, right = np.maximum(at - REACH, start), np.minimum(at + LEAST, end[text])
    return text, at - start, mixed(gram[at], 5), mixed(spans_hash(data, left, right) + (at - left).astype("u8"))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, all lowest bytes first and all highest last, so that high bytes of zero compress."""
    return numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="u1").reshape(4, -1).T.copy().view("<u4").ravel()


def _occurrences(fragments: int):
    """Anchors of each batch by fragment.

    Of equal places within the batch, only those of the first document are
    sent; the others are already known to be covered, and such rows go past
    the last fragment.
    """
    names = ["fragment", "docs", "owner", "place", "hash", "around"]
    types = [pa.int32()] + 5 * [pa.binary()]

    def rows_of(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        docs = np.concatenate([x[0] for x in found])
        base = np.cumsum([0] + [len(x[0]) for x in found])
        owner = np.concatenate([x[1] + b for x, b in zip(found, base)])
        place, anchor, around = (np.concatenate(x) for x in list(zip(*found))[2:])
        doc_id = docs[owner, 0]
        order = np.lexsort((doc_id, around, anchor))
        owner, doc_id, place, anchor, around = (x[order] for x in (owner, doc_id, place, anchor, around))
        new = np.diff(anchor, prepend=~anchor[:1]).astype(bool) | np.diff(around, prepend=~around[:1]).astype(bool)
        first = doc_id[np.flatnonzero(new)][np.cumsum(new) - 1] == doc_id
        fragment = (((anchor >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)).astype("i8")
        fragment[~first] += fragments
        order = np.argsort(fragment, kind="stable")
        cuts = np.flatnonzero(np.diff(fragment[order], prepend=-1, append=-1))
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            part = order[a:b]
            used, own = np.unique(owner[part], return_inverse=True)
            rows.append((int(fragment[part[0]]), docs[used].tobytes(), _packed(own), _packed(place[part]),
                         anchor[part].astype("<u4").tobytes(), around[part].astype("<u8").tobytes()))
        for a in range(0, len(rows), 64):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows[a:a + 64]), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for part in chunks(batch):
                docs = np.stack([part["doc_id"].to_numpy(), part["content"].to_numpy()], axis=1)
                found.append((docs, *find_anchors([t.encode() for t in part["text"].to_pylist()])))
                size += len(found[-1][1])
                if size > BATCH_ROWS:
                    yield from rows_of(found)
                    found, size = [], 0
        if size:
            yield from rows_of(found)

    return run


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Places of anchors that are covered, and of those whose edges need a closer look.

    The places are packed, one row for each range of documents; the lowest two
    bits of a place tell covered ones (0), edges (1) and edges of crowded anchors (2).  Equal bytes around an anchor are
    told by all 64 bits of their hash, as nothing checks the bytes again.
    """
    known = not len(group) or group["fragment"].iloc[0] >= group["fragments"].iloc[0]
    docs, columns, base = [], [], 0
    for row in group.itertuples():
        own = np.frombuffer(row.docs, dtype="i8").reshape(-1, 2)
        docs.append(own)
        columns.append([_unpacked(row.owner) + np.uint32(base), _unpacked(row.place),
                        np.frombuffer(row.hash, dtype="<u4"), np.frombuffer(row.around, dtype="<u8")])
        base += len(own)
    docs = np.concatenate(docs)
    owner, place, anchor, around = (np.concatenate(x) for x in zip(*columns))
    if known:
        covered, edge = np.ones(len(owner), dtype=bool), np.zeros(len(owner), dtype="u8")
    else:
        doc_id = docs[owner, 0]
        order = np.lexsort((doc_id, around, anchor))
        owner, place, anchor, around, doc_id = (x[order] for x in (owner, place, anchor, around, doc_id))
        other = np.diff(anchor.astype("i8"), prepend=-1) != 0
        new = other | (np.diff(around, prepend=~around[:1]) != 0)
        covered = doc_id > doc_id[np.flatnonzero(new)][np.cumsum(new) - 1]
        start = np.flatnonzero(other)
        several = np.minimum.reduceat(doc_id, start) < np.maximum.reduceat(doc_id, start)
        several &= np.add.reduceat(new.astype("i8"), start) > 1
        edge = (~covered & several[np.cumsum(other) - 1]).astype("u8")
        edge *= 1 + (np.add.reduceat(edge, start) > group["crowd"].iloc[0]).astype("u8")[np.cumsum(other) - 1]
    used = np.flatnonzero(covered | (edge > 0))
    ranges = np.uint64(group["ranges"].iloc[0])
    part = (((mixed(docs[:, 0]) >> np.uint64(32)) * ranges) >> np.uint64(32)).astype("i4")[owner[used]]
    order = np.argsort(part, kind="stable")
    used, part = used[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        own, at = np.unique(owner[used[a:b]], return_inverse=True)
        flagged = place[used[a:b]].astype("u8") * np.uint64(4) + edge[used[a:b]]
        rows.append((part[a], docs[own].tobytes(), at.astype("<u4").tobytes(), flagged.astype("<u8").tobytes()))
    return pd.DataFrame(rows, columns=["range", "docs", "owner", "place"])


def _gather(group: pd.DataFrame) -> pd.DataFrame:
    """One row per document of a range, with its covered places and its edges."""
    docs = [np.frombuffer(x, dtype="i8").reshape(-1, 2) for x in group["docs"]]
    base = np.cumsum([0] + [len(x) for x in docs])
    owner = np.concatenate([np.frombuffer(x, dtype="<u4") + b for x, b in zip(group["owner"], base)])
    place = np.frombuffer(b"".join(group["place"]), dtype="<u8")
    docs = np.concatenate(docs)
    order = np.lexsort(docs.T)
    new = (np.diff(docs[order], axis=0, prepend=~docs[order[:1]]) != 0).any(1)
    number = np.empty(len(docs), dtype="i8")
    number[order] = np.cumsum(new) - 1
    docs = docs[order[new]]
    order = np.argsort(number[owner], kind="stable")
    cuts = np.searchsorted(number[owner][order], np.arange(len(docs) + 1))
    at, kind = (place[order] >> np.uint64(2)).astype("<u4"), place[order] % np.uint64(4)
    return pd.DataFrame({"doc_id": docs[:, 0], "content": docs[:, 1]} | {
        name: [at[a:b][kind[a:b] == i].tobytes() for a, b in zip(cuts, cuts[1:])]
        for i, name in enumerate(("covered", "edges", "crowded"))})


def _by_document(found: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """doc_id, content and packed starts of the documents that ``found`` holds strings of."""
    found = found[np.lexsort((found["start"], found["content"], found["doc_id"]))]
    new = (np.diff(found["doc_id"]) != 0) | (np.diff(found["content"]) != 0)
    cuts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(found)]]) if len(found) else []
    for a, b in zip(cuts, cuts[1:]):
        yield int(found["doc_id"][a]), int(found["content"][a]), found["start"][a:b].tobytes()


def _first_and_later(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings of the first document that has them, and those that repeat one of a smaller doc_id."""
    found = found[np.lexsort((found["doc_id"], found["hash"]))]
    new = np.diff(found["hash"], prepend=~found["hash"][:1]) != 0
    later = found["doc_id"] > found["doc_id"][new][np.cumsum(new) - 1]
    return found[~later], found[later]


def _strings(found: np.ndarray, bins: int, groups: int) -> Iterator[tuple]:
    """Rows for the strings around crowded anchors.

    Those of the first document that has them in ``found`` go to the group of
    their hash, one packed row for each; groups count down from -1.  The others are
    known to repeat; their starts pass through the bins as one packed row per
    document, marked by a start of -1.
    """
    first, later = _first_and_later(found)
    group = (first["hash"] % np.uint64(groups)).astype("i8")
    order = np.lexsort((first["start"], first["doc_id"], group))
    first, group = first[order], group[order]
    cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        yield -1 - int(group[a]), 0, 0, 0, first[a:b].tobytes()
    for doc_id, content, starts in _by_document(later):
        yield doc_id % bins, doc_id, content, -1, starts


def _pieces(bins: int, groups: int):
    """The bytes around each edge anchor with the bin of that anchor, and the strings around crowded ones."""
    names = ["bin", "doc_id", "content", "start", "bytes"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def packed(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size, last = [], 0, None
        for batch in batches:
            for part in chunks(batch):
                rows = []
                for doc_id, content, text, edges, crowded in zip(
                        *(part[n].to_pylist() for n in ("doc_id", "content", "text", "edges", "crowded"))):
                    if edges is None or (doc_id, content) == last:  # equal rows follow each other
                        continue
                    last = doc_id, content
                    text = text.encode()
                    data = np.frombuffer(text, dtype="u1")
                    at = np.frombuffer(edges, dtype="<u4").astype("i8")
                    bin_ = spans_hash(data, at, at + GRAM) % np.uint64(bins)
                    rows += [(b, doc_id, content, max(0, i - REACH), text[max(0, i - REACH):i + LEAST])
                             for b, i in zip(bin_.tolist(), at.tolist())]
                    if crowded:
                        at = np.frombuffer(crowded, dtype="<u4").astype("i8")
                        start = np.unique(at[:, None] - np.arange(REACH + 1))
                        start = start[(start >= 0) & (start <= len(data) - LEAST)]
                        own = np.empty(len(start), dtype=STRING)
                        own["hash"], own["start"] = spans_hash(data, start, start + LEAST), start
                        own["doc_id"], own["content"] = doc_id, content
                        found.append(own)
                        size += len(start)
                yield from packed(rows)
                if size > BATCH_ROWS:
                    yield from packed(list(_strings(np.concatenate(found), bins, groups)))
                    found, size = [], 0
        if size:
            yield from packed(list(_strings(np.concatenate(found), bins, groups)))

    return run


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in rising order and their positions; equal ones keep their order.

    Where number and position fit into 64 bits together, sorting plain values
    is several times faster than sorting positions.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    both = np.sort(keys << bits | np.arange(len(keys)))
    return both >> bits, both & (1 << bits) - 1


def suffix_order(text: np.ndarray, depth: int = LEAST) -> np.ndarray:
    """Suffixes of many short strings, one per row, zero-padded, sorted by their first ``depth`` bytes at least.

    Bytes count from 1.  Returns positions in the flat array.  The padding
    counts as the end, so equal suffixes keep the order of their strings,
    however long these are.
    """
    rows, width = text.shape
    # Nine bits for each of the first four bytes, then ranks of twice the length each time.
    joint, reach = np.zeros((rows, width), dtype="i8"), 4
    for i in range(min(reach, width)):
        joint[:, :width - i] |= text[:, i:].astype("i8") << 9 * (3 - i)
    value, order = _sorted(joint.ravel())
    while reach < min(depth, width):
        rank = np.empty(rows * width, dtype="i8")
        rank[order] = np.cumsum(np.diff(value, prepend=value[:1]) != 0)
        rank = rank.reshape(rows, width)
        joint = rank * (int(rank.max(initial=0)) + 2)
        joint[:, :-reach] += np.where(text[:, reach:] > 0, rank[:, reach:] + 1, 0)
        value, order = _sorted(joint.ravel())
        reach *= 2
    return order


def repeated_starts(text: np.ndarray, doc_id: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Flat positions at which a string of ``least`` bytes starts that also starts in a row with a smaller doc_id.

    ``least`` is even.  Breadth-first backward extension: all intervals of one
    length are extended together.  An interval is the run of suffixes that begin
    with one string.
    """
    suffix = suffix_order(text, least)
    place = np.empty(len(suffix), dtype="i8")
    place[suffix] = np.arange(len(suffix))
    # The Burrows-Wheeler transform for two bytes at once: those before each suffix, and
    # where the suffix that begins with them stands in the order.
    before = np.zeros(text.shape, dtype="i8")
    before[:, 2:] = text[:, :-2].astype("i8") << 9 | text[:, 1:-1]
    before, longer = before.ravel()[suffix], place[suffix - 2]
    # Only a suffix with ``least`` bytes before it, none of them padding, can grow to that length.
    row = np.flatnonzero((suffix % text.shape[1] >= least) & (before & 511 > 0))
    interval = np.zeros(len(row), dtype="i8")
    for _ in range(least // 2):
        extended = interval << 18 | before[row]
        row, order = _sorted(longer[row])
        interval = extended[order]
        new = np.diff(interval, prepend=-1) != 0
        several = ~(new & np.append(new[1:], True))
        row, interval = row[several], np.cumsum(new)[several]
    if not len(row):
        return row
    found = suffix[row]
    owner = doc_id[found // text.shape[1]]
    new = np.diff(interval, prepend=-1) != 0
    lowest = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
    return np.sort(found[owner > lowest])


def _expand(group: pd.DataFrame) -> pd.DataFrame:
    """Places in the documents of one bin, or of one group of packed strings, at which a repeated string starts."""
    if len(group) and group["bin"].iloc[0] < 0:
        _, later = _first_and_later(np.frombuffer(b"".join(group["bytes"]), dtype=STRING))
        return pd.DataFrame(_by_document(later), columns=["doc_id", "content", "starts"])
    known = group[group["start"] < 0]
    out = pd.DataFrame({"doc_id": known["doc_id"], "content": known["content"], "starts": known["bytes"]})
    group = group[group["start"] >= 0]
    if not len(group):
        return out
    width = REACH + LEAST + 1
    text = np.zeros((len(group), width), dtype="i2")
    for row, piece in zip(text, group["bytes"]):
        row[:len(piece)] = np.frombuffer(piece, dtype="u1")
        row[:len(piece)] += 1
    at = repeated_starts(text, group["doc_id"].to_numpy())
    row, place = np.divmod(at, width)
    cuts = np.flatnonzero(np.diff(row, prepend=-1, append=-1))
    parts = group.iloc[row[cuts[:-1]]] if len(at) else group.iloc[:0]
    starts = [(place[a:b] + s).astype("<u4").tobytes() for a, b, s in zip(cuts, cuts[1:], parts["start"])]
    return pd.concat([out, pd.DataFrame({"doc_id": parts["doc_id"], "content": parts["content"], "starts": starts})])


def cut_repeats(docs: DataFrame, characters: bool = False, crowd: int = BIN_ROWS) -> DataFrame:
    """Add n_bytes, n_removed, n_spans and kept (the bytes that stay) to every row of ``docs``.

    Whole texts are compared as UTF-8 bytes, and matches never cross documents.
    A null text counts as empty.  Rows that share a doc_id do not count as
    repeats of each other; rows without doc_id stay whole.  Equal columns of
    ``docs`` are replaced.  With ``characters``, a character that a cut goes
    through goes as a whole, so that ``kept`` is valid UTF-8.  Anchors with more
    than ``crowd`` edges are compared string by string, by hashes of 64 bits.
    """
    names = ("n_bytes", "n_removed", "n_spans", "kept")
    others = [c for c in docs.columns if c not in (*names, "text")]
    # Both joins below read all of these columns, so Spark shuffles the texts once for the two.
    whole = docs.select(F.struct(*others).alias("doc"), F.col("text").cast("string").alias("text"),
                        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("content"))
    texts = whole.where("doc_id is not null and text is not null").select("doc_id", "content", "text")
    count, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    fragments = max(1, round((size or 0) / (REACH / 2 + 1) / FRAGMENT_ROWS))
    schema = "fragment int, docs binary, owner binary, place binary, hash binary, around binary"
    placed = settled(
        texts.mapInArrow(_occurrences(fragments), schema)
        .withColumn("fragments", F.lit(fragments)).withColumn("ranges", F.lit(max(1, count // DOCS_PER_RANGE)))
        .withColumn("crowd", F.lit(crowd))
        .groupBy("fragment").applyInPandas(_compare, "range int, docs binary, owner binary, place binary")
        .groupBy("range").applyInPandas(_gather, "doc_id long, content long, covered binary, edges binary, crowded binary"))

    open_ = placed.drop("covered").where(F.octet_length("edges") + F.octet_length("crowded") > 0)
    edges, crowded = placed.agg(*(F.sum(F.octet_length(c) / 4) for c in ("edges", "crowded"))).first()
    bins = max(1, round((edges or 0) / USUAL_ROWS))
    groups = max(1, round((crowded or 0) * (REACH + 1) / FRAGMENT_ROWS))
    starts = (whole.join(open_, ["doc_id", "content"], "left")
              .mapInArrow(_pieces(bins, groups), "bin int, doc_id long, content long, start long, bytes binary")
              .groupBy("bin").applyInPandas(_expand, "doc_id long, content long, starts binary"))
    starts = starts.groupBy("doc_id", "content").agg(F.collect_list("starts").alias("starts"))
    repeats = placed.select("doc_id", "content", "covered").join(starts, ["doc_id", "content"], "left")

    inner = whole.join(repeats, ["doc_id", "content"], "left").select("doc", "text", "covered", "starts")
    doc_type = inner.schema["doc"].dataType.simpleString()
    cut = inner.mapInArrow(_cut(characters), f"doc {doc_type}, text string, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select(*("text" if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c not in names), *names)


def _cut(characters: bool):
    """Cut the covered places and the repeated strings from the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows = []
                for text, covered, starts in zip(*(part[n].to_pylist() for n in ("text", "covered", "starts"))):
                    data = np.frombuffer((text or "").encode(), dtype="u1")
                    if not len(data) or not covered and not starts:
                        rows.append((len(data), 0, 0, data.tobytes()))
                        continue
                    change = np.zeros(len(data) + 1, dtype="i4")
                    for places, before in ((covered or b"", REACH), (b"".join(starts or []), 0)):
                        at = np.frombuffer(places, dtype="<u4").astype("i8")
                        np.add.at(change, np.maximum(at - before, 0), 1)
                        np.add.at(change, np.minimum(at + LEAST, len(data)), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    if characters:
                        first = data & 0xC0 != 0x80
                        gone = np.logical_or.reduceat(gone, np.flatnonzero(first))[np.cumsum(first) - 1]
                    spans = int((np.diff(gone.astype("i1"), prepend=0) == 1).sum())
                    rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], part["text"], *(pa.array(x, t) for x, t in zip(zip(*rows), 3 * [pa.int64()] + [pa.binary()]))],
                    names=["doc", "text", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text``; n_chars, if present, follows.

    A character that a cut goes through is dropped.
    """
    cut = cut_repeats(docs, characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    out = cut.withColumn("text", text)
    return (out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out).select(*docs.columns)
