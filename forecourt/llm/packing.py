"""Packing of documents into training windows by multiway differencing.

A document is cut into whole windows and a tail; the tail is cut into small
pieces.  The pieces are dealt into bins of about BIN_WINDOWS windows.  Within a
bin, the Karmarkar-Karp method starts with one partition per piece and keeps
merging the two most uneven partitions, largest window onto smallest, which
leaves windows of nearly equal length.  If one exceeds the capacity, the bin
gets one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tokens import encoder

WINDOW = 1024
TAIL_PIECE = 256
BIN_WINDOWS = 96
ENCODE_ROWS = 256

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("doc_tokens", pa.int64()), ("ids", pa.binary())])


def cut_points(tokens: int, window: int = WINDOW, piece: int = TAIL_PIECE) -> list[int]:
    """Where the pieces of a document begin, and its end."""
    whole = tokens // window * window
    parts = -(-(tokens - whole) // piece)
    return [*range(0, whole, window), *(whole + (tokens - whole) * i // parts for i in range(parts)), tokens]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text, add ``end_id``, and cut it into pieces of at most one window.

    ``tokenizer`` is a tokenizer definition.  ``ids`` holds unsigned 32-bit ids,
    little-endian.  A null text counts as empty and is one piece with the end
    id only.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODE_ROWS):
                part = batch.slice(at, ENCODE_ROWS)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    ids += end
                    cuts = cut_points(len(ids) // 4)
                    rows += [(doc_id, a, b - a, cuts[-1], ids[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, type=f.type) for x, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` groups of nearly equal size; returns the item numbers of each group."""
    # A partition lists its windows that are not empty as (size, items), largest first.
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        # With empty windows in front of b's rising sizes, the largest of a meets the smallest of b.
        free, rising = windows - len(b), b[::-1]
        both = a[:free] + [(x + y, i + j) for (x, i), (y, j) in zip(a[free:], rising)] + rising[max(0, len(a) - free):]
        both.sort(key=lambda w: -w[0])
        spread = both[0][0] - (both[-1][0] if len(both) == windows else 0)
        heapq.heappush(heap, (-spread, order, both))
        order += 1
    return [items for _, items in heap[0][2]] if heap else []


def windows_of(sizes: list[int], capacity: int = WINDOW) -> list[list[int]]:
    """Groups of items within ``capacity``, as few as differencing finds."""
    count = -(-sum(sizes) // capacity)
    while True:
        groups = differencing(sizes, count)
        if all(sum(sizes[i] for i in group) <= capacity for group in groups):
            return groups
        count += 1


def pack(pieces: DataFrame, bins: int) -> DataFrame:
    """Add sequence_id and offset to every piece; other columns pass through.

    ``pieces`` needs ``length``, at most WINDOW.  Pieces are dealt to ``bins``
    bins by their position, so repeated rows and long documents spread.
    """
    dealt = pieces.withColumn("bin", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(bins)))
    names = pieces.columns

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["length"].to_numpy()
        whole, tails = (sizes == WINDOW).nonzero()[0], (sizes < WINDOW).nonzero()[0]
        found = windows_of(sizes[tails].tolist())
        rows, window, offset = list(whole), list(range(len(whole))), [0] * len(whole)
        for number, items in enumerate(found, len(whole)):
            at = 0
            for i in items:
                rows.append(tails[i])
                window.append(number)
                offset.append(at)
                at += int(sizes[tails[i]])
        first = int(group["bin"].iloc[0]) << 24
        return group.iloc[rows][names].assign(sequence_id=[first + w for w in window], offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("bin").applyInPandas(run, f"{schema}, sequence_id long, offset long")


def bin_count(docs: DataFrame) -> int:
    """Number of bins for a table, from the length of its texts (about a token per three bytes)."""
    tokens = docs.agg(F.sum(F.octet_length("text") / 3 + 1)).first()[0] or 0
    return max(1, round(tokens / (WINDOW * BIN_WINDOWS)))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Pieces of all documents with their ids, sequence and offset.

    Every id lies in exactly one piece.  Sequences never exceed WINDOW ids.
    Repeated rows are packed as documents of their own; an empty table gives no
    rows.
    """
    return pack(token_pieces(docs, tokenizer, end_id), bin_count(docs))


def packed_layout(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """The layout of ``pack_documents`` without the ids: each piece has their checksum instead."""
    pieces = token_pieces(docs, tokenizer, end_id).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(pieces, bin_count(docs))
