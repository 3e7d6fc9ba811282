"""Files of token ids, with a minimal perfect hash index over the documents.

Shard files hold the bare ids of the documents in ascending doc_id order, 2
bytes each where the vocabulary allows it.  The index maps each document key to
its shard, offset and length.  It is a table with one row per part; a key's
hash names its part, and the part's minimal perfect hash function names its
slot there.  A slot also keeps a fingerprint of the key, so that unknown keys
are told apart.  A lookup costs the same for any number of documents.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm.common import settled
from forecourt.llm.hashing import mixed
from forecourt.llm.tokens import encoder

KEYS_PER_PART = 2048
ENCODE_ROWS = 256
ENTRIES = "doc_id long, copy long, shard string, shard_no int, offset long, n_tokens long, width int"
INDEX = "part int, levels array<binary>, slots binary"
_SLOT = np.dtype([("print", "<u4"), ("shard_no", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")])
_EMPTY_KEY = -0x5DEECE66D




def _keys(doc_id: pd.Series, copy: pd.Series) -> np.ndarray:
    """One number for each (doc_id, copy)."""
    base = mixed(doc_id.fillna(_EMPTY_KEY).to_numpy(dtype="i8"), 0)
    copy = copy.to_numpy(dtype="u8")
    return np.where(copy == 0, base, mixed(base + copy, 1))


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash function for distinct keys.

    Each level has two bits per key left.  A key that is alone on its bit stays
    there; the others go on to the next level.
    """
    levels = []
    while len(keys):
        if len(levels) == 64:
            raise ValueError("two document keys have the same hash")
        size = -(-2 * len(keys) // 8) * 8
        at = mixed(keys, len(levels) + 2) % np.uint64(size)
        alone = np.bincount(at.astype("i8"), minlength=size) == 1
        levels.append(np.packbits(alone))
        keys = keys[~alone[at.astype("i8")]]
    return levels


def slots_of(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Slot of each key, or -1; an unknown key may get any slot."""
    slot, taken, left = np.full(len(keys), -1), 0, np.arange(len(keys))
    for number, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, dtype="u1"))
        rank = np.cumsum(bits) - 1
        at = (mixed(keys[left], number + 2) % np.uint64(len(bits))).astype("i8")
        here = bits[at] == 1
        slot[left[here]] = taken + rank[at[here]]
        taken += int(bits.sum())
        left = left[~here]
    return slot


def _files(path: str) -> tuple[fs.FileSystem, str]:
    """File system and folder of a path, the same on every executor."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", path))


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode the texts in doc_id order into shard files under ``path``; one entry per document.

    A file is named for one attempt of a task, and the entries name the files,
    so leftovers of a lost attempt are never read.
    """
    width = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _files(path)
        store.create_dir(folder, recursive=True)
        name, number = f"shard-{uuid.uuid4().hex}", TaskContext.get().partitionId()
        offset, last, copy = 0, None, -1
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, ENCODE_ROWS):
                    part = batch.slice(at, ENCODE_ROWS)
                    found = encoder(tokenizer).encode(part["text"].to_pylist())
                    # Every document ends with the end id; the group is converted and written at once.
                    ids = np.frombuffer(end.join([*found, b""]), dtype="<u4").astype(f"<u{width}")
                    out.write(ids)
                    n = np.fromiter(map(len, found), "i8", len(found)) // 4 + 1
                    copies = []
                    for doc_id in part["doc_id"].to_pylist():
                        copy = copy + 1 if doc_id == last else 0
                        last = doc_id
                        copies.append(copy)
                    same = [pa.array([x] * len(found), f.type) for x, f in ((name, _ENTRY.field("shard")),
                            (number, _ENTRY.field("shard_no")), (width, _ENTRY.field("width")))]
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array(copies, pa.int64()), *same[:2], pa.array(offset + np.cumsum(n) - n),
                         pa.array(n), same[2]], schema=_ENTRY)
                    offset += int(n.sum())

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    return settled(ordered.mapInArrow(run, ENTRIES))


_ENTRY = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("shard", pa.string()), ("shard_no", pa.int32()),
                    ("offset", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())])


def _part(parts: int):
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(parts)).cast("int").alias("part")


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write ids, shard list and index of all documents under ``path``, a new folder.

    Rows that repeat a doc_id are told apart by ``copy``, counted from 0; a
    null doc_id is a key like any other.  A null text counts as empty.
    """
    entries = write_shards(docs, f"{path}/ids", tokenizer, end_id)
    parts = max(1, -(-entries.count() // KEYS_PER_PART))
    before = Window.orderBy("shard_no").rowsBetween(Window.unboundedPreceding, -1)
    (entries.groupBy("shard_no", "shard", "width").agg(F.sum("n_tokens").alias("n_tokens"))
     .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .withColumn("parts", F.lit(parts)).write.parquet(f"{path}/shards"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = _keys(group["doc_id"], group["copy"])
        levels = [x.tobytes() for x in perfect_hash(keys)]
        slots = np.empty(len(keys), dtype=_SLOT)
        at = slots_of(levels, keys)
        slots["print"][at] = mixed(keys, 99).astype("u4")
        for name in ("shard_no", "offset", "n_tokens"):
            slots[name][at] = group[name]
        return pd.DataFrame({"part": [group["part"].iloc[0]], "levels": [levels], "slots": [slots.tobytes()]})

    keyed = entries.select("doc_id", "copy", "shard_no", "offset", "n_tokens", _part(parts))
    keyed.groupBy("part").applyInPandas(build, INDEX).write.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Read the ids of the given keys (doc_id and optionally copy) back from the files.

    Returns doc_id, copy, start (ids of all documents before it), n_tokens and
    ids (unsigned 32-bit, little-endian).  Keys that are not stored give no row.
    """
    shards = spark.read.parquet(f"{path}/shards")
    first = shards.select("parts").first()
    if first is None:
        return spark.createDataFrame([], "doc_id long, copy long, start long, n_tokens long, ids binary")
    keys = keys if "copy" in keys.columns else keys.withColumn("copy", F.lit(0))
    keys = keys.select(F.col("doc_id").cast("long"), F.col("copy").cast("long")).distinct()
    asked = keys.groupBy(_part(first["parts"])).agg(F.collect_list(F.struct("doc_id", "copy")).alias("asked"))

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                wanted = pd.DataFrame([(k["doc_id"], k["copy"]) for k in row.asked],
                                      columns=["doc_id", "copy"]).astype("Int64")
                key = _keys(wanted["doc_id"], wanted["copy"])
                slots, at = np.frombuffer(row.slots, dtype=_SLOT), slots_of(row.levels, key)
                known = (at >= 0) & (slots["print"][at] == mixed(key, 99).astype("u4"))
                found = slots[at[known]]
                yield wanted[known].assign(**{n: found[n] for n in ("shard_no", "offset", "n_tokens")})

    places = spark.read.parquet(f"{path}/index").join(asked, "part").mapInPandas(
        look_up, "doc_id long, copy long, shard_no int, offset long, n_tokens long")
    located = places.join(shards.select("shard_no", "shard", "start", "width"), "shard_no").select(
        "doc_id", "copy", "shard", "offset", "width", (F.col("start") + F.col("offset")).alias("start"), "n_tokens")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _files(f"{path}/ids")
        for frame in frames:
            for at in range(0, len(frame), ENCODE_ROWS):
                part, ids = frame.iloc[at:at + ENCODE_ROWS], []
                for name, rows in part.groupby("shard", sort=False):
                    with store.open_input_file(f"{folder}/{name}") as file:
                        for r in rows.itertuples():
                            raw = file.read_at(r.n_tokens * r.width, r.offset * r.width)
                            ids.append((r.Index, np.frombuffer(raw, dtype=f"<u{r.width}").astype("<u4").tobytes()))
                yield part.assign(ids=pd.Series(dict(ids)))[["doc_id", "copy", "start", "n_tokens", "ids"]]

    return located.repartitionByRange("start").sortWithinPartitions("start").mapInPandas(
        read, "doc_id long, copy long, start long, n_tokens long, ids binary")
