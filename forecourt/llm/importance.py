"""Importance resampling towards a target distribution of word n-grams.

Runs of one to three words fall into buckets by checksum.  A bucket gains
weight by how much more common it is in the target texts than in the corpus,
and a document weighs what its buckets gain.  Adding Gumbel noise to the
weights and taking the highest draws documents without replacement, each in
proportion to the exponential of its weight.

Texts are handled in Arrow arrays: words are split and encoded as dictionary
indices, neighbouring indices form the n-grams, and only distinct n-grams of a
batch are checksummed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.common import settled
from forecourt.llm.hashing import chunks

BUCKETS = 10_000
LONGEST_RUN = 3
CHUNK_BYTES = 1 << 20
# All of ASCII but digits and lower-case letters; other characters belong to words.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words of all texts in order, with the row of the text that each belongs to."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=NO_WORD)
    flat, row = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(flat), 0)
    return row.filter(real).to_numpy(), flat.filter(real).dictionary_encode()


def runs(texts: pa.Array, longest: int = LONGEST_RUN) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of 1, then 2, up to ``longest`` words inside a text: rows, indices into distinct runs, and their checksums."""
    row, found = words(texts)
    single = found.indices.to_numpy()
    spaced = [b" " + w.encode() for w in found.dictionary.to_pylist()]
    index, sums = single, [crc32(w[1:]) for w in spaced]
    yield row, index, np.array(sums, dtype="i8")
    for n in range(1, longest):
        # The runs found last, each with the next word where its text goes on.
        on = np.flatnonzero(row[:len(row) - n] == row[n:])
        pairs = np.full(max(0, len(row) - n), -1, dtype="i8")
        pairs[on] = index[on].astype("i8") << 32 | single[on + n]
        distinct = pa.array(pairs, mask=pairs < 0).dictionary_encode()
        both = distinct.dictionary.to_numpy()
        sums = [crc32(spaced[b], sums[a]) for a, b in zip((both >> 32).tolist(), (both & 0xFFFFFFFF).tolist())]
        index = distinct.indices.fill_null(0).to_numpy()
        yield row[on], index[on], np.array(sums, dtype="i8")


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket; every task sends one row per bucket at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype="i8")
        for batch in batches:
            for part in chunks(batch, CHUNK_BYTES):
                for _, index, sums in runs(part["text"]):
                    total += np.bincount((sums % buckets)[index], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, dtype="i8")
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the corpus, rounded down."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype="i8")


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, CHUNK_BYTES):
                n, found = part.num_rows, []
                weight = np.zeros(n)
                for row, index, sums in runs(part["text"]):
                    found.append(np.bincount(row, minlength=n))
                    weight += np.bincount(row, gains[sums % len(gains)][index], minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(found[0]), pa.array(sum(found)), pa.array(weight.astype("i8"))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents so that their n-grams resemble those of the ``target`` texts.

    ``docs`` has doc_id and text, ``target`` has text.  Only documents of at
    least ``least_words`` words can be drawn, and the number drawn is a share of
    these, rounded down.  A draw depends on the document's id, its weight and
    ``seed`` alone.  Returns doc_id, n_features, weight, score and rank for
    every row; ``rank`` counts from 1 by falling score, ties to the smaller
    doc_id, and is null for documents not drawn.

    Null and empty texts have no words and weigh 0.  Rows that repeat a doc_id
    share their noise and are drawn one by one; null ids count as an empty id
    and come first among ties.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scored = settled(weighed(docs, gains).withColumn(
        "score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))))
    columns = ["doc_id", "n_features", "weight", "score"]
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    # A global sort puts ranks in the order of partitions; their sizes give each one's first rank.
    placed = settled(able.select(*columns).orderBy(F.desc("score"), "doc_id").select(
        *columns, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count("*").alias("n"), F.min("place").alias("first")).select(
        "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    rank = F.col("place") - F.col("first") + F.col("start") + 1
    ranked = placed.join(F.broadcast(starts), "part").select(*columns, F.when(rank <= drawn, rank).alias("rank"))
    return ranked.union(scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5) -> DataFrame:
    """The drawn documents with all their columns; a repeated doc_id comes with each of its rows once."""
    drawn = resample(docs, target, percent).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["doc_id"]), "left_semi")
