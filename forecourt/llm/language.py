"""Language identification by sparse logistic regression on character n-grams.

Runs of one to three letters inside a word, its edges included, are hashed to
buckets and weighed by term frequency and inverse document frequency.  A
multinomial logistic regression is trained on them one text at a time, by
following the regularised leader with an elastic net, which leaves most weights
at zero.  A temperature, fitted on texts kept aside, turns its outputs into
honest probabilities.

All sums are taken over the distinct words of a batch first, so a word that
occurs often costs little.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.common import settled, small_enough
from forecourt.llm.hashing import chunks, mixed

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
LONGEST_RUN = 3
SAMPLE_ROWS = 6_000
UNKNOWN = "und"
# Brings features of a text, which sum to about 1, to a size that suits the learning rate.
SCALE = 30.0
_MULTIPLIER = np.uint64(0x100000001B3)


class Model(NamedTuple):
    """Languages, one weight per bucket and language with the document frequencies worked in, and a bias."""

    languages: tuple[str, ...]
    buckets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The words of all texts in order: row of the text, index into the distinct words, and these words."""
    split = pc.split_pattern_regex(pc.utf8_lower(texts), pattern=r"[^\pL]+")
    flat, row = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(flat), 0)
    found = flat.filter(real).dictionary_encode()
    return row.filter(real).to_numpy(), found.indices.to_numpy(), found.dictionary.to_pylist()


def letter_runs(distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter runs of each word, word after word, and where each word's runs start (and the last end)."""
    letters = np.frombuffer("".join(f" {w} " for w in distinct).encode("utf-32-le"), dtype="<u4").astype("u8")
    ends = np.cumsum([len(w) + 2 for w in distinct])
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(letters))
    found = np.zeros((len(letters), LONGEST_RUN), dtype="u8")
    run = np.zeros(len(letters), dtype="u8")
    for n in range(LONGEST_RUN):
        run[:len(run) - n] = run[:len(run) - n] * _MULTIPLIER + letters[n:]
        found[:, n] = mixed(run, n) >> np.uint64(64 - BUCKET_BITS)
    real = left[:, None] > np.arange(LONGEST_RUN)
    real[:, 0] = letters != 32
    starts = np.concatenate([[0], np.cumsum(real.sum(1))])[np.concatenate([[0], ends])]
    return found[real].astype("i8"), starts


def _counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and count of every bucket that occurs in a text, by text and bucket."""
    row, index, distinct = words(texts)
    if not distinct:
        return (np.empty(0, "i8"),) * 3
    pair, times = np.unique(row.astype("i8") << 32 | index, return_counts=True)
    runs, starts = letter_runs(distinct)
    word = pair & 0xFFFFFFFF
    n = np.diff(starts)[word]
    first = np.repeat(starts[word] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    key, back = np.unique(np.repeat(pair >> 32, n) << BUCKET_BITS | runs[first + np.arange(len(first))], return_inverse=True)
    return key >> BUCKET_BITS, key & (BUCKETS - 1), np.bincount(back, np.repeat(times, n)).astype("i8")


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and how many of them each bucket occurs in; every task sends one row per bucket at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, dtype="i8")
        for batch in batches:
            total[BUCKETS] += batch.num_rows
            for part in chunks(batch):
                total += np.bincount(_counts(part["text"])[1], minlength=BUCKETS + 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    out = np.zeros(BUCKETS + 1, dtype="i8")
    counted = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return int(out[-1]), out[:-1]


def _sample(docs: DataFrame, rows: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, buckets and term frequencies of at most ``rows`` texts, as many of each language as there are."""
    keys = docs.select("doc_id", "lang")
    sizes = small_enough(settled(keys.groupBy("lang").agg(F.count("*").alias("size"))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # About twice the wanted rows of each language, so that no task sorts all of a common one.
    some = keys.join(sizes, "lang").withColumn("draw", draw).where(F.col("draw") * F.col("size") < 2 * rows)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    chosen = (some.withColumn("nth", nth).where(F.col("nth") <= rows)
              .orderBy("nth", "lang").limit(rows).select("doc_id").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                row, bucket, n = _counts(part["text"])
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
                spans = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["lang"], pa.array([bucket[s].astype("u2").tobytes() for s in spans], pa.binary()),
                     pa.array([(n[s] / max(1, n[s].sum())).astype("f4").tobytes() for s in spans], pa.binary())],
                    names=["lang", "buckets", "share"])

    texts = docs.join(F.broadcast(chosen), "doc_id").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    got = texts.mapInArrow(run, "lang string, buckets binary, share binary").collect()
    # Copies of rows that share a doc_id could exceed the bound.
    found = sorted((r["lang"], bytes(r["buckets"]), bytes(r["share"])) for r in got if r["buckets"])[:rows]
    return [(lang, np.frombuffer(b, "u2").astype("i8"), np.frombuffer(s, "f4")) for lang, b, s in found]


def _chances(outputs: np.ndarray) -> np.ndarray:
    powers = np.exp(outputs - outputs.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class Leader:
    """Follow-the-regularised-leader with per-weight learning rates and an elastic net."""

    def __init__(self, features: int, classes: int, rate: float, l1: float, l2: float):
        self._sums, self._squares = np.zeros((2, features, classes))
        self._rate, self._l1, self._l2 = rate, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self._sums[at], self._squares[at]
        return np.where(np.abs(z) > self._l1, (np.sign(z) * self._l1 - z) / ((1 + np.sqrt(n)) / self._rate + self._l2), 0)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        miss = _chances(x @ w)
        miss[label] -= 1
        slope, n = np.outer(x, miss), self._squares[at]
        self._sums[at] += slope - (np.sqrt(n + slope ** 2) - np.sqrt(n)) / self._rate * w
        self._squares[at] = n + slope ** 2


def _temperature(outputs: np.ndarray, labels: np.ndarray) -> float:
    """The inverse temperature that makes the true labels likeliest; the loss is convex in it."""
    low, high = 0.01, 100.0

    def loss(by: float) -> float:
        return -np.log(_chances(outputs * by)[np.arange(len(labels)), labels] + 1e-300).mean()

    for _ in range(60):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    return (low + high) / 2


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, epochs: int = 3, rate: float = 0.5, l1: float = 0.05,
          l2: float = 0.1) -> Model | None:
    """Fit the model on labelled texts (columns doc_id, text, lang).

    Document frequencies cover all rows that have a language.  The weights are
    fitted on at most ``sample_rows`` of them, chosen by a hash of doc_id and
    spread evenly over the languages; a fifth of these only sets the
    temperature.  Rows without an id, a text or a letter are not learned from.
    Without any row to learn from the result is None.
    """
    rows = docs.where("text is not null and lang is not null and doc_id is not null")
    sample = _sample(rows, sample_rows)
    if not sample:
        return None
    languages = tuple(sorted({lang for lang, _, _ in sample}))
    count, df = document_frequencies(rows)
    rarity = SCALE * (np.log((1 + count) / (1 + df)) + 1)
    labels = np.array([languages.index(lang) for lang, _, _ in sample])
    order = np.random.default_rng(0).permutation(len(sample))
    aside, learned = order[:len(order) // 5], order[len(order) // 5:]
    leader = Leader(BUCKETS + 1, len(languages), rate, l1, l2)

    def features(i: int) -> tuple[np.ndarray, np.ndarray]:
        _, buckets, share = sample[i]
        return np.append(buckets, BUCKETS), np.append(share * rarity[buckets], 1.0)  # the last one is the bias

    for _ in range(epochs):
        for i in learned:
            leader.learn(*features(i), labels[i])
    weights = leader.weights()
    if len(aside):
        outputs = np.array([x @ weights[at] for at, x in map(features, aside)])
        weights = weights * _temperature(outputs, labels[aside])
    kept = np.flatnonzero(weights[:-1].any(axis=1))
    return Model(languages, kept, (weights[:-1] * rarity[:, None])[kept], weights[-1])


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``language`` and ``confidence``, its probability, to every row, judged by the whole text.

    A text that is null or has no letter is ``und`` with confidence 0, as is
    every text without a model.  Columns of these two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("language", "confidence")]
    if model is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"))
    whole = docs.select(F.struct(*kept).alias("doc"), F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((BUCKETS, len(model.languages) + 1))
        table[model.buckets, :-1] = model.weights
        table[:, -1] = 1  # counts the runs
        for batch in batches:
            for part in chunks(batch):
                row, index, distinct = words(part["text"])
                total = np.zeros((part.num_rows, table.shape[1]))
                if distinct:
                    runs, starts = letter_runs(distinct)
                    of_word = np.add.reduceat(table[runs], starts[:-1])
                    first = np.flatnonzero(np.diff(row, prepend=-1))
                    total[row[first]] = np.add.reduceat(of_word[index], first)
                chance = _chances(total[:, :-1] / np.maximum(total[:, -1:], 1) + model.bias)
                best, some = chance.argmax(axis=1), total[:, -1] > 0
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.array(np.where(some, np.array(model.languages, dtype=object)[best], UNKNOWN), pa.string()),
                     pa.array(np.where(some, chance.max(axis=1), 0.0))], names=["doc", "language", "confidence"])

    doc_type = whole.schema["doc"].dataType.simpleString()
    return whole.mapInArrow(run, f"doc {doc_type}, language string, confidence double").select("doc.*", "language", "confidence")
