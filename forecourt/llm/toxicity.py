"""Toxicity scores from a subsequence string kernel and a linear support vector machine.

Two words are alike when they share letter sequences in the same order, gaps
allowed at a discount, so ``id-iot`` and ``idxiot`` stay close to ``idiot``.  A few
landmark words, found in the labelled texts, stand for all words (the Nyström
method): a text is described by how close its words come to each landmark, and
the support vector machine is trained on these descriptions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.hashing import chunks

LANDMARKS = 80
SAMPLE_ROWS = 12_000
LENGTH = 3
DECAY = 0.5
LONGEST = 24
MAX_WORDS = 300_000
PAIRS = 1024
CHUNK_BYTES = 1 << 20
# A power of a kernel is a kernel; this one keeps chance likeness of many words small.
POWER = 4
MOST = 3.0
_SPELLED = re.compile(r"(?<![^\W_])[^\W_](?:[\W_]{1,2}[^\W_](?![^\W_])){2,}")
_WORD = re.compile(r"[^\W_]+")
_INNER = re.compile(r"[-.*_'](?<=[^\W\d_].)(?=[^\W\d_])")  # the mark comes first, as few characters are one


class Model(NamedTuple):
    """Landmark words, their Nyström map, and the machine's weights."""

    landmarks: tuple[str, ...]
    basis: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float


def words_of(text: str | None) -> set[str]:
    """Distinct words in lower case; letters spelled out one by one, or parted by a mark, count as one word.

    Words longer than LONGEST letters are cut into overlapping parts.
    """
    text = (text or "").lower()
    words = set(_WORD.findall(text))
    words.update(re.sub(r"[\W_]", "", m) for m in _SPELLED.findall(text))
    if _INNER.search(text):
        words.update(w for part in text.split() if _INNER.search(part) for w in _WORD.findall(_INNER.sub("", part)))
    for word in [w for w in words if len(w) > LONGEST]:
        words.discard(word)
        words.update(word[i:i + LONGEST] for i in range(0, len(word), LONGEST // 2))
    return words


def _codes(words: list[str]) -> np.ndarray:
    return np.array([list(map(ord, w.ljust(LONGEST, "\0"))) for w in words], dtype="u4").reshape(len(words), LONGEST)


@lru_cache(maxsize=LONGEST + 1)
def _gaps(n: int) -> np.ndarray:
    """The discount between each position and every earlier one."""
    gap = np.subtract.outer(np.arange(n), np.arange(n)) - 1
    return np.where(gap >= 0, DECAY ** np.maximum(gap, 0), 0).astype("f4")


def string_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Subsequence kernel of LENGTH letters between paired rows of letter codes (0: no letter)."""
    same = np.float32(DECAY ** 2) * ((a.T[:, None] == b.T[None]) & (a.T[:, None] > 0))
    total = same
    for _ in range(LENGTH - 1):  # subsequences one letter longer, by where they end in both words
        before = np.tensordot(_gaps(a.shape[1]), total, 1)
        total = same * np.matmul(_gaps(b.shape[1]), before)
    return total.sum((0, 1))


class WordKernel:
    """Closeness of words to the landmarks, remembered for each word.

    ``max_words`` bounds the memory between two calls: beyond it, the next call
    starts afresh, which costs time but changes no result.
    """

    def __init__(self, landmarks: tuple[str, ...], max_words: int = MAX_WORDS):
        self._max_words = max_words
        self._marks = _codes(list(landmarks))
        self._own = np.sqrt(string_kernel(self._marks, self._marks))
        self._sets = [set(x) for x in landmarks]
        self._near: dict[str, tuple[np.ndarray, np.ndarray] | None] = {}
        self._by_letter: dict[str, int] = {}
        for i, letters in enumerate(self._sets):
            for letter in letters:
                self._by_letter[letter] = self._by_letter.get(letter, 0) | 1 << i
        self._letters = sorted(self._by_letter)

    def learn(self, words: list[str]) -> None:
        """Compare new words with the landmarks that share most of their letters."""
        if not words:
            return
        code = _codes(words)
        has = np.stack([(code == ord(c)).any(1) for c in self._letters], axis=1).astype("f4")
        mark_has = np.array([[c in s for c in self._letters] for s in self._sets], dtype="f4")
        shared = has @ mark_has.T
        w, m = np.nonzero(shared >= np.maximum(3, np.ceil(0.65 * mark_has.sum(1))))
        lengths = np.count_nonzero(code, axis=1)
        # Words of like length go together, so that short ones are not padded to long ones.
        order = np.argsort(lengths[w], kind="stable")
        w, m = w[order], m[order]
        value, used = np.zeros(len(w), dtype="f4"), np.unique(w)
        used, own = used[np.argsort(lengths[used], kind="stable")], np.zeros(len(words), dtype="f4")
        for at in range(0, len(used), PAIRS):
            part = used[at:at + PAIRS]
            a = code[part, :lengths[part].max()]
            own[part] = np.sqrt(string_kernel(a, a))
        for at in range(0, len(w), PAIRS):
            part = slice(at, at + PAIRS)
            b = self._marks[m[part]]
            a, b = code[w[part], :lengths[w[part]].max()], b[:, :np.count_nonzero(b, axis=1).max()]
            value[part] = string_kernel(a, b) / np.maximum(own[w[part]] * self._own[m[part]], 1e-9)
        order = np.argsort(w, kind="stable")
        w, m, value = w[order], m[order], value[order]
        near = value > 0.3
        self._near.update(dict.fromkeys(words))
        w, m, value = w[near], m[near], value[near]
        for i, at in zip(*np.unique(w, return_index=True)):
            end = np.searchsorted(w, i, side="right")
            self._near[words[i]] = (m[at:end], value[at:end] ** POWER)

    def describe(self, texts: list[str | None]) -> np.ndarray:
        """For each text, how close its words come to each landmark, summed over distinct words."""
        if len(self._near) > self._max_words:
            self._near.clear()
        words = [words_of(text) for text in texts]
        self.learn([w for w in set().union(*words) if w not in self._near])
        out = np.zeros((len(texts), len(self._sets)), dtype="f4")
        for row, own in zip(out, words):
            for found in filter(None, map(self._near.get, own)):
                row[found[0]] += found[1]
        return np.minimum(out, MOST)


@lru_cache(maxsize=1)  # a Python worker outlives the query, and so does what this holds
def _kernel(landmarks: tuple[str, ...]) -> WordKernel:
    return WordKernel(landmarks)


def _features(rows: DataFrame, landmarks: tuple[str, ...]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, CHUNK_BYTES):
                found = _kernel(landmarks).describe(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["toxic"], pa.array(found.tolist(), pa.list_(pa.float32()))],
                                                 names=["toxic", "x"])

    return rows.select(F.col("toxic").cast("int"), F.col("text").cast("string")).mapInArrow(run, "toxic int, x array<float>")


def choose_landmarks(rows: DataFrame, count: int = LANDMARKS) -> tuple[str, ...]:
    """Words that set toxic texts apart, none too close to another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                words = [w for w in words_of(text) if len(w) >= 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([toxic] * len(words), pa.int32()), pa.array(words, pa.string())], names=["toxic", "word"])

    words = rows.select(F.col("toxic").cast("int"), F.col("text").cast("string")).mapInArrow(run, "toxic int, word string")
    seen = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    lean = F.col("bad") / (F.col("good") + 1)
    top = [r["word"] for r in seen.where("bad >= 3").orderBy(lean.desc(), "word").limit(8 * count).collect()]
    chosen: list[str] = []
    for word in top:
        if len(chosen) < count and (not chosen or WordKernel(tuple(chosen)).describe([word]).max() < 0.5):
            chosen.append(word)
    return tuple(chosen)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Text and label of at most ``rows`` labelled documents, those with the smallest hash of their id.

    As many toxic as clean ones are taken where there are enough.  The ids are
    chosen first, so only chosen texts leave the scan.
    """
    known, order = labels.where("toxic in (0, 1) and doc_id is not null"), F.xxhash64("doc_id")
    bad, good = (known.where(F.col("toxic") == y).select("doc_id", "toxic").orderBy(order, "doc_id").limit(rows // 2)
                 for y in (1, 0))
    return docs.select("doc_id", "text").join(F.broadcast(bad.union(good)), "doc_id").where("text is not null")


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = 400) -> Model | None:
    """Fit the model on at most ``sample_rows`` documents (doc_id, text) that have a label (doc_id, toxic).

    Without both toxic and clean ones there is nothing to learn, and the result
    is None.
    """
    sample = labelled_sample(docs, labels, sample_rows).select("toxic", "text").repartition(32).persist()
    landmarks = choose_landmarks(sample)
    got = _features(sample, landmarks).collect() if landmarks else []
    sample.unpersist()
    y = np.array([r["toxic"] for r in got]) * 2.0 - 1
    if len(set(y)) < 2:
        return None
    marks = _codes(list(landmarks))
    left, right = np.divmod(np.arange(len(marks) ** 2), len(marks))
    gram = string_kernel(marks[left], marks[right]).reshape(len(marks), -1)
    gram = (gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))) ** POWER
    value, vector = np.linalg.eigh(gram + 1e-3 * np.eye(len(marks)))
    basis = vector / np.sqrt(np.maximum(value, 1e-3))
    x = np.array([r["x"] for r in got]) @ basis
    weight = np.where(y > 0, 0.5 / (y > 0).mean(), 0.5 / (y < 0).mean())
    w, b = np.zeros(x.shape[1]), 0.0
    for step in range(1, rounds + 1):  # squared hinge loss by accelerated-size gradient steps
        short = np.maximum(0, 1 - y * (x @ w + b)) * weight * y
        rate = 1 / (2 * (x ** 2).sum(1).mean() + 2)
        w += rate * (2 * x.T @ short / len(y) - 1e-4 * w)
        b += rate * 2 * short.mean()
    return Model(landmarks, basis, w, b, 3.0)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row; 0.5 or more means toxic.

    Whole texts are read.  A null or empty text has no words and scores as
    clean, and without a model every score is 0.
    """
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    direction = model.basis @ model.weights
    kept = [c for c in docs.columns if c != "toxicity"]
    # The text goes to Python and back once, beside the other columns.
    others = F.struct(F.lit(0).alias("_"), *[c for c in kept if c != "text"])
    whole = docs.select(others.alias("doc"), F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, CHUNK_BYTES):
                side = _kernel(model.landmarks).describe(part["text"].to_pylist()) @ direction + model.bias
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], part["text"], pa.array(1 / (1 + np.exp(-np.clip(model.slope * side, -50, 50))))],
                    names=["doc", "text", "toxicity"])

    doc_type = whole.schema["doc"].dataType.simpleString()
    scored = whole.mapInArrow(run, f"doc {doc_type}, text string, toxicity double")
    return scored.select(*("text" if c == "text" else F.col("doc")[c].alias(c) for c in kept), "toxicity")
