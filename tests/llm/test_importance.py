"""Importance resampling against a plain count, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from forecourt.llm import importance

TEXTS = ["One two, THREE four-five " * 8, None, "", "...", "é É ß7 x", "word " * 20, "a b c d e f g h i j k l m n o p q r s",
         *[" ".join(f"w{i * j % 23}" for j in range(1, 19 + i % 5)) + " the target" for i in range(60)]]
TARGET = ["the target has words w1 w2 w3", "w1 w2 w3 the target", None, "É"]


def features(text: str | None) -> tuple[int, Counter]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), Counter(crc32(r.encode()) % 10_000 for r in runs)


def expected(texts: dict[int, str | None]) -> set[tuple]:
    own = {i: features(t) for i, t in texts.items()}
    s, t = (sum((c for _, c in x), Counter()) for x in (own.values(), map(features, TARGET)))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = {}
    for i, (_, counts) in own.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in counts.items())
        rows[i] = (i, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    able = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    rank = {i: n for n, i in enumerate(able[:len(able) * 5 // 100], 1)}
    return {(*r, rank.get(i)) for i, r in rows.items()}


def test_equals_plain_count(spark):
    texts = dict(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 7, "clash") for i, t in texts.items()], "doc_id long, text string, rank int, part string")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    rows = importance.resample(docs.repartition(5), target).collect()
    assert len(rows) == len(texts) and set(map(tuple, rows)) == expected(texts)
    drawn = importance.resampled(docs, target)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in rows if r.rank}


def test_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a " * 20)] * 30 + [(3, "b " * 25)] * 30, "doc_id long, text string")
    nothing = docs.limit(0)
    assert importance.resample(nothing, docs).count() == 0
    rows = importance.resample(docs, nothing).collect()
    assert len(rows) == 60 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
