"""Language identification: held-out accuracy on the test documents, and odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import language


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_counts_equal_a_plain_count():
    texts = ["Ab ab, C1É", None, "", "123", "ab x", "ééé " * 50]
    rows, buckets, n = language._counts(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        plain = Counter()
        for word in "".join(c.lower() if c.isalpha() else " " for c in text or "").split():
            runs, starts = language.letter_runs([word])
            assert len(runs) == starts[-1] == 3 * len(word) + 1
            plain.update(runs.tolist())
        assert dict(zip(buckets[rows == i].tolist(), n[rows == i].tolist())) == plain


def test_document_frequencies_cover_every_text(spark):
    texts = ["ab", "ab ab", "b", None, ""] * 3
    count, df = language.document_frequencies(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4))
    assert count == 15 and df.max() == 9 and df.sum() == 3 * (7 + 7 + 4)


def test_held_out_accuracy(documents):
    model = language.train(documents.where("doc_id % 3 != 0"))
    rows = language.identify(documents.where("doc_id % 3 = 0 and lang is not null"), model).collect()
    known = [r for r in rows if r.language != language.UNKNOWN]
    right = np.array([r.language == r.lang for r in known])
    assert right.mean() >= 0.97 and len(known) > 0.95 * len(rows)
    assert abs(np.mean([r.confidence for r in known]) - right.mean()) < 0.05
    assert (model.weights != 0).mean() < 0.9  # the penalty leaves weights out


def test_odd_rows(spark, documents):
    model = language.train(documents)
    odd = [(1, None, "x"), (2, "", "x"), (3, "12 34 !", "x"), (4, "the " * 100_000, "x"), (None, "of the thing", None)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, language string")
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [found[i].language for i in (1, 2, 3, 4, None)] == ["und"] * 3 + ["en"] * 2
    assert all(0 <= r.confidence <= 1 for r in found.values())
    assert language.identify(docs.limit(0), model).count() == 0
    assert language.train(docs.selectExpr("doc_id", "text", "null as lang")) is None
    assert {r.language for r in language.identify(docs, None).collect()} == {"und"}
