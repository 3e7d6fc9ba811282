"""The stages of the corpus pipeline on small tables that the test builds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from forecourt.llm import passages, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, size string"


def table(spark, texts):
    """Made-up documents; the last two columns clash with names that the operators use."""
    rows = [(i, t, None, "web" if i % 2 else None, None if t is None else len(t), "mine", "large") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(start: int, words: int = 60) -> str:
    return " ".join(f"w{(start * 7919 + i * 104729) % 99991}" for i in range(words))


def test_one_document_of_each_group_stays(spark):
    long = prose(1)
    texts = [long, long, long + " tail", prose(2), None, "", "two words", "two words"]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, texts), "")
    assert kept.columns == table(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6]


def test_repeated_passage_goes_from_later_documents(spark):
    shared = prose(3, 20)
    docs = table(spark, [f"first {shared}", f"{shared} last", None, "", prose(4)])
    rows = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [rows[i].text for i in range(4)] == [f"first {shared}", " last", None, ""]
    assert rows[1].n_chars == 5 and rows[1].component_id == "mine" and rows[4].text == prose(4)


def test_equal_rows_are_no_repeats_of_each_other(spark):
    docs = table(spark, [prose(5)])
    rows = passages.cut_repeats(docs.union(docs).union(docs)).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0]


@pytest.mark.parametrize("texts", [[], [None, ""], [prose(i, 5 + 40 * i) for i in range(9)]])
def test_mixed_documents_fill_windows(spark, texts):
    docs = table(spark, texts)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.collect()} <= set(texts)
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == set(range(len(texts)))


@pytest.mark.parametrize("least", [50, 4])
def test_repeated_starts_equal_brute_force(least):
    random, width = np.random.default_rng(3), 81
    text, common = np.zeros((300, width), dtype="i2"), random.integers(1, 4, 200)
    for row, size, at in zip(text, random.integers(0, width, len(text)), random.integers(0, 100, len(text))):
        row[:size] = common[at:at + size]
    doc_id = random.integers(0, 100, len(text))
    starts = [(i * width + j, text[i, j:j + least].tobytes(), doc_id[i])
              for i in range(len(text)) for j in range(np.count_nonzero(text[i]) - least + 1)]
    first: dict[bytes, int] = {}
    for _, string, doc in starts:
        first[string] = min(doc, first.get(string, doc))
    assert passages.repeated_starts(text, doc_id, least).tolist() == [p for p, string, doc in starts if doc > first[string]]


def test_suffixes_are_sorted_no_further_than_asked():
    text = np.tile(np.arange(1, 82, dtype="i2"), (2, 1))
    text[:, 40:] = 7
    text[0, 80] = 9  # beyond the depth, so both rows keep their order
    order = passages.suffix_order(text, 8).tolist()
    assert order.index(0) < order.index(81)


def test_strings_around_a_crowded_anchor_travel_packed():
    # Made-up texts that share a line and go on differently.
    texts = [f"{i:04d} a line that very many documents continue differently {prose(i, 9)}" for i in range(200)]
    places = np.array([30], dtype="<u4").tobytes()
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(200)), "content": list(range(200)), "text": texts,
                                        "edges": [b""] * 200, "crowded": [places] * 200})
    sent = pa.Table.from_batches(passages._pieces(3, 2)(iter([batch]))).to_pandas()
    assert len(sent) <= 2 + 200, "a row for each string"
    found = pd.concat([passages._expand(group) for _, group in sent.groupby("bin")])
    shared = len(" a line that very many documents continue differently w") - passages.LEAST + 1
    repeated = {r.doc_id: np.frombuffer(r.starts, dtype="<u4").tolist() for r in found.itertuples()}
    assert 0 not in repeated and len(repeated) == 199
    assert all(set(range(4, 4 + shared)) <= set(starts) for starts in repeated.values())


def test_a_worker_keeps_the_words_of_one_model_only():
    for landmarks in (("first",), ("second",)):
        toxicity._kernel(landmarks)
    assert toxicity._kernel.cache_info().currsize == 1
