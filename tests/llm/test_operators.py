"""Operators for training data against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forecourt.llm import (
    mixing, packing, passages, pivot_search, queries, rollups, shingle_join, tile_search, token_store, toxicity, url_filter,
)
from forecourt.llm.tokens import BYTE_FILE, WORD_FILE, PieceEncoder, read_tokenizer
from forecourt.session import scratch_path

# Made-up texts: copies, near copies, shared passages, null, empty, short and long ones.
BASE = " ".join(f"word{i % 97} t{i * i % 31}" for i in range(120))
PASSAGE = "this passage of the text stands in several of the documents without any change"
TEXTS = [BASE, BASE, BASE.replace("word50", "other"), "a b c", "A  b\nC", None, "", " \n ", f"é {PASSAGE} one", f"two {PASSAGE}",
         "x" * 3000, "x" * 60, " ".join(map(str, range(5000))), "tail  two   spaces\n\n\nend ² don't"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", 0, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_pieces_encode_as_whole_texts():
    for file in (WORD_FILE, BYTE_FILE):
        definition = read_tokenizer(file)
        whole = Tokenizer.from_str(definition)
        expected = [np.array(whole.encode(t or "", add_special_tokens=False).ids, dtype="<u4").tobytes() for t in TEXTS]
        assert PieceEncoder(definition, max_pieces=10).encode(TEXTS) == expected


def test_windows_hold_every_id_once(docs):
    definition = read_tokenizer(BYTE_FILE)
    rows = packing.pack_documents(docs, definition).toPandas()
    whole = Tokenizer.from_str(definition)
    for i, text in enumerate(TEXTS):
        own = rows[rows.doc_id == i * 7].sort_values("start")
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(map(bytes, own.ids)) == np.array(ids, dtype="<u4").tobytes()
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        assert list(window.offset) == [0, *np.cumsum(window.length)[:-1]]
        assert window.length.sum() <= packing.WINDOW
    assert packing.pack_documents(docs.limit(0), definition).count() == 0


def test_differencing_balances():
    sizes = [int(x) for x in np.random.default_rng(3).integers(1, 256, 500)]
    groups = packing.differencing(sizes, 60)
    assert sorted(i for g in groups for i in g) == list(range(500))
    sums = [sum(sizes[i] for i in g) for g in groups]
    assert max(sums) - min(sums) <= 10


def test_store_round_trip_and_unknown_keys(spark, docs):
    path, definition = scratch_path(spark, "store"), read_tokenizer(WORD_FILE)
    token_store.write_store(docs.union(docs.limit(1)), path, definition)
    keys = docs.select("doc_id").union(spark.createDataFrame([(5,)], "doc_id long"))
    rows = token_store.read_documents(spark, path, keys).toPandas().sort_values("doc_id")
    assert list(rows.doc_id) == [i * 7 for i in range(len(TEXTS))]
    whole = Tokenizer.from_str(definition)
    for text, ids in zip(TEXTS, rows.ids):
        assert list(np.frombuffer(ids, "<u4")) == whole.encode(text or "", add_special_tokens=False).ids + [1]
    second = spark.createDataFrame([(0, 1)], "doc_id long, copy long")
    assert token_store.read_documents(spark, path, second).first().start == rows.n_tokens.iloc[0]


def test_totals_follow_changes_once(spark, docs):
    store, counts = scratch_path(spark, "totals"), rollups.count_tokens(docs, {"w": read_tokenizer(WORD_FILE)})
    added = counts.selectExpr("source", "lang", "tokenizer", "tokens", "1 as sign")
    for _ in range(2):
        rollups.apply_batch(added, store, "a")
    old = added.drop("sign").where("source = 's1'")
    rollups.apply_batch(rollups.revision(old, old.selectExpr("source", "lang", "tokenizer", "tokens + 1 as tokens")), store, "b")
    rollups.apply_batch(added.where("source = 's2'").selectExpr("source", "lang", "tokenizer", "tokens", "-1 as sign"), store, "c")
    expected = Counter()
    for r in added.collect():
        if r.source != "s2":
            expected[r.source, r.lang] += r.tokens + (r.source == "s1")
    assert {(r.source, r.lang): r.tokens for r in rollups.totals(spark, store).collect()} == expected


def test_totals_count_every_document(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    expected = Counter()
    for name, file in (("word_bpe", WORD_FILE), ("byte_bpe", BYTE_FILE)):
        whole = Tokenizer.from_str(read_tokenizer(file))
        for r in docs.collect():
            expected[r.source, r.lang, name, "documents"] += 1
            expected[r.source, r.lang, name, "tokens"] += len(whole.encode(r.text or "", add_special_tokens=False).ids)
    found = queries.token_totals(spark, scratch).collect()
    assert {(r.source, r.lang, r.tokenizer, c): r[c] for r in found for c in ("documents", "tokens")} == expected


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 9), None if i % 4 == 0 else f"s{i % 4}") for i in range(400)] + [(400, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).toPandas()
    assert len(mix) == 401 and mix.copies.max() <= 3
    by = mix.assign(taken=mix.copies * mix["size"]).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert math.isclose(by.target.sum(), by["size"].sum())
    assert ((by.taken - by.target).abs() <= 4.5).all() and (by.target <= 3 * by["size"]).all()
    assert mixing.mixed_documents(docs).count() == mix.copies.sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    urls = {"http://A.org/x1?q": "block", "http://b.a.org/x": "block", "http://ba.org/x": "allow", "http://a.org/y": "allow",
            "http://a.org": "none", "a.org/x": "none", "": "none", None: "none"}
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    assert {r.url: r.verdict for r in url_filter.judge_urls(pages, rules, "none").collect()} == urls
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0), "none").collect()} == {"none"}


def test_vector_searches_equal_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(260, 8))
    vectors[7:40] = vectors[3]
    vectors[50] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (320, [1.0, None] * 4), (340, [float("nan")] * 8), (360, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 1024)
    found = pivot_search.top_k(table).toPandas().sort_values(["query_id", "rank"])
    for query, own in found.groupby("query_id"):
        best = sorted(((-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query))[:10]
        assert [(-s, v) for s, v in zip(own.score, own.vec_id)] == best
    assert set(found.query_id) == {0, 100, 200}
    near = tile_search.neighbours(table).toPandas().sort_values(["query_id", "rank"])
    assert set(near.query_id) == set(range(0, 260, 20))
    for query, own in near.groupby("query_id"):
        scores = [math.fsum(v * vectors[query]).__round__(12) for v in vectors]
        best = sorted((-s, i) for i, s in enumerate(scores) if i not in (query, 50))[:20]
        assert list(own.vec_id) == [i for _, i in best]
        assert np.allclose(own.score, [-s for s, _ in best], rtol=0, atol=1e-11)


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i * 7] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    lowest = {i: min([i] + [j for j in sets if sets[i] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j])]) for i in sets}
    rows = shingle_join.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), lowest[i]) for i in sets}
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


def kept_bytes(texts: list[str | None]) -> list[bytes]:
    """What stays of each text, by brute force."""
    first: dict[bytes, int] = {}
    texts, kept = [(t or "").encode() for t in texts], []
    for i, text in enumerate(texts):
        gone = np.zeros(len(text), dtype=bool)
        for j in range(len(text) - 49):
            if first.setdefault(text[j:j + 50], i) < i:
                gone[j:j + 50] = True
        kept.append(bytes(np.frombuffer(text, "u1")[~gone]))
    return kept


@pytest.mark.parametrize("crowd", [passages.BIN_ROWS, 0])
def test_repeated_passages_equal_brute_force(docs, crowd):
    rows = {r.doc_id: r for r in passages.cut_repeats(docs, crowd=crowd).collect()}
    for i, kept in enumerate(kept_bytes(TEXTS)):
        assert zlib.crc32(rows[i * 7].kept) == zlib.crc32(kept), i
        assert rows[i * 7].doc == "clash"
    assert passages.without_repeats(docs).columns == docs.columns
    assert passages.cut_repeats(docs.limit(0)).count() == 0


def test_line_with_many_continuations_fills_no_bin(spark, monkeypatch):
    expand, most = passages._expand, 2 * passages.BIN_ROWS

    def bounded(group):
        assert len(group) <= most, "a bin grows with one line"
        return expand(group)

    monkeypatch.setattr(passages, "_expand", bounded)
    texts = [f"{i * 7919 % 30011} {PASSAGE[:55]} {i * 104729 % 30011} and on" for i in range(30_000)]
    rows = passages.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "kept")
    assert [bytes(r.kept) for r in rows.orderBy("doc_id").collect()] == kept_bytes(texts)


def test_cuts_through_characters_keep_the_rest(spark):
    # Made-up texts: the letters beside the passage share one byte, so cuts go through them.
    texts = [f"one é{PASSAGE}é end", f"two ĩ{PASSAGE}è rest", f"{PASSAGE}ê", PASSAGE]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    rows = passages.without_repeats(docs).orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in rows] == [(texts[0], len(texts[0])), ("two  rest", 9), ("", 0), ("", 0)]


def test_places_that_share_half_a_hash_stay(monkeypatch):
    """Different bytes around one anchor are not covered, though half the bits of their hashes are equal."""
    one = np.zeros(1, dtype="i8")

    def anchors(texts):
        around = np.array([int(t[:1]) << 32 | 7 for t in texts], dtype="u8")
        return np.arange(len(texts)), one.repeat(len(texts)), np.full(len(texts), 5, dtype="u8"), around

    monkeypatch.setattr(passages, "find_anchors", anchors)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "content": [1, 2, 3], "text": ["1", "2", "2"]})
    sent = pa.Table.from_batches(passages._occurrences(1)(iter([batch]))).to_pandas().assign(fragments=1, ranges=1, crowd=9)
    found = pd.concat([passages._gather(passages._compare(group)) for _, group in sent.groupby("fragment")])
    assert {r.doc_id: (len(r.covered) // 4, len(r.edges) // 4) for r in found.itertuples()} == {1: (0, 1), 2: (0, 1), 3: (1, 0)}


def test_toxicity_learns_words_and_their_disguises(spark):
    # Made-up insults for the test, one of them with letters set apart.
    random = np.random.default_rng(1)
    plain = ["river", "garden", "table", "window", "summer", "yellow", "market", "number"]
    bad = ["blorgface", "snivelwump", "grotnoggin"]
    rows = []
    for i in range(400):
        words = list(random.choice(plain, 12)) + (list(random.choice(bad, 2, replace=False)) if i % 2 else [])
        rows.append((i, " ".join(words) + f" {i}", i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    tests = ["river blorg-face table snivelxwump", "river table garden", "", None]
    scored = toxicity.score(spark.createDataFrame([(t, i) for i, t in enumerate(tests)], "text string, i int"), model)
    assert [r.toxicity >= 0.5 for r in scored.orderBy("i").collect()] == [True, False, False, False]
    assert toxicity.train(table.drop("toxic"), table.drop("text").limit(0)) is None


def test_full_word_cache_changes_no_description():
    # Made-up insult for the test.
    texts = ["a blorgface here", "blorg-face there", "river table", None, "blorgface again"]
    whole, tight = (toxicity.WordKernel(("blorgface",), n) for n in (1000, 1))
    assert whole.describe(texts).sum() > 2
    for text, row in zip(texts, whole.describe(texts)):
        assert (tight.describe([text, "more words to remember"])[0] == row).all()
