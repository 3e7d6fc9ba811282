"""Runnable queries over a data folder; each takes (spark, data_dir).

The folder holds documents, embeddings, pages and labels as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import (
    hard_negatives, importance, language, mixing, packing, passages, pivot_search, rollups, shingle_join, tile_search,
    token_store, toxicity, url_filter,
)
from forecourt.llm.common import settled
from forecourt.llm.tokens import BYTE_FILE, WORD_FILE, read_tokenizer
from forecourt.session import scratch_path

# (host, path, verdict); a host stands for its subdomains, a path for all that start with it.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_by_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every hundredth vector with all others, exactly."""
    return pivot_search.top_k(_table(spark, data_dir, "embeddings"))


def nearest_by_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    return tile_search.neighbours(_table(spark, data_dir, "embeddings"))


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of another label that score 80 to 100 percent of what an anchor's five best positives score.

    Every seventh vector gets the next label first, as if it were mislabelled.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(_table(spark, data_dir, "embeddings").withColumn("label", moved))


def benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents so that their n-grams resemble those of the benchmark texts."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text; a quarter of the documents never serves for training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens of all documents by source, language and tokenizer version.

    A first batch adds every document with its tokens still unknown, and a
    second revises these to the real counts.  Then every other document is taken
    away and put back, so the totals are those of the whole table.
    """
    docs = _table(spark, data_dir, "documents")
    versions = {"word_bpe": read_tokenizer(WORD_FILE), "byte_bpe": read_tokenizer(BYTE_FILE)}
    counts = settled(rollups.count_tokens(docs.select("doc_id", "source", "lang", "text"), versions))
    unknown, some = counts.withColumn("tokens", F.lit(None).cast("long")), counts.where("doc_id % 2 = 0")
    store = scratch_path(spark, "token-totals")
    rollups.apply_batch(unknown.withColumn("sign", F.lit(1)), store, "added")
    rollups.apply_batch(rollups.revision(unknown, counts), store, "counted")
    rollups.apply_batch(some.withColumn("sign", F.lit(-1)), store, "withdrawn")
    rollups.apply_batch(some.withColumn("sign", F.lit(1)), store, "returned")
    return rollups.totals(spark, store)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of each document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts as token ids, read every document back by its key, and sum up what was read."""
    docs, path = _table(spark, data_dir, "documents"), scratch_path(spark, "token-store")
    token_store.write_store(docs, path, read_tokenizer(WORD_FILE), end_id=1)
    return token_store.read_documents(spark, path, docs.select("doc_id")).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity; a fifth of the documents never serves for training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 1024 tokens, with a checksum of its ids."""
    return packing.packed_layout(_table(spark, data_dir, "documents"), read_tokenizer(BYTE_FILE))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by shared shingles of five words."""
    return shingle_join.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document when passages of 50 bytes that an earlier document has are cut."""
    return passages.cut_repeats(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
