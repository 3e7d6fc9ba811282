"""Token totals kept current by signed changes.

A batch of changes adds documents (sign +1), takes them away (-1), or revises a
count (the old one with -1, the new one with +1).  Only the sums of each batch
are stored, in a folder named after the batch, so applying a batch again
replaces its own sums and counts nothing twice.  Totals are sums of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
ENCODE_ROWS = 256
STORED = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def count_tokens(docs: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """One row per document and tokenizer version: the columns of ``docs`` but text, tokenizer, tokens.

    ``tokenizers`` maps a version name to a tokenizer definition.  A null text
    has no tokens.
    """
    kept = [c for c in docs.columns if c not in ("text", "tokenizer", "tokens")]
    columns = [f"tokens_{i}" for i in range(len(tokenizers))]
    whole = docs.select(F.struct(*kept).alias("doc"), F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [encoder(d) for d in tokenizers.values()]
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODE_ROWS):
                part = batch.slice(at, ENCODE_ROWS)
                texts = part["text"].to_pylist()
                counts = [pa.array([len(ids) // 4 for ids in e.encode(texts)], type=pa.int64()) for e in encoders]
                yield pa.RecordBatch.from_arrays([part["doc"], *counts], names=["doc", *columns])

    doc_type = whole.schema["doc"].dataType.simpleString()
    counted = whole.mapInArrow(run, f"doc {doc_type}, " + ", ".join(f"{c} long" for c in columns))
    versions = F.array(*(F.struct(F.lit(name).alias("tokenizer"), F.col(c).alias("tokens"))
                         for name, c in zip(tokenizers, columns)))
    return counted.select("doc", F.explode(versions).alias("v")).select("doc.*", "v.*")


def revision(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace the counts of ``old`` by those of ``new``."""
    return old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))


def apply_batch(changes: DataFrame, store: str, batch: str) -> None:
    """Add a batch of changes to the totals under ``store``, or replace it if it was applied before.

    ``changes`` has source, lang, tokenizer, tokens and sign.  Null keys are
    groups of their own; null tokens count as none.
    """
    sums = changes.groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"),
        F.coalesce(F.sum(F.col("sign") * F.col("tokens")), F.lit(0)).cast("long").alias("tokens"))
    sums.coalesce(1).write.mode("overwrite").parquet(f"{store}/batch={batch}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all batches."""
    return (spark.read.schema(STORED).parquet(store).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))
