"""From raw documents to training windows, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and reread as the next stage's documents.  All stages but
the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import mixing, packing, passages, shingle_join, toxicity
from forecourt.llm.tokens import BYTE_FILE, read_tokenizer
from forecourt.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on the labelled ones, calls toxic."""
    model = toxicity.train(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    others = shingle_join.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has too."""
    return passages.without_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, some more than once."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in training windows."""
    return packing.packed_layout(docs, read_tokenizer(BYTE_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
