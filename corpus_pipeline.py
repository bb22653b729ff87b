"""Prepare documents for training: drop toxic, repeated and contaminated ones, mask secrets, and encode the rest.

Each stage takes (spark, docs, base), where ``base`` holds the labels and benchmark tables, and works on all that the
stage before it kept. All but the last return the columns of ``docs``. Rows with a null doc_id or text pass the filters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerforge.llm import byte_bpe, contamination, credentials, shingle_join, toxicity
from tickerforge.llm.texts import stored
from tickerforge.sources.store import fresh_folder


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Leave out documents by id. The ids are written first, so that Spark knows their size when it plans the join."""
    return docs.join(stored(rejected.select("doc_id").where("doc_id IS NOT NULL").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.fit(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return without(docs, toxicity.score(docs, model).where("toxic"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    return without(docs, shingle_join.similar_groups(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without(docs, contamination.find_items(docs, spark.read.parquet(f"{base}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials, and bring the character count up to date where there is one."""
    masked = credentials.mask_credentials(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document, and a digest of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_and_decode(docs, ranks).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table. Every stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
