"""Turns raw documents into tokens for training, in stages that each read what the one before wrote.

Toxic documents go, of near copies one stays, documents that leak a benchmark
go, credentials are masked, and what is left is encoded.  Every stage takes
(spark, docs, data_dir); all but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.llm import benchmark_leaks, secret_scan, set_join, token_table, toxicity
from kassaflow.sinks.stage import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = toxicity.learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model).where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return set_join.without_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; below 20 characters these are everyday phrases."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), shortest=20)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return secret_scan.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    return token_table.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_copies),
    ("benchmark_leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
