"""Prepares a document table for language-model training, stage by stage.

Toxic documents go, one document of each group of near copies stays, secrets are masked,
sources are mixed to target weights, and the rest is tokenised. Each stage works on all that
the stage before it kept, which is written as Parquet in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trackreel.llm import bpe, jobs, mixing, near_duplicates, secrets, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, learned from the table's labels, don't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    models = toxicity.learn(docs, labels)
    return toxicity.add_evidence(docs.drop("evidence", "score"), models).where("score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose shingles overlap."""
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents drawn for the target mixture of sources, languages and topics."""
    return mixing.mix(docs).where("sampled").select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return bpe.encode_texts(docs, jobs.vocabulary()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``sf_dir``.

    The output of each stage is written under ``spark.checkpoint.dir``, in a folder of its own
    for each run, and read again by the next. Without that setting the session has no folder
    that all machines share, and the run is refused.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
