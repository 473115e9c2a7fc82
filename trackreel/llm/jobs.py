"""Corpus jobs by name. Each takes (spark, data folder) and reads whole tables of that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackreel.llm import (
    bpe,
    html,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    resampling,
    secrets,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The 50,256-token byte-level vocabulary in ``folder`` (the variable TOKENIZER_DIR if not given)."""
    return bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def tokenise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), vocabulary())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.page_texts(_table(spark, data_dir, "pages"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets.secret_report(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return quality.quality_report(_table(spark, data_dir, "documents"))


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability of every document under the target mixture."""
    return mixing.mixing_report(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of its near copies and its number of links."""
    return near_duplicates.find_links(_table(spark, data_dir, "documents"))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without its long repeated passages."""
    return repeats.repeat_report(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of the documents that aren't held out."""
    return language_model.score_texts(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncorrelated components of unit variance of every vector."""
    return whitening.whitening_report(_table(spark, data_dir, "embeddings"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document is like the benchmark texts, and a sample drawn by that."""
    return resampling.resampling_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of fixed length."""
    return packing.packing_report(_table(spark, data_dir, "documents"), vocabulary())
