"""Prepare the documents of a corpus for training, stage by stage.

Every stage gets the documents that the one before kept and returns them in the
same columns; the last returns token ids. Stages are written to the shared work
folder, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgfleet.llm.bpe import encode_and_decode
from pkgfleet.llm.jaccard import ngram_jaccard_join
from pkgfleet.llm.jobs import repeating_weights
from pkgfleet.llm.mixing import mixed, plan_mix
from pkgfleet.llm.quality import judge_quality
from pkgfleet.llm.radix import exact_duplicates
from pkgfleet.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the classifier."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judge_quality(docs, labels).where("kept").select(docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates(docs).where("kept").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    members = ngram_jaccard_join(docs).members
    first = members.where(F.col("id").eqNullSafe(F.col("component"))).select(F.col("id").alias("_first"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the target mix; one taken twice is there twice."""
    return mixed(plan_mix(docs, repeating_weights(docs))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they stand for."""
    coded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", "lang", "source", "n_tokens", "tokens", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near-duplicate join", near_dedup),
    ("source mix", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
