"""Corpus jobs over a folder of Parquet tables: one function of (session, folder) each.

Every job applies its operator to a whole table and reports one row per
document or page, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pkgfleet.llm.bpe import encode_and_decode
from pkgfleet.llm.cotraining import co_train
from pkgfleet.llm.hilbert import hilbert_shards
from pkgfleet.llm.infill import fill_in_middle, original_text
from pkgfleet.llm.jaccard import ngram_jaccard_join
from pkgfleet.llm.lexical import ranked_search
from pkgfleet.llm.minhash import minhash_near_duplicates
from pkgfleet.llm.mixing import plan_mix
from pkgfleet.llm.quality import COUNTS, judge_quality
from pkgfleet.llm.radix import exact_duplicates, folded
from pkgfleet.llm.substrings import drop_repeated_passages
from pkgfleet.llm.warc import read_pages, write_archive


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeating_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources in alphabetical order."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    weight = F.when(place == 1, 3).when(place == 2, 1).otherwise(2)
    return docs.select("source").distinct().select("source", weight.alias("weight"))  # one row for each source


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to: 5-word shingles, similarity 0.8 or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    members = ngram_jaccard_join(docs).members
    return members.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word passages that an earlier document has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = exact_duplicates(docs.withColumn("text_sha256", _sha256(folded(F.col("text")))))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of each document and whether it passes the rules and the classifier."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = judge_quality(docs, _table(spark, folder, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "quality_score")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores by text and by metadata of good, non-toxic documents."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = _table(spark, folder, "labels").select("doc_id", good.alias("good"))
    scored = co_train(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", "score", "kept", "text_score", "meta_score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's token ids and of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """40 shards of equal row counts, each close in language, source and length."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    facts = docs.withColumns({"size": (F.octet_length(text) + 16).cast("long"), "text_crc32": F.crc32(text)}).drop("text")
    return hilbert_shards(facts, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives every source its weight."""
    docs = _table(spark, folder, "documents")
    plan = plan_mix(docs.select("doc_id", "text", "source"), repeating_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives say of each page after writing all pages and reading them back through the index."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return read_pages(write_archive(pages), pages).drop("payload")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find passages that leaked into the corpus."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return ranked_search(docs, items).select("item_id", "rank", "doc_id", "score")


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was cut for fill-in-the-middle training, with digests of the example and of the text restored from it."""
    made = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256(F.col("example")).alias("output_sha256"),
        _sha256(original_text(F.col("example"), F.col("form"))).alias("restored_sha256"),
    )


def word_pair_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to and whether it stays: 2-word shingles, similarity 0.8 or more."""
    members = minhash_near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.col("id").eqNullSafe(F.col("component"))
    return members.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), kept.alias("kept"))
