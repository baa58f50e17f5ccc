"""Corpus jobs by name: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    decontamination,
    fill_in_middle,
    filter_audit,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    secrets,
    sharding,
    token_files,
    url_trust,
)
from basketry.runtime import scratch_path

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with changed names and numbers."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from every document."""
    return mixing.mix_sizes(_table(spark, folder, "documents"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages found elsewhere too, how many bytes those have, and a digest of the rest."""
    return repeated_passages.without_repeats(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it passes the limits of its language and source."""
    return quality.judged(_table(spark, folder, "documents"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document and its position there; shards hold nearly equal bytes."""
    placed = sharding.shard_positions(_table(spark, folder, "documents"), SHARDS)
    # Which shard a slot belongs to follows from the bytes of all slots, not from the id alone, so growth isn't foretold here.
    return placed.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's url is allowed, by rules and by the links that the pages hold."""
    pages = _table(spark, folder, "pages")
    return url_trust.judged_pages(pages, url_trust.page_links(pages))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-identical texts that every document belongs to, at 85 per cent common shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document as a training text for infilling, with digests of it and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every source, at every step of every order."""
    return filter_audit.audit(filter_audit.failure_counts(_table(spark, folder, "documents"), _table(spark, folder, "labels")))


def packed_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of every document to packed files, and report what reads back from them."""
    path = scratch_path(spark, "token-files")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_table(spark, folder, "documents"), path, tokenizer_path)
    return token_files.read_tokens(spark, path)
