"""Corpus jobs: each reads the tables below a folder and applies one operator to all their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.html_extraction import extract_text
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.quality_classifier import fit_rule_ensemble, with_features
from tallyhouse.llm.quality_rules import judge_quality
from tallyhouse.llm.similarity_join import near_duplicates
from tallyhouse.llm.source_mix import mix_sources
from tallyhouse.llm.storage import run_folder, saved
from tallyhouse.llm.statistics import with_statistics
from tallyhouse.llm.substring_dedup import dedup_passages
from tallyhouse.llm.token_counts import TextTokenizer, TokenCountCache
from tallyhouse.llm.url_filter import judge_urls

#: Addresses that the page filter allows or blocks.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_classifier_job(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of the ids."""
    docs = with_statistics(read_table(spark, source_dir, "documents").select("doc_id", "text")).drop("text")
    docs = saved(with_features(docs).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2), "text-statistics")
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_rule_ensemble(docs.filter(~F.col("held_out")).join(labels, "doc_id"))
    return docs.select("doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and the verdict of the quality rules for every document."""
    judged = judge_quality(read_table(spark, source_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "quality")


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a mix of all sources at their weights takes each document."""
    return mix_sources(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_counts_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                     cache_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document by a lower-casing BPE vocabulary, and which exceed a context length."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = TextTokenizer(f"{folder}/word_bpe_49k.json", separate_words=True)
    cache = TokenCountCache(spark, cache_path or run_folder(spark, "token-counts"), tokenizer)
    return cache.add_counts(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def line_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that three documents or more share, dropped from all but the last of them."""
    return dedup_lines(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule and the verdict for every page's address."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def decontamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with other values."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def html_extraction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, source_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def substring_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 35 words or more that occur more than once, removed from every document."""
    return dedup_passages(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similarity_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and its number of similar texts."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
