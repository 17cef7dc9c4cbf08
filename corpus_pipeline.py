"""Prepare a training corpus: filter, deduplicate, decontaminate and mix a table of documents.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.jobs import read_table
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.quality_rules import keep_good_documents
from tallyhouse.llm.similarity_join import near_duplicates
from tallyhouse.llm.source_mix import mix_sources
from tallyhouse.llm.storage import saved


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good_documents(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that three or more of them share but for one copy."""
    shorter = dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return shorter.select(*docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Ids may be repeated or missing; with the text they tell rows apart. Rows alike in both are copies."""
    return docs.withColumn("__row", F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, that with the least id."""
    rows = with_row_key(docs)
    groups = near_duplicates(rows, "__row").select("__row", "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = rows.select("__row", "doc_id").join(groups, "__row").groupBy("class_id").agg(
        F.min_by("__row", order).alias("__row"))
    return rows.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = with_row_key(docs)
    leaks = find_leaks(rows, read_table(spark, sf_dir, "benchmark"), "__row").select("__row").distinct()
    return rows.join(leaks, "__row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each."""
    rows = with_row_key(docs.drop("copies"))
    taken = mix_sources(rows, "__row").groupBy("__row").agg(F.max("copies").alias("copies")).filter("copies > 0")
    return rows.join(taken, "__row").drop("__row")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
