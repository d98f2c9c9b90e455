"""Prepare the documents table for training a language model.

Documents pass through ``STAGES`` in order.  Each stage takes (spark, docs, tables_dir), works on
all that the stage before it kept, and returns what it keeps with the columns of documents;
the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontaminate, language, line_dedup, near_duplicates
from quarry.llm.batches import written
from quarry.llm.queries import documents, tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language of the collection, named where it was missing; texts without a letter go."""
    return language.fill_languages(docs, language.train(docs))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that recur in others; those with nothing else go."""
    cleaned = line_dedup.drop_recurring_lines(docs)
    return (cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    tainted = decontaminate.find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(tainted, "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    return byte_bpe.encode(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result before the next stage."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus_pipeline/{name}")
    return docs
