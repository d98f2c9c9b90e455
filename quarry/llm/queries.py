"""The text operators applied to the tables of a folder: ``query(spark, tables_dir)``.

Each query reads ``<tables_dir>/<table>.parquet`` whole and returns one row per document or
page with the figures by which two runs can be compared.  Tokenizer files are taken from the
folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (byte_bpe, clustering, decontaminate, language, licences, line_dedup,
                        near_duplicates, packing, periodic_runs, personal_data, quality, token_counts,
                        web_archive)
from quarry.session import work_dir

TOKEN_LIMIT = 512


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    return (language.identify(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(documents(spark, tables_dir), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a model's limit."""
    counts = token_counts.count_tokens(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with a few edits."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontaminate.find_passages(documents(spark, tables_dir), benchmark)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = documents(spark, tables_dir)
    return quality.score_quality(docs, quality.language_references(docs))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the first of each group is kept."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, tables_dir), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def recurring_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return (line_dedup.drop_recurring_lines(documents(spark, tables_dir))
            .select("doc_id", "text", "n_lines", "n_dropped"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    docs = documents(spark, tables_dir)
    found = licences.scan_licences(docs, licences.build_index(docs))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the basic kinds, and all spans."""
    found = personal_data.find_personal_data(documents(spark, tables_dir))
    base = F.filter("spans", lambda x: x["kind"].isin(*personal_data.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = map(count, personal_data.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(_span_list(base), 256).alias("base_sha256"),
                        _span_list(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back from them."""
    path = work_dir(spark, "web_archive")
    web_archive.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return (web_archive.read_archives(spark, path).filter("problem IS NULL")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, its distance from the centroid, and how tight the clusters are."""
    found = clustering.cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2("centroid", 256).alias("centroid_sha256"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs in every text of ``docs``: how many, the one with most periods, and digests of
    all runs and of the text without their repetitions."""
    def more_periods(a: Column, b: Column) -> Column:
        # Compares length / period without rounding; runs come by start, then period.
        return F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)

    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]),
                                                   F.lit("\n")))
    found = periodic_runs.find_runs(docs).withColumn(
        "top", F.aggregate("runs", F.get("runs", F.lit(0)), more_periods))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 1,024 tokens."""
    pieces = packing.pack_texts(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
