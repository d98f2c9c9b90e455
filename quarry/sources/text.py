"""Loaders for plain-text layouts: lines, delimited records, fixed-width records and
adjacency lists.  They produce the same columns the jobs read from Parquet, so every
job runs on either input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(file, line_no, line)`` with 1-based line numbers.

    A file may be read as several splits, and every line belongs to exactly one
    split.  Inside a split rows are read in order and get consecutive scan ids, so
    a small table with one row per split (its first scan id and row count) gives
    each split's first line number through a running sum over the file's splits.
    That table, which has one row per input split, is broadcast to number the lines: the
    lines themselves are never shuffled or gathered per file.
    """
    raw = (spark.read.text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("scan_id")))
    splits = raw.groupBy("file", "block_start").agg(F.min("scan_id").alias("first_id"),
                                                     F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    numbered = raw.join(F.broadcast(splits.select("file", "block_start", "first_id", "offset")),
                        ["file", "block_start"])
    line_no = F.col("offset") + F.col("scan_id") - F.col("first_id") + 1
    return numbered.select("file", line_no.cast("long").alias("line_no"), "line")


def read_delimited(spark: SparkSession, path: str, delimiter: str,
                   columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Delimited text without quoting as a typed table.

    ``columns`` lists ``(name, type)`` for the leading fields; later fields are
    ignored, and a line with fewer fields fails the job.  An empty field of a non-string
    type is null.  Casts follow the ANSI setting, so a bad number fails the job.  A field whose
    type ends in ``not null`` must hold a number.
    """
    pattern = "\\" + delimiter if delimiter in "|.^$*+?()[]{}\\" else delimiter
    parts = F.split(F.col("value"), pattern, -1)
    too_short = F.raise_error(F.concat(F.lit(f"Line with fewer than {len(columns)} fields: "), "value"))
    parts = F.when(F.size(parts) >= len(columns), parts).otherwise(too_short)

    def field(i: int, dtype: str):
        text = F.get(parts, i)
        if dtype.endswith(" not null"):
            number = F.nullif(text.try_cast(dtype.removesuffix(" not null")), F.lit(float("nan")))
            return F.coalesce(number, F.raise_error(F.concat(F.lit("Not a number: "), text)))
        return (text if dtype == "string" else F.nullif(text, F.lit("")).cast(dtype))

    return spark.read.text(path).select(
        *[field(i, dtype).alias(name) for i, (name, dtype) in enumerate(columns)])


def read_fixed_width(spark: SparkSession, path: str,
                     layout: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Fixed-width text as string columns; ``layout`` holds ``(name, start, end)`` with
    0-based, end-exclusive offsets.  The raw line is kept as ``line``; a line that ends
    before its last field fails the job."""
    width = max(end for _, _, end in layout)
    too_short = F.raise_error(F.concat(F.lit(f"Line with fewer than {width} characters: "), "value"))
    line = F.when(F.length("value") >= width, F.col("value")).otherwise(too_short)
    return spark.read.text(path).select(
        line.alias("line"),
        *[F.substring(line, start + 1, end - start).alias(name) for name, start, end in layout])


def read_adjacency_lists(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Lines ``person<separator>friend friend ...`` as ``(person, friends)`` strings,
    the layout of the ``friend_lists`` table."""
    parts = F.split(F.col("value"), separator, 2)
    return spark.read.text(path).select(F.get(parts, 0).alias("person"),
                                        F.get(parts, 1).alias("friends"))


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Headerless CSV with a fixed schema (``"did int, dname string, loc string"``).
    A row that does not fit the schema fails the read instead of becoming nulls."""
    return spark.read.schema(ddl).option("header", "false").option("mode", "FAILFAST").csv(path)
