"""Line tables: ``(file, line_no, line)`` rows where rows sharing ``(file, line_no)``
are copies of one line."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from quarry.functions import whitespace_fields

LINE_KEY = ["file", "line_no"]


def distinct_lines(df: DataFrame, ordered: WindowSpec | None = None) -> DataFrame:
    """Keep one row per ``(file, line_no)``.

    Rows sharing ``(file, line_no)`` are copies, so every column computed from the
    line is equal too and a plain ``distinct`` over the projected columns keeps one
    row per line.  Unlike ``dropDuplicates`` on the key, it needs no ``first()``
    buffers, so Spark uses a hash aggregate rather than sorting.  Project the frame
    to the columns a job needs first: the shuffle then carries only those, and
    map-side partial aggregation drops copies that share a task before anything moves.

    A job that later goes through the rows in an order that puts copies next to each other can
    give that window as ``ordered``.  Each row is then compared with the one before, in the
    window's own shuffle and sort.

    On a stream the dedup state is keyed by ``(file, line_no)`` alone, so state
    holds two small columns per line rather than whole lines.
    """
    if df.isStreaming:
        return df.dropDuplicates(LINE_KEY)
    if ordered is not None:
        same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(ordered)) for c in df.columns])
        return df.withColumn("is_copy", same).filter(~F.col("is_copy")).drop("is_copy")
    return df.distinct()


def after_header(df: DataFrame, header_lines: int) -> DataFrame:
    """Lines after each file's first ``header_lines`` lines.  A plain comparison on
    ``line_no``, so it reaches the Parquet scan as a pushed filter."""
    return df.filter(F.col("line_no") > header_lines)


def with_fields(df: DataFrame) -> DataFrame:
    """Add ``fields`` (white-space split, see ``whitespace_fields``) and ``n_fields``.

    The split is produced by a one-element ``explode``: a filter on the field count
    cannot be pushed below a generator, so the split runs once per line instead of
    once more inside every pushed-down predicate that reads it.
    """
    fields = F.explode(F.array(whitespace_fields("line"))).alias("fields")
    return df.select("*", fields).withColumn("n_fields", F.size("fields"))
