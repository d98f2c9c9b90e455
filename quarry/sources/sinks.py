"""Text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_pairs_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write rows as ``(key,value)`` text lines in the frame's order.

    The folder must not exist yet: an existing folder fails the write rather than
    mixing two runs.  A sorted frame is range partitioned, so part files follow the
    global order.
    """
    (df.select(F.format_string("(%s,%s)", F.col(key), F.col(value).cast("string")).alias("value"))
       .write.mode("errorifexists").text(path))
