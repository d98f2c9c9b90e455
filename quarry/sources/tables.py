"""Tables addressed by name inside a folder: Parquet, or the raw text they arrive as."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import is_directory, path_exists
from quarry.sources.text import read_adjacency_lists, read_csv, read_delimited, read_text_lines

LINE_TABLES = ("access_log", "search_log", "weather_records", "text_lines")
# Delimiter and leading fields of the tables that arrive as delimited text.
DELIMITED_TABLES = {
    "employees": (",", [("eid", "long"), ("ename", "string"), ("job", "string"), ("mgr", "long"),
                        ("hiredate", "string"), ("sal", "double"), ("bonus", "double"), ("did", "int")]),
    "films": ("|", [("item_id", "long not null"), ("title", "string")]),
    "page_links": ("\t", [("src", "string"), ("dst", "string")]),
    "ratings": ("\t", [("user_id", "long not null"), ("item_id", "long not null"), ("rating", "double not null"),
                       ("rated_at", "long")]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def text_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.txt"


def find_table(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The path of a table: its text where there is no Parquet, and the Parquet path otherwise."""
    parquet, text = table_path(tables_dir, name), text_path(tables_dir, name)
    return text if not path_exists(spark, parquet) and path_exists(spark, text) else parquet


def read_text_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table from a text file or a folder of them, with the columns that the jobs use.

    Logs, weather records and notes are read line by line; ``friend_lists`` holds
    ``person,friend friend ...``, ``departments`` is CSV and ``DELIMITED_TABLES`` tells the
    rest.  Ratings end in seconds since 1970.  A line with too few fields fails the job.
    """
    if name in LINE_TABLES:
        return read_text_lines(spark, path)
    if name == "friend_lists":
        return read_adjacency_lists(spark, path)
    if name == "departments":
        return read_csv(spark, path, "did int, dname string, loc string")
    if name not in DELIMITED_TABLES:
        raise ValueError(f"No text layout is known for the table {name}")
    table = read_delimited(spark, path, *DELIMITED_TABLES[name])
    return table.withColumn("rated_at", F.timestamp_seconds("rated_at")) if name == "ratings" else table


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of ``<tables_dir>/<name>.parquet`` or, without one, ``<name>.txt``; each may
    be a file or a folder of parts."""
    path = find_table(spark, tables_dir, name)
    if path == text_path(tables_dir, name):
        return read_text_table(spark, path, name)
    return spark.read.parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet table: new files are picked up as they land.

    A table stored as a folder is watched as is.  A table stored as a single file
    is watched through its parent folder with a file-name filter, because the
    file source only watches folders.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
