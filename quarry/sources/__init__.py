"""Readers and writers: Parquet tables, streams over them, raw text layouts and text sinks."""

from quarry.sources.tables import find_table, read_table, stream_table, table_path
from quarry.sources.text import (read_adjacency_lists, read_csv, read_delimited,
                                 read_fixed_width, read_text_lines)
from quarry.sources.sinks import write_pairs_text

__all__ = ["find_table", "read_table", "stream_table", "table_path", "read_delimited",
           "read_fixed_width", "read_adjacency_lists", "read_csv", "read_text_lines", "write_pairs_text"]
