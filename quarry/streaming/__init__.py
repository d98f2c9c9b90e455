"""Structured Streaming versions of the incremental jobs.

Every stream reads a Parquet table as new files land, keeps its progress and state
in a checkpoint folder and can be stopped and restarted without losing or
double-counting a line.  Running results (counts, maxima) are written each
micro-batch to a changelog; ``latest`` reads the current value per key from it.
Ingest streams append to Parquet tables through the file sink, whose commit log
makes every micro-batch land exactly once.
"""
