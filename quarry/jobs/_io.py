"""Helpers shared by the job entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import input_fingerprint, work_dir
from quarry.sources import find_table


def run_folder(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir.rstrip("/") if run_dir else work_dir(spark, job)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back, so
    later steps start from the written files instead of recomputing the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def input_run_folder(spark: SparkSession, job: str, tables_dir: str, tables: list[str],
                     params: str, run_dir: str | None = None) -> str:
    """A run folder named after the input tables' fingerprint and the parameters, under
    ``run_dir`` if given.

    Jobs that keep finished rounds use it, so a later call over unchanged input resumes
    the finished rounds instead of recomputing them, and a changed input starts afresh.
    """
    prints = "-".join(input_fingerprint(spark, find_table(spark, tables_dir, t)) for t in tables)
    name = f"{prints}-{params}"
    return f"{run_dir.rstrip('/')}/{name}" if run_dir else work_dir(spark, job, name)
