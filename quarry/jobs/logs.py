"""Web log and search log jobs over ``access_log`` and ``search_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs._io import run_folder, write_table
from quarry.operators import searchlog, sketches, visits, weblog
from quarry.sources import read_table, write_pairs_text


def _access(spark, tables_dir):
    return read_table(spark, tables_dir, "access_log")


def _search(spark, tables_dir):
    return read_table(spark, tables_dir, "search_log")


def weblog_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write validated records and the quarantine (other non-header lines with their
    field count) in one pass; returns the records table."""
    out = run_folder(spark, "weblog_ingest", run_dir)
    split = weblog.ingest(_access(spark, tables_dir))
    split.write.partitionBy("kind").parquet(out)
    return (spark.read.schema(split.schema).parquet(out).filter(F.col("kind") == "records")
            .select("file", "line_no", "ip", "page", "fields"))


def weblog_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct web log lines after each file's four header lines."""
    return weblog.record_count(_access(spark, tables_dir))


def weblog_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested pages, ties by page."""
    return weblog.top_pages(_access(spark, tables_dir), 10)


def weblog_page_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pages with the most distinct visitor IPs, with those IPs sorted."""
    return weblog.page_visitors(_access(spark, tables_dir), 10)


def weblog_page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct visitor IPs of every page with records."""
    return weblog.page_stats(_access(spark, tables_dir))


def weblog_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact views and a HyperLogLog estimate of distinct IPs per page."""
    return weblog.visitors_approx(_access(spark, tables_dir))


def weblog_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every client: a pause of more than half an hour begins a new one."""
    return visits.visits(_access(spark, tables_dir))


def weblog_next_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visitors go from every page, and how often they leave there."""
    return visits.next_pages(_access(spark, tables_dir))


def weblog_daily_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, visitors, first-time visitors and visitors of the past seven days, per day."""
    return visits.daily_audience(_access(spark, tables_dir))


def search_query_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, users and the most clicked result of every search query."""
    return searchlog.query_clicks(_search(spark, tables_dir))


def search_log_ingest(spark: SparkSession, tables_dir: str,
                      run_dir: str | None = None) -> DataFrame:
    """Write typed search records and the quarantine (with a reason) in one pass;
    returns the records table."""
    out = run_folder(spark, "search_log_ingest", run_dir)
    split = searchlog.ingest(_search(spark, tables_dir))
    split.write.partitionBy("kind").parquet(out)
    return (spark.read.schema(split.schema).parquet(out).filter(F.col("kind") == "records")
            .select(*searchlog.RECORD_COLUMNS))


def search_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct search log lines, whatever they hold."""
    return searchlog.record_count(_search(spark, tables_dir))


def search_first_hit_users(spark: SparkSession, tables_dir: str,
                           run_dir: str | None = None) -> DataFrame:
    """Count all lines, then count first hits per user and save the sorted list as
    ``(user_id,n)`` text lines in a new folder (an existing folder fails the job).

    One scan and one de-duplication of the log give both the line count (written
    to ``line_count``) and the per-user counts; they are written once as Parquet,
    and the text file and the returned frame read them.  Returns the sorted
    ``(user_id, n)`` table."""
    log = _search(spark, tables_dir)
    out = run_folder(spark, "search_first_hit_users", run_dir)
    grouped = write_table(searchlog.lines_by_hit_user(log), f"{out}/lines_by_user")
    grouped.agg(F.sum("n").cast("long").alias("n")).write.parquet(f"{out}/line_count")
    saved = grouped.filter(F.col("user_id").isNotNull()).orderBy(F.desc("n"), "user_id")
    write_pairs_text(saved, "user_id", "n", f"{out}/text")
    return saved


def search_top_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least 1% of all first hits, counts within 0.1% of the total."""
    hits = searchlog.first_hits(_search(spark, tables_dir), strict=False)
    return sketches.frequent_items(hits, "user_id", support=0.01, epsilon=0.001,
                                   name="user_id", count_name="n_est")
