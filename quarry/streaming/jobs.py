"""Streaming jobs.  Each takes the folder of the source tables and a run folder
holding its checkpoint and outputs; calling it again with the same run folder
resumes where the last run stopped.  By default a call processes everything that
has arrived and stops (``availableNow``); pass ``trigger`` (for example
``{"processingTime": "1 minute"}``) and ``wait=False`` to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarry.jobs._io import run_folder
from quarry.operators import searchlog, text, weather, weblog
from quarry.operators.lines import LINE_KEY
from quarry.session import path_exists
from quarry.sources import stream_table
from quarry.streaming.changelog import changelog_sink, latest

# Hourly page views accept request times up to this far behind the newest seen.
# Request times are whole seconds and a line exactly six hours late still counts.
LATENESS = "6 HOURS 1 SECOND"
HOURS_SCHEMA = "window_start timestamp, page string, views long"


def _start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str,
           trigger: dict | None, wait: bool, path: str | None = None,
           partitions: int | None = None):
    """Start a query.  The number of state partitions of a stateful query is fixed
    when it first starts (a restart keeps the checkpoint's), so it is set for the
    start: ``partitions`` if given, else twice the cluster's cores."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or 2 * spark.sparkContext.defaultParallelism))
    try:
        query = writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(key, before)
    if wait:
        query.awaitTermination()
    return query


def _aggregate_stream(spark, frame: DataFrame, keys, run: str, trigger, wait) -> DataFrame:
    """Run an update-mode aggregate into a changelog and return the latest values."""
    values = [c for c in frame.columns if c not in keys]
    writer = frame.writeStream.outputMode("update").foreachBatch(
        changelog_sink(f"{run}/changelog", keys, values))
    _start(spark, writer, f"{run}/checkpoint", trigger, wait)
    return latest(spark, f"{run}/changelog", keys, frame.schema)


def word_count_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                      trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Running word counts of ``text_lines``; a line arriving again is ignored
    (its ``(file, line_no)`` is kept in the dedup state)."""
    run = run_folder(spark, "word_count_stream", run_dir)
    lines = stream_table(spark, tables_dir, "text_lines").select(*LINE_KEY, "line")
    counts = (text.words(lines.dropDuplicates(LINE_KEY))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return _aggregate_stream(spark, counts, ["word"], run, trigger, wait)


def weblog_page_views_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                             trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Running views per page of ``access_log``."""
    run = run_folder(spark, "weblog_page_views_stream", run_dir)
    log = stream_table(spark, tables_dir, "access_log")
    recs = (weblog.parse_lines(log).filter(F.col("is_record"))
            .select(*LINE_KEY, "page").dropDuplicates(LINE_KEY))
    views = recs.groupBy("page").agg(F.count(F.lit(1)).alias("views"))
    return _aggregate_stream(spark, views, ["page"], run, trigger, wait)


def weblog_hourly_views_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                               trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Views per clock hour of request time and page.

    The watermark trails the newest request time by six hours: records up to six
    hours late still count, and copies of a line inside that span are dropped.  Once the
    watermark passes an hour's end, no line can reach it any more: its rows are appended to
    ``<run>/closed`` and leave the state, so state stays bounded.  Returns these hours and the
    open ones as counted so far, which is every hour once the input has been read.
    """
    run = run_folder(spark, "weblog_hourly_views_stream", run_dir)
    log = stream_table(spark, tables_dir, "access_log")
    recs = (weblog.parse_lines(log).filter(F.col("is_record"))
            .select(*LINE_KEY, "page", weblog.request_time("fields").alias("ts"))
            .filter(F.col("ts").isNotNull())
            .withWatermark("ts", LATENESS)
            .dropDuplicatesWithinWatermark(LINE_KEY))
    hours = (recs.groupBy(F.window("ts", "1 hour"), "page").agg(F.count(F.lit(1)).alias("views"))
             .select(F.col("window.start").alias("window_start"), "page", "views"))
    _start(spark, hours.writeStream.format("parquet").outputMode("append"), f"{run}/checkpoint",
           trigger, wait, f"{run}/closed")
    # Read in this order, an hour that closes in between is in both rather than in neither.
    open_now, closed = _open_hours(spark, run), closed_hours(spark, run)
    last_closed = closed.agg(F.max("window_start")).scalar()
    return closed.unionByName(open_now.filter(last_closed.isNull() | (F.col("window_start") > last_closed)))


def _open_hours(spark: SparkSession, run: str) -> DataFrame:
    """The hours that are still being counted, from the stream's state."""
    checkpoint = f"{run}/checkpoint"
    if not path_exists(spark, f"{checkpoint}/commits/0"):
        return spark.createDataFrame([], HOURS_SCHEMA)
    counts = (spark.read.format("state-metadata").load(checkpoint)
              .filter("operatorName = 'stateStoreSave'").first())
    return (spark.read.format("statestore").option("operatorId", counts.operatorId).load(checkpoint)
            .select(F.col("key.window.start").alias("window_start"), "key.page",
                    F.col("value.count").alias("views")))


def closed_hours(spark: SparkSession, run_dir: str) -> DataFrame:
    """Hours of ``weblog_hourly_views_stream`` that are final: no line can reach them."""
    if not path_exists(spark, f"{run_dir}/closed/_spark_metadata/0"):
        return spark.createDataFrame([], HOURS_SCHEMA)
    return spark.read.schema(HOURS_SCHEMA).parquet(f"{run_dir}/closed")


def search_first_hits_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                             trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Running first-hit counts per user of ``search_log``; a six-field record with
    a non-integer rank or click fails the stream."""
    run = run_folder(spark, "search_first_hits_stream", run_dir)
    log = stream_table(spark, tables_dir, "search_log")
    hits = searchlog.first_hits(log)
    counts = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return _aggregate_stream(spark, counts, ["user_id"], run, trigger, wait)


def weather_yearly_max_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Running highest valid temperature per year.  A maximum is unchanged by a
    repeated line, so no dedup state is kept."""
    run = run_folder(spark, "weather_yearly_max_stream", run_dir)
    lines = stream_table(spark, tables_dir, "weather_records")
    maxima = (weather.readings(lines).filter(F.col("valid")).groupBy("obs_year")
              .agg(F.max("temperature").alias("max_temperature")))
    return _aggregate_stream(spark, maxima, ["obs_year"], run, trigger, wait)


def ratings_current_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                           trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Each user's current rating of every film: the one with the latest ``rated_at``, the highest
    of several then.

    The state keeps that row per user and film, without a watermark, so a row may come any time
    later and never replaces a newer one; a row that comes again changes nothing.
    """
    run = run_folder(spark, "ratings_current_stream", run_dir)
    newest = F.max(F.struct("rated_at", F.col("rating").cast("double").alias("rating"))).alias("newest")
    current = (stream_table(spark, tables_dir, "ratings").groupBy("user_id", "item_id").agg(newest)
               .select("user_id", "item_id", "newest.rating", "newest.rated_at"))
    return _aggregate_stream(spark, current, ["user_id", "item_id"], run, trigger, wait)


def _ingest_stream(spark, frame: DataFrame, run: str, trigger, wait) -> None:
    writer = frame.writeStream.format("parquet").outputMode("append").partitionBy("kind")
    _start(spark, writer, f"{run}/checkpoint", trigger, wait, f"{run}/tables")


def weblog_ingest_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                         trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Append validated records and quarantined lines of ``access_log`` as they
    arrive; returns the records table."""
    run = run_folder(spark, "weblog_ingest_stream", run_dir)
    _ingest_stream(spark, weblog.ingest(stream_table(spark, tables_dir, "access_log")),
                   run, trigger, wait)
    return (spark.read.parquet(f"{run}/tables").filter(F.col("kind") == "records")
            .select("file", "line_no", "ip", "page", "fields"))


def search_log_ingest_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                             trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Append typed search records and quarantined lines as they arrive; returns
    the records table."""
    run = run_folder(spark, "search_log_ingest_stream", run_dir)
    _ingest_stream(spark, searchlog.ingest(stream_table(spark, tables_dir, "search_log")),
                   run, trigger, wait)
    return (spark.read.parquet(f"{run}/tables").filter(F.col("kind") == "records")
            .select(*searchlog.RECORD_COLUMNS))
