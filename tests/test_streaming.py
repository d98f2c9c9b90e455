import pytest
from pyspark.sql import functions as F

from quarry.jobs import logs, text
from quarry.operators import weblog
from quarry.sources import read_table
from quarry.streaming import jobs as streams

from tests.compare import rows_of, same_rows


def arrive_in_two_parts(spark, data_root, name, folder):
    """Copy a table into ``folder`` as a folder table whose rows arrive in two
    parts; the second part repeats some rows of the first."""
    rows = spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    first = rows.filter(F.col("line_no") % 2 == 0) if "line_no" in rows.columns else rows.limit(0)
    second = rows.subtract(first).unionByName(first.limit(25))
    target = f"{folder}/{name}.parquet"
    return target, first, second


CASES = [
    ("text_lines", streams.word_count_stream, text.word_count),
    ("access_log", streams.weblog_page_views_stream,
     lambda s, d: logs.weblog_page_stats(s, d).select("page", "views")),
    ("search_log", streams.search_first_hits_stream, logs.search_first_hit_users),
    ("weather_records", streams.weather_yearly_max_stream, text.weather_yearly_max),
    ("access_log", streams.weblog_ingest_stream, logs.weblog_ingest),
    ("search_log", streams.search_log_ingest_stream, logs.search_log_ingest),
]


@pytest.mark.parametrize("table,stream,batch", CASES)
def test_stream_in_two_parts_equals_batch(spark, data_root, scratch_dir, table, stream, batch):
    tables = f"{scratch_dir}/tables"
    target, first, second = arrive_in_two_parts(spark, data_root, table, tables)
    first.coalesce(1).write.mode("append").parquet(target)
    run = f"{scratch_dir}/run"
    stream(spark, tables, run_dir=run).collect()
    second.coalesce(1).write.mode("append").parquet(target)
    got = rows_of(stream(spark, tables, run_dir=run))
    # The stream saw some rows twice; the batch job reads the original table, whose
    # distinct lines are the same.
    same_rows(got, rows_of(batch(spark, f"{data_root}/sf0.01")))
    # A restart with nothing new changes nothing.
    same_rows(rows_of(stream(spark, tables, run_dir=run)), got)


def test_hourly_views_equal_batch(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    got = rows_of(streams.weblog_hourly_views_stream(spark, tables, run_dir=scratch_dir))
    recs = weblog.records(read_table(spark, tables, "access_log"), ["page", "fields"])
    same_rows(got, rows_of(weblog.hourly_views(recs)))
    closed = streams.closed_hours(spark, scratch_dir).collect()
    newest = max(r[0] for r in got)
    assert closed and all((newest - r.window_start).total_seconds() >= 6 * 3600 for r in closed)
    # A restart reads nothing new and changes nothing.
    again = rows_of(streams.weblog_hourly_views_stream(spark, tables, run_dir=scratch_dir))
    same_rows(again, got)


def test_hourly_closes_each_hour_once(spark, scratch_dir):
    folder = f"{scratch_dir}/tables"
    target = f"{folder}/access_log.parquet"

    def log_rows(stamps, start):
        # Made-up log lines: one record per (day, time, page), line numbers from start.
        return spark.createDataFrame(
            [("f", start + i, f"{d} {t} 10.0.0.1 GET 80 200 5 {p} 100 - ua")
             for i, (d, t, p) in enumerate(stamps)], "file string, line_no long, line string")

    header = spark.createDataFrame([("f", i, "#h") for i in range(1, 5)],
                                   "file string, line_no long, line string")
    header.unionByName(log_rows([("2026-01-01", "00:10:00", "/a"), ("2026-01-01", "00:20:00", "/a"),
                                 ("2026-01-01", "01:05:00", "/b")], 5)).coalesce(1) \
        .write.mode("append").parquet(target)
    run = f"{scratch_dir}/run"
    first = dict(((r[0].hour, r[1]), r[2]) for r in rows_of(
        streams.weblog_hourly_views_stream(spark, folder, run_dir=run)))
    assert first == {(0, "/a"): 2, (1, "/b"): 1}
    assert streams.closed_hours(spark, run).count() == 0
    # Ten hours later: hours 0 and 1 close; a line 40 minutes late into hour 9 counts,
    # and a copy of line 5 (same file and line number) adds nothing.
    log_rows([("2026-01-01", "10:30:00", "/a"), ("2026-01-01", "09:50:00", "/a")], 8) \
        .coalesce(1).write.mode("append").parquet(target)
    log_rows([("2026-01-01", "00:10:00", "/a")], 5).coalesce(1).write.mode("append").parquet(target)
    got = dict(((r[0].hour, r[1]), r[2]) for r in rows_of(
        streams.weblog_hourly_views_stream(spark, folder, run_dir=run)))
    closed = sorted((r.window_start.hour, r.page, r.views)
                    for r in streams.closed_hours(spark, run).collect())
    assert closed == [(0, "/a", 2), (1, "/b", 1)]
    assert got[(10, "/a")] == 1 and got[(9, "/a")] == 1


def test_hourly_views_with_late_lines_over_several_batches(spark, scratch_dir):
    target = f"{scratch_dir}/tables/access_log.parquet"
    # Made-up log lines, one file each: the third is exactly six hours late, the fourth too late.
    for i, time in enumerate(["00:59:59", "06:30:00", "00:30:00", "09:00:00", "00:40:00", "09:10:00"]):
        line = f"2026-01-01 {time} 10.0.0.1 GET 80 200 5 /a 100 - ua"
        spark.createDataFrame([("f", 5 + i, line)], "file string, line_no long, line string") \
            .coalesce(1).write.mode("append").parquet(target)
        streams.weblog_hourly_views_stream(spark, f"{scratch_dir}/tables", run_dir=f"{scratch_dir}/run")
    got = rows_of(streams.weblog_hourly_views_stream(spark, f"{scratch_dir}/tables",
                                                     run_dir=f"{scratch_dir}/run"))
    assert sorted((r[0].hour, r[2]) for r in got) == [(0, 2), (6, 1), (9, 2)]


def test_hourly_views_of_an_empty_log(spark, scratch_dir):
    log = spark.createDataFrame([], "file string, line_no long, line string")
    log.write.parquet(f"{scratch_dir}/tables/access_log.parquet")
    got = streams.weblog_hourly_views_stream(spark, f"{scratch_dir}/tables", run_dir=f"{scratch_dir}/run")
    assert got.columns == ["window_start", "page", "views"] and got.isEmpty()


def test_changelog_compaction_keeps_newest_values(spark, scratch_dir):
    from pyspark.sql.types import StructType, StructField, StringType, LongType
    from quarry.streaming.changelog import changelog_sink, latest
    sink = changelog_sink(scratch_dir, ["k"], ["n"], compact_every=2)
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3)]]
    for epoch, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, schema), epoch)
    # A replayed batch is skipped.
    sink(spark.createDataFrame([("a", 99)], schema), 4)
    assert sorted(rows_of(latest(spark, scratch_dir, ["k"], schema))) == [
        ("a", 3), ("b", 5), ("c", 1)]
