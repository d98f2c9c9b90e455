"""Web server log reports.

Input: ``access_log(file, line_no, line)``.  The first four lines of every file are
its header.  A record is any later line with exactly 11 white-space separated
fields; field 2 (0-based) is the client IP and field 7 the requested page.  Rows
that repeat a ``(file, line_no)`` are copies of one line and count once.

Every report filters the header by ``line_no`` at the scan, splits lines inside
the scan stage, projects to the few columns it needs and only then shuffles to
drop copies.  Counts per page or per (page, ip) pair use partial aggregation, so
a page holding a large share of all records (a site's front page) is combined
inside each task before the shuffle instead of landing on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.lines import after_header, distinct_lines, with_fields
from quarry.session import work_dir, write_once

HEADER_LINES = 4
RECORD_FIELDS = 11
IP_FIELD = 2
PAGE_FIELD = 7


def parse_lines(log: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """Every non-header line with its fields: file, line_no, line, fields, n_fields,
    is_record, ip and page (null unless the line is a record).  Copies not dropped."""
    parsed = with_fields(after_header(log.select("file", "line_no", "line"), header_lines))
    is_record = F.col("n_fields") == RECORD_FIELDS
    return (parsed.withColumn("is_record", is_record)
            .withColumn("ip", F.when(is_record, F.get("fields", IP_FIELD)))
            .withColumn("page", F.when(is_record, F.get("fields", PAGE_FIELD))))


def records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct records, projected to ``columns`` plus the line key before the
    copies are dropped."""
    cols = columns or ["ip", "page", "fields"]
    recs = parse_lines(log).filter(F.col("is_record")).select("file", "line_no", *cols)
    return distinct_lines(recs)


def ingest(log: DataFrame) -> DataFrame:
    """Split every distinct non-header line into records and quarantine in one pass.

    Returns ``kind`` ('records' or 'quarantine'), file, line_no, ip, page, fields,
    line and n_fields.  Records keep their fields and leave ``line`` null; quarantined
    lines keep the raw line and their field count.  Copies are dropped on the raw
    ``(file, line_no, line)`` before parsing, so the shuffle carries each line once
    and parsing runs after it, once per distinct line.  Writing this frame
    partitioned by ``kind`` gives both tables from one scan and one shuffle.
    """
    lines = distinct_lines(after_header(log.select("file", "line_no", "line"), HEADER_LINES))
    parsed = parse_lines(lines, header_lines=0)
    rec = F.col("is_record")
    return parsed.select(
        F.when(rec, F.lit("records")).otherwise(F.lit("quarantine")).alias("kind"),
        "file", "line_no", "ip", "page",
        F.when(rec, F.col("fields")).alias("fields"),
        F.when(~rec, F.col("line")).alias("line"),
        F.col("n_fields").cast("int").alias("n_fields"))


def record_count(log: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """Number of distinct lines after the headers, whatever they hold."""
    lines = after_header(log.select("file", "line_no"), header_lines).distinct()
    return lines.agg(F.count(F.lit(1)).alias("n"))


def top_pages(log: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested pages, ties by page; planned as a top-k, not a sort."""
    views = records(log, ["page"]).groupBy("page").agg(F.count(F.lit(1)).alias("views"))
    return views.orderBy(F.desc("views"), "page").limit(k)


def page_ip_counts(log: DataFrame) -> DataFrame:
    """Records per (page, ip), after copies are dropped."""
    return records(log, ["page", "ip"]).groupBy("page", "ip").agg(F.count(F.lit(1)).alias("hits"))


def page_stats(log: DataFrame) -> DataFrame:
    """Views and distinct visitor IPs of every page with records."""
    return (page_ip_counts(log).groupBy("page")
            .agg(F.sum("hits").cast("long").alias("views"),
                 F.count(F.lit(1)).alias("visitors")))


def page_visitors(log: DataFrame, k: int = 10) -> DataFrame:
    """The k pages with the most distinct IPs, ties by page, with those IPs sorted.

    Visitors are counted from the distinct (page, ip) pairs; only the k winning
    pages then gather their IP lists, through a broadcast of the k page names, so
    no other page's IPs are ever collected.  The pairs are written once, since both steps
    read them.
    """
    spark = log.sparkSession
    pairs = spark.read.parquet(write_once(page_ip_counts(log).select("page", "ip"),
                                          work_dir(spark, "page_visitors")))
    visitors = pairs.groupBy("page").agg(F.count(F.lit(1)).alias("visitors"))
    top = visitors.orderBy(F.desc("visitors"), "page").limit(k)
    ips = (pairs.join(F.broadcast(top.select("page")), "page")
           .groupBy("page").agg(F.sort_array(F.collect_list("ip")).alias("ips")))
    return top.join(ips, "page").select("page", "visitors", "ips").orderBy(
        F.desc("visitors"), "page")


def visitors_approx(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact views and estimated distinct IPs per page with a HyperLogLog sketch.

    Each page keeps a mergeable sketch of at most 2^lg_config_k four-bit registers
    (8 KiB at the default), so memory per page is bounded however many IPs it has.
    Small sets stay in the sketch's exact list mode.  Relative standard error is
    about 1.04 / sqrt(2^lg_config_k), 0.8% at the default.
    """
    recs = records(log, ["page", "ip"])
    return recs.groupBy("page").agg(
        F.count(F.lit(1)).alias("views"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)).alias("visitors_est"))


def request_time(fields: str = "fields"):
    """Request time of a record: fields 0 and 1 as ``yyyy-MM-dd HH:mm:ss`` in UTC
    (whatever the session time zone), null when they do not parse."""
    text = F.concat_ws(" ", F.get(fields, 0), F.get(fields, 1), F.lit("+0000"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))


def hourly_views(recs: DataFrame) -> DataFrame:
    """Records per clock hour of request time and page; request time is fields 0
    and 1 read as ``yyyy-MM-dd HH:mm:ss`` UTC, and unparsable times are left out."""
    timed = recs.select("page", request_time("fields").alias("ts")).filter(F.col("ts").isNotNull())
    return (timed.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "page")
            .agg(F.count(F.lit(1)).alias("views")))


# DuckDB statements over the view ``access_log``; first the distinct record set.
WEBLOG_RECORDS_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, line FROM access_log WHERE line_no > 4),
split AS (
  SELECT file, line_no, line,
         CASE WHEN line <> '' AND regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]+')
         END AS fields
  FROM lines)
SELECT file, line_no, fields[3] AS ip, fields[8] AS page, fields, len(fields) AS n_fields FROM split
"""

WEBLOG_RECORD_COUNT_SQL = """
SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT file, line_no FROM access_log WHERE line_no > 4)
"""

WEBLOG_TOP_PAGES_SQL = f"""
SELECT page, count(*)::BIGINT AS views FROM ({WEBLOG_RECORDS_SQL}) WHERE n_fields = 11
GROUP BY page ORDER BY views DESC, page LIMIT 10
"""

WEBLOG_PAGE_STATS_SQL = f"""
SELECT page, count(*)::BIGINT AS views, count(DISTINCT ip)::BIGINT AS visitors
FROM ({WEBLOG_RECORDS_SQL}) WHERE n_fields = 11 GROUP BY page
"""

WEBLOG_PAGE_VISITORS_SQL = f"""
SELECT page, count(DISTINCT ip)::BIGINT AS visitors, list_sort(list(DISTINCT ip)) AS ips
FROM ({WEBLOG_RECORDS_SQL}) WHERE n_fields = 11
GROUP BY page ORDER BY visitors DESC, page LIMIT 10
"""

WEBLOG_INGEST_SQL = f"""
SELECT file, line_no, ip, page, fields FROM ({WEBLOG_RECORDS_SQL}) WHERE n_fields = 11
"""

WEBLOG_PAGE_VIEWS_SQL = f"""
SELECT page, count(*)::BIGINT AS views FROM ({WEBLOG_RECORDS_SQL}) WHERE n_fields = 11 GROUP BY page
"""

WEBLOG_HOURLY_VIEWS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, page, count(*)::BIGINT AS views FROM (
  SELECT page, try_strptime(fields[1] || ' ' || fields[2], '%Y-%m-%d %H:%M:%S') AS ts
  FROM ({WEBLOG_RECORDS_SQL}) WHERE n_fields = 11)
WHERE ts IS NOT NULL GROUP BY 1, 2
"""
