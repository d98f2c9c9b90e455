"""How visitors move through the web log: visits, next pages and the daily audience.

Input: ``access_log(file, line_no, line)``, read as in ``quarry.operators.weblog``; records
whose request time doesn't parse are left out.  A client's requests are ordered by request
time, file and line number, and a visit ends where the next request comes more than half an
hour later.

One client (a robot, a proxy) may send a large share of all requests, so no step sorts or
gathers the requests of a client as a whole.  They are first dealt with by client and time
slot; only one row per slot goes into the step that looks along a client's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.lines import distinct_lines
from quarry.operators.weblog import WEBLOG_RECORDS_SQL, parse_lines, request_time

VISIT_GAP_SECONDS = 1800
# Next pages sort the requests of a slot, so their slots are short.
STEP_SLOT_SECONDS = 60
ORDER = ["ts", "file", "line_no"]


def requests(log: DataFrame, slot_seconds: int | None = None) -> DataFrame:
    """Distinct records with a request time: file, line_no, ts, ip and page.

    With ``slot_seconds`` they also have their time ``slot``, and those of a client and slot lie in
    one partition and in order, so that steps which go through them need no shuffle or sort.
    """
    timed = parse_lines(log).filter("is_record").select(
        "file", "line_no", request_time("fields").alias("ts"), "ip", "page").filter(F.col("ts").isNotNull())
    if slot_seconds:
        slotted = timed.withColumn("slot", _slot(slot_seconds)).repartition("ip", "slot")
        return distinct_lines(slotted, Window.partitionBy("ip", "slot").orderBy(*ORDER, "page"))
    return distinct_lines(timed)


def _slot(seconds: int) -> Column:
    return F.floor(F.unix_seconds("ts") / seconds)


def _seconds_between(earlier: Column, later: Column) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def visits(log: DataFrame) -> DataFrame:
    """One row per visit: ip, start_time, end_time, views, entry_page and exit_page.

    Requests of a client within one slot of half an hour are always part of the same visit, so
    they are summed up without sorting, partly before the shuffle.  A client then has at most
    48 rows a day, and a visit begins at each row that starts too long after the one before.
    """
    request = F.struct(*ORDER, "page")
    slots = (requests(log).groupBy("ip", _slot(VISIT_GAP_SECONDS).alias("slot"))
             .agg(F.min(request).alias("first"), F.max(request).alias("last"),
                  F.count(F.lit(1)).alias("views")))
    history = Window.partitionBy("ip").orderBy("slot")
    gap = _seconds_between(F.lag("last.ts").over(history), F.col("first.ts"))
    begins = F.when(gap <= VISIT_GAP_SECONDS, 0).otherwise(1)
    numbered = (slots.withColumn("begins", begins)
                .withColumn("visit", F.sum("begins").over(history)))
    return (numbered.groupBy("ip", "visit")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.sum("views").alias("views"))
            .select("ip", F.col("first.ts").alias("start_time"), F.col("last.ts").alias("end_time"),
                    "views", F.col("first.page").alias("entry_page"),
                    F.col("last.page").alias("exit_page")))


def next_pages(log: DataFrame) -> DataFrame:
    """How often each page is followed by each other one: page, next_page, n and share.

    ``next_page`` is empty where the visit ends, ``share`` is relative to all views of the page.
    Within a minute's requests of a client the next one is found by sorting them; the last one of
    a minute looks at the first request of the client's next minute with any.
    """
    within = Window.partitionBy("ip", "slot").orderBy(*ORDER)
    steps = requests(log, STEP_SLOT_SECONDS).select(
        "ip", "slot", "ts", "page", F.lead("page").over(within).alias("next_page"),
        F.first("ts").over(within).alias("first_ts"), F.first("page").over(within).alias("first_page"))
    inner = steps.filter("next_page IS NOT NULL").select("page", "next_page")

    history = Window.partitionBy("ip").orderBy("slot")
    outer = (steps.filter("next_page IS NULL")
             .select("ts", "page", F.lead("first_ts").over(history).alias("following_ts"),
                     F.lead("first_page").over(history).alias("following_page"))
             .select("page", F.when(_seconds_between(F.col("ts"), F.col("following_ts")) <= VISIT_GAP_SECONDS,
                                    F.col("following_page")).otherwise("").alias("next_page")))

    counts = inner.unionByName(outer).groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("page")))


def daily_audience(log: DataFrame, days: int = 7) -> DataFrame:
    """Per day with records: views, visitors, new_visitors and visitors_7d.

    ``visitors_7d`` are the distinct clients of that day and the ``days`` - 1 before.  A client
    counts from each of its days until ``days`` are over or its next day begins, whichever is
    first, so these stretches don't overlap and their begins and ends only need adding up.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    seen = (requests(log).groupBy("ip", utc_day.alias("day"))
            .agg(F.count(F.lit(1)).alias("views")))
    history = Window.partitionBy("ip").orderBy("day")
    spans = seen.select("day", "views", F.lag("day").over(history).isNull().cast("long").alias("new"),
                        F.least(F.date_add("day", days), F.lead("day").over(history)).alias("until"))
    one, none = F.lit(1), F.lit(0)
    changes = spans.select(F.explode(F.array(
        F.struct("day", "views", one.alias("visitors"), "new", one.alias("change")),
        F.struct(F.col("until").alias("day"), none.cast("long").alias("views"), none.alias("visitors"),
                 none.cast("long").alias("new"), F.lit(-1).alias("change")))).alias("x")).select("x.*")
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("views", "visitors", "new", "change")])
    # One row per day is left, which a single task can add up.
    recent = F.sum("change").over(Window.orderBy("day"))
    return (daily.withColumn("recent", recent).filter("visitors > 0")
            .select("day", "views", "visitors", F.col("new").alias("new_visitors"),
                    F.col("recent").alias("visitors_7d")))


# DuckDB statements over the view ``access_log``.
REQUESTS_SQL = f"""
SELECT * FROM (
  SELECT file, line_no, ip, page, try_strptime(fields[1] || ' ' || fields[2], '%Y-%m-%d %H:%M:%S') AS ts
  FROM ({WEBLOG_RECORDS_SQL}) WHERE n_fields = 11)
WHERE ts IS NOT NULL
"""

VISITS_SQL = f"""
WITH gaps AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts, file, line_no) > INTERVAL 30 MINUTE,
                     true) AS begins
  FROM ({REQUESTS_SQL})),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY ip ORDER BY ts, file, line_no) AS visit FROM gaps)
SELECT ip, min(ts) AS start_time, max(ts) AS end_time, count(*)::BIGINT AS views,
       arg_min(page, (ts, file, line_no)) AS entry_page, arg_max(page, (ts, file, line_no)) AS exit_page
FROM numbered GROUP BY ip, visit
"""

NEXT_PAGES_SQL = f"""
WITH steps AS (
  SELECT page, CASE WHEN lead(ts) OVER own - ts <= INTERVAL 30 MINUTE THEN lead(page) OVER own ELSE '' END
         AS next_page
  FROM ({REQUESTS_SQL}) WINDOW own AS (PARTITION BY ip ORDER BY ts, file, line_no))
SELECT page, next_page, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps GROUP BY page, next_page
"""

DAILY_AUDIENCE_SQL = f"""
WITH r AS (SELECT ip, ts::DATE AS day FROM ({REQUESTS_SQL})),
firsts AS (SELECT ip, min(day) AS day FROM r GROUP BY ip)
SELECT day, count(*)::BIGINT AS views, count(DISTINCT ip)::BIGINT AS visitors,
       (SELECT count(*) FROM firsts f WHERE f.day = r.day)::BIGINT AS new_visitors,
       (SELECT count(DISTINCT ip) FROM r o WHERE o.day BETWEEN r.day - 6 AND r.day)::BIGINT AS visitors_7d
FROM r GROUP BY day
"""
