"""Search engine query log jobs.

Input: ``search_log(file, line_no, line)``.  A search record is a line of exactly
six white-space separated fields: time, user id (a string; leading zeros matter),
query in brackets, result rank, click order and clicked URL.  Rows that repeat a
``(file, line_no)`` are copies of one line and count once.

A "first hit" is a search whose first result was clicked first (rank 1, click 1).
Counting first hits per user uses partial aggregation, so a robot id that owns a
large share of all lines is summed inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import int_text
from quarry.operators.lines import distinct_lines, with_fields

RECORD_FIELDS = 6


def parse(log: DataFrame) -> DataFrame:
    """Every line with its fields and typed record columns (null unless the line has
    six fields): query_time, user_id, query, result_rank, click_order, url, and
    ``reason`` ('field_count', 'not_integer' or null for a good record)."""
    parsed = with_fields(log.select("file", "line_no", "line"))
    six = F.col("n_fields") == RECORD_FIELDS

    def field(i: int):
        return F.when(six, F.get("fields", i))

    out = parsed.select(
        "file", "line_no", "line", "n_fields", six.alias("six"),
        field(0).alias("query_time"), field(1).alias("user_id"), field(2).alias("query"),
        field(3).alias("rank_text"), field(4).alias("click_text"), field(5).alias("url"))
    out = (out.withColumn("result_rank", int_text("rank_text"))
           .withColumn("click_order", int_text("click_text")))
    reason = (F.when(~F.col("six"), F.lit("field_count"))
              .when(F.col("result_rank").isNull() | F.col("click_order").isNull(),
                    F.lit("not_integer")))
    return out.withColumn("reason", reason)


def ingest(log: DataFrame) -> DataFrame:
    """Distinct lines split into typed records and quarantined lines in one pass.

    Returns ``kind`` ('records' or 'quarantine') with the record columns, and for
    quarantined lines the raw ``line`` and ``reason``.  Copies are dropped on the raw
    line before parsing, so each distinct line is shuffled and parsed once.  Write
    it partitioned by ``kind`` to get both tables from one scan.
    """
    parsed = parse(distinct_lines(log.select("file", "line_no", "line"))).drop("fields")
    good = F.col("reason").isNull()

    def keep(c: str):
        return F.when(good, F.col(c)).alias(c)

    return parsed.select(
        F.when(good, F.lit("records")).otherwise(F.lit("quarantine")).alias("kind"),
        "file", "line_no", keep("query_time"), keep("user_id"), keep("query"),
        keep("result_rank"), keep("click_order"), keep("url"),
        F.when(~good, F.col("line")).alias("line"), "reason")


RECORD_COLUMNS = ["file", "line_no", "query_time", "user_id", "query", "result_rank",
                  "click_order", "url"]


def record_count(log: DataFrame) -> DataFrame:
    """Number of distinct lines, whatever they hold."""
    return log.select("file", "line_no").distinct().agg(F.count(F.lit(1)).alias("n"))


def first_hits(log: DataFrame, rank: int = 1, click: int = 1, strict: bool = True) -> DataFrame:
    """Distinct six-field records whose result rank and click order equal ``rank``
    and ``click``, as ``(file, line_no, user_id)``.

    With ``strict`` a six-field record whose rank or click is not an integer fails
    the job; otherwise such lines are
    skipped.  The check sits inside the projection every record passes through, so
    the optimizer cannot filter it away first.
    """
    parsed = parse(log).filter(F.col("six"))
    rank_v, click_v = F.col("result_rank"), F.col("click_order")
    if strict:
        bad = F.concat(F.lit("search record with a non-integer rank or click: "),
                       F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
        ok = rank_v.isNotNull() & click_v.isNotNull()
        rank_v = F.when(ok, rank_v).otherwise(F.raise_error(bad))
        click_v = F.when(ok, click_v).otherwise(F.raise_error(bad))
    hits = parsed.select("file", "line_no", "user_id",
                         rank_v.alias("r"), click_v.alias("c"))
    hits = hits.filter((F.col("r") == rank) & (F.col("c") == click))
    return distinct_lines(hits.select("file", "line_no", "user_id"))


def lines_by_hit_user(log: DataFrame, rank: int = 1, click: int = 1) -> DataFrame:
    """``(user_id, n)``: distinct lines grouped by the user of a first hit, with one
    row of null ``user_id`` counting every other line.

    One scan and one de-duplication give both the number of all lines (the sum of
    ``n``) and the first hits per user (the non-null rows); a six-field record with
    a non-integer rank or click fails the job.
    """
    parsed = parse(log)
    rank_v, click_v = F.col("result_rank"), F.col("click_order")
    bad = F.concat(F.lit("search record with a non-integer rank or click: "),
                   F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
    broken = F.col("six") & (rank_v.isNull() | click_v.isNull())
    hit = F.col("six") & (rank_v == rank) & (click_v == click)
    user = (F.when(broken, F.raise_error(bad).cast("string"))
            .when(hit, F.col("user_id")))
    lines = distinct_lines(parsed.select("file", "line_no", user.alias("user_id")))
    return lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def first_hit_users(log: DataFrame, rank: int = 1, click: int = 1) -> DataFrame:
    """First hits per user, most first, then by user id."""
    return (first_hits(log, rank, click).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "user_id"))


def query_clicks(log: DataFrame) -> DataFrame:
    """Per query: clicks, distinct users, and the most clicked url with its clicks (ties to the
    least url).

    Records are first counted per query, url and user, partly inside each task, so a query with
    a large share of all clicks reaches the last step as a few rows per task.
    """
    records = distinct_lines(parse(log).filter("reason IS NULL")
                             .select("file", "line_no", "query", "url", "user_id"))
    clicks = records.groupBy("query", "url", "user_id").agg(F.count(F.lit(1)).alias("n"))
    urls = (clicks.groupBy("query", "url").agg(F.sum("n").alias("n"))
            .groupBy("query").agg(F.sum("n").alias("clicks"),
                                  F.min(F.struct((-F.col("n")).alias("minus_n"), "url")).alias("top")))
    users = (clicks.select("query", "user_id").distinct()
             .groupBy("query").agg(F.count(F.lit(1)).alias("users")))
    return urls.join(users, "query").select(
        "query", "clicks", "users", F.col("top.url").alias("top_url"),
        (-F.col("top.minus_n")).alias("top_url_clicks"))


SEARCH_RECORDS_SQL = """
WITH lines AS (SELECT DISTINCT ON (file, line_no) file, line_no, line FROM search_log),
split AS (
  SELECT file, line_no, line,
         CASE WHEN line <> '' AND regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]+')
         END AS f
  FROM lines)
SELECT file, line_no, f[1] AS query_time, f[2] AS user_id, f[3] AS query,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS result_rank,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS click_order,
       f[6] AS url
FROM split WHERE len(f) = 6
"""

SEARCH_LOG_INGEST_SQL = f"""
SELECT * FROM ({SEARCH_RECORDS_SQL}) WHERE result_rank IS NOT NULL AND click_order IS NOT NULL
"""

SEARCH_RECORD_COUNT_SQL = """
SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT file, line_no FROM search_log)
"""

SEARCH_FIRST_HIT_USERS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n FROM ({SEARCH_RECORDS_SQL})
WHERE result_rank = 1 AND click_order = 1 GROUP BY user_id ORDER BY n DESC, user_id
"""

SEARCH_QUERY_CLICKS_SQL = f"""
WITH r AS ({SEARCH_LOG_INGEST_SQL}),
top AS (SELECT query, url, count(*) AS n FROM r GROUP BY query, url
        QUALIFY row_number() OVER (PARTITION BY query ORDER BY n DESC, url) = 1)
SELECT query, count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS users,
       any_value(top.url) AS top_url, any_value(top.n)::BIGINT AS top_url_clicks
FROM r JOIN top USING (query) GROUP BY query
"""
