"""Visits, next pages, daily audience and search clicks against SQL and hand-written rows."""

import datetime

import pytest

from quarry.jobs import logs as jobs
from quarry.operators import searchlog, visits

from tests.compare import duck, rows_of, same_rows

CASES = [("weblog_visits", visits.VISITS_SQL), ("weblog_next_pages", visits.NEXT_PAGES_SQL),
         ("weblog_daily_audience", visits.DAILY_AUDIENCE_SQL),
         ("search_query_clicks", searchlog.SEARCH_QUERY_CLICKS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, data_root, scale, name, sql):
    tables = f"{data_root}/{scale}"
    same_rows(rows_of(getattr(jobs, name)(spark, tables)), duck(tables, sql))


def log_of(spark, requests):
    """A made-up log with one file; each request is (time, ip, page)."""
    lines = [("log", i + 5, f"{time} {ip} GET 80 200 1 {page} 10 - agent")
             for i, (time, ip, page) in enumerate(requests)]
    return spark.createDataFrame(lines, "file string, line_no long, line string")


def at(text):
    return datetime.datetime.fromisoformat(text)


def test_exactly_half_an_hour_stays_one_visit(spark):
    log = log_of(spark, [("2024-03-01 10:00:00", "a", "/1"), ("2024-03-01 10:30:00", "a", "/2"),
                         ("2024-03-01 11:00:01", "a", "/3"), ("2024-03-01 10:00:00", "b", "/x"),
                         ("2024-03-01 10:00:00", "b", "/y"), ("2024-03-01 25:00:00", "b", "/z")])
    seen = {(r.ip, r.views, r.entry_page, r.exit_page) for r in visits.visits(log).collect()}
    assert seen == {("a", 2, "/1", "/2"), ("a", 1, "/3", "/3"), ("b", 2, "/x", "/y")}
    steps = {(r.page, r.next_page, r.n, r.share) for r in visits.next_pages(log).collect()}
    assert steps == {("/1", "/2", 1, 1), ("/2", "", 1, 1), ("/3", "", 1, 1), ("/x", "/y", 1, 1), ("/y", "", 1, 1)}


def test_one_client_with_most_requests(spark):
    start = at("2024-03-01 00:00:00")
    times = [start + datetime.timedelta(seconds=7 * i) for i in range(20_000)]
    log = log_of(spark, [(str(t), "robot", f"/{i % 3}") for i, t in enumerate(times)])
    row, = visits.visits(log).collect()
    assert (row.views, row.entry_page, row.exit_page) == (20_000, "/0", f"/{19_999 % 3}")
    steps = {(r.page, r.next_page): r.n for r in visits.next_pages(log).collect()}
    assert steps[f"/{19_999 % 3}", ""] == 1 and sum(steps.values()) == 20_000 and len(steps) == 4


def test_repeated_lines_are_no_steps(spark):
    log = log_of(spark, [("2024-03-01 10:00:00", "a", "/1"), ("2024-03-01 10:00:00", "a", "/1"),
                         ("2024-03-01 10:00:30", "a", "/2"), ("2024-03-01 10:05:00", "a", "/1")])
    odd = spark.createDataFrame([("log", 20, None), ("log", None, "x"), ("log", 21, "")], log.schema)
    steps = {tuple(r) for r in visits.next_pages(log.union(log).union(odd).union(log)).collect()}
    assert steps == {("/1", "/1", 1, 1 / 3), ("/1", "/2", 1, 1 / 3), ("/2", "/1", 1, 1), ("/1", "", 1, 1 / 3)}
    assert visits.next_pages(log.limit(0)).count() == 0


def test_audience_counts_days_without_records(spark):
    log = log_of(spark, [("2024-03-01 10:00:00", "a", "/"), ("2024-03-02 10:00:00", "a", "/"),
                         ("2024-03-07 23:59:59", "b", "/"), ("2024-03-08 00:00:00", "b", "/"),
                         ("2024-03-20 00:00:00", "a", "/")])
    rows = {str(r.day): tuple(r)[1:] for r in visits.daily_audience(log).collect()}
    assert rows == {"2024-03-01": (1, 1, 1, 1), "2024-03-02": (1, 1, 0, 1), "2024-03-07": (1, 1, 1, 2),
                    "2024-03-08": (1, 1, 0, 2), "2024-03-20": (1, 1, 0, 1)}
    assert visits.daily_audience(log.limit(0)).count() == 0


def test_most_clicked_url_ties_go_to_the_least(spark):
    lines = [("day", i, f"10:00:00\t{user}\t[{query}]\t1 1\t{url}") for i, (user, query, url) in enumerate(
        [("1", "q", "b"), ("2", "q", "a"), ("2", "q", "b"), ("3", "q", "a"), ("3", "", "é"), ("3", "", "z")])]
    log = spark.createDataFrame(lines + lines[:2], "file string, line_no long, line string")
    assert set(rows_of(searchlog.query_clicks(log))) == {("[q]", 4, 3, "a", 2), ("[]", 2, 1, "z", 1)}
