import pytest
from pyspark.errors import PySparkException

from quarry.functions import whitespace_fields
from quarry.jobs import logs
from quarry.operators import searchlog, weblog

from tests.compare import duck, rows_of, same_rows, text_parts

WEBLOG_CASES = [
    ("weblog_record_count", weblog.WEBLOG_RECORD_COUNT_SQL, True),
    ("weblog_top_pages", weblog.WEBLOG_TOP_PAGES_SQL, True),
    ("weblog_page_visitors", weblog.WEBLOG_PAGE_VISITORS_SQL, True),
    ("weblog_page_stats", weblog.WEBLOG_PAGE_STATS_SQL, False),
    ("weblog_ingest", weblog.WEBLOG_INGEST_SQL, False),
    ("search_record_count", searchlog.SEARCH_RECORD_COUNT_SQL, True),
    ("search_log_ingest", searchlog.SEARCH_LOG_INGEST_SQL, False),
    ("search_first_hit_users", searchlog.SEARCH_FIRST_HIT_USERS_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", WEBLOG_CASES)
def test_matches_sql(spark, data_root, scale, name, sql, ordered):
    tables = f"{data_root}/{scale}"
    same_rows(rows_of(getattr(logs, name)(spark, tables)), duck(tables, sql), ordered=ordered)


def test_split_follows_java_rules(spark):
    lines = ["", "   ", " a b", "a b  ", "a\tb\x0bc\fd\re", "a b"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(whitespace_fields("line")).collect()]
    # Non-breaking space (U+00A0) is not ASCII white space, so it does not split.
    assert got == [[""], [], ["", "a", "b"], ["a", "b"], ["a", "b", "c", "d", "e"], ["a b"]]


HEADER = ["#Software: test", "#Version: 1.0", "#Date: 2026-01-01 00:00:00", "#Fields: x"]


def record(ip, page, t="00:00:01"):
    return f"2026-01-01 {t} {ip} GET 80 200 5 {page} 100 - agent/1.0"


@pytest.fixture
def small_log(spark):
    # A made-up log: two files, a mid-file header block, an 11-word remark, malformed
    # lines, IPv6 and a page with ':', and one line delivered twice.
    f1 = HEADER + [record("10.0.0.1", "/a"), record("10.0.0.2", "/a"), record("10.0.0.1", "/a"),
                   "", "#Software: test", "#Remark: one two three four five six seven eight nine ten",
                   record("::1", "/x:y"), record("10.0.0.3", "/b") + " extra",
                   "2026-01-01 00:00:02 10.0.0.4 GET 80 200 5 /short 100 -",
                   " " + record("10.0.0.5", "/lead"), record("10.0.0.6", "/trail") + "   "]
    f2 = HEADER + [record("10.0.0.9", "/b"), record("10.0.0.9", "/b")]
    rows = [("f1", i + 1, line) for i, line in enumerate(f1)]
    rows += [("f2", i + 1, line) for i, line in enumerate(f2)]
    rows.append(rows[4])
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_small_log_reports(small_log):
    assert rows_of(weblog.record_count(small_log)) == [(13,)]
    assert rows_of(weblog.top_pages(small_log, 3)) == [("/a", 3), ("/b", 2), ("/trail", 1)]
    stats = dict((p, (v, u)) for p, v, u in rows_of(weblog.page_stats(small_log)))
    assert stats["/a"] == (3, 2)
    assert stats["/x:y"] == (1, 1)
    assert "/lead" not in stats and "/short" not in stats
    # The 11-word remark line is a record whose page is its 8th word.
    assert "seven" in stats
    vis = rows_of(weblog.page_visitors(small_log, 2))
    assert vis[0] == ("/a", 2, ["10.0.0.1", "10.0.0.2"])
    kinds = {}
    for r in weblog.ingest(small_log).collect():
        kinds[r.kind] = kinds.get(r.kind, 0) + 1
    assert kinds == {"records": 8, "quarantine": 5}


def test_first_hit_users_saves_sorted_text(spark, data_root, scratch_dir):
    got = logs.search_first_hit_users(spark, f"{data_root}/sf0.001", run_dir=scratch_dir)
    text = text_parts(f"{scratch_dir}/text")
    assert text == [f"({u},{n})" for u, n in rows_of(got)]
    with pytest.raises(Exception):
        logs.search_first_hit_users(spark, f"{data_root}/sf0.001", run_dir=scratch_dir)


def test_first_hits_fail_on_bad_integer(spark):
    # Made-up search lines; the second has a non-integer click order.
    rows = [("q", 1, "00:00:01\t0001\t[a]\t1 1\tu.test/1"),
            ("q", 2, "00:00:02\t0002\t[b]\t1 x\tu.test/2")]
    log = spark.createDataFrame(rows, "file string, line_no long, line string")
    with pytest.raises(PySparkException):
        searchlog.first_hit_users(log).collect()
    assert rows_of(searchlog.first_hits(log, strict=False).select("user_id")) == [("0001",)]
    kinds = sorted((r.kind, r.reason) for r in searchlog.ingest(log).collect())
    assert kinds == [("quarantine", "not_integer"), ("records", None)]


def test_signed_and_padded_integers(spark):
    rows = [("q", 1, "t\t007\t[a]\t+1 01\tu"), ("q", 2, "t\t007\t[a]\t1 1\tu")]
    log = spark.createDataFrame(rows, "file string, line_no long, line string")
    assert rows_of(searchlog.first_hit_users(log)) == [("007", 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visitors_estimate_within_bound(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    est = {p: (v, e) for p, v, e in rows_of(logs.weblog_visitors_approx(spark, tables))}
    exact = {p: (v, u) for p, v, u in rows_of(logs.weblog_page_stats(spark, tables))}
    assert est.keys() == exact.keys()
    for page, (views, visitors) in exact.items():
        assert est[page][0] == views
        assert abs(est[page][1] - visitors) <= max(2, 0.05 * visitors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_users_approx_bounds(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = dict(rows_of(logs.search_first_hit_users(spark, tables)))
    total = sum(exact.values())
    got = dict(rows_of(logs.search_top_users_approx(spark, tables)))
    for user, c in exact.items():
        if c >= 0.01 * total:
            assert user in got
        if c < 0.009 * total:
            assert user not in got
    for user, n in got.items():
        assert exact[user] - 0.001 * total <= n <= exact[user] + 0.001 * total


def test_one_pass_line_count_and_hits(spark, data_root):
    log = spark.read.parquet(f"{data_root}/odd/search_log.parquet")
    rows = rows_of(searchlog.lines_by_hit_user(log))
    assert sum(n for _, n in rows) == searchlog.record_count(log).first().n
    assert sorted((u, n) for u, n in rows if u is not None) == sorted(
        rows_of(searchlog.first_hit_users(log)))
    # Made-up search lines; the second has a non-integer click order.
    bad = spark.createDataFrame([("q", 1, "00:00:01\t0001\t[a]\t1 1\tu.test/1"),
                                 ("q", 2, "00:00:02\t0002\t[b]\t1 x\tu.test/2")],
                                "file string, line_no long, line string")
    with pytest.raises(PySparkException):
        searchlog.lines_by_hit_user(bad).collect()
