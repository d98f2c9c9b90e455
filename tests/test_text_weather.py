import pytest
from pyspark.errors import PySparkException

from quarry.jobs import text as jobs
from quarry.operators import text, weather

from tests.compare import duck, rows_of, same_rows

CASES = [
    ("word_count", text.WORD_COUNT_SQL, True),
    ("words_by_length", text.WORDS_BY_LENGTH_SQL, False),
    ("weather_ingest", weather.WEATHER_READINGS_SQL, False),
    ("weather_yearly_max", weather.WEATHER_YEARLY_MAX_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_matches_sql(spark, data_root, scale, name, sql, ordered):
    tables = f"{data_root}/{scale}"
    same_rows(rows_of(getattr(jobs, name)(spark, tables)), duck(tables, sql), ordered=ordered)


def lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                                 "file string, line_no long, line string")


def test_word_rules(spark):
    df = lines(spark, ["# a b.", "", "...", "A a", "été naïve_x 日本 😀ok", "x_1 x_1"])
    got = dict(rows_of(text.word_count(df)))
    assert got == {"a": 2, "A": 1, "b": 1, "t": 1, "na": 1, "ve_x": 1, "ok": 1, "x_1": 2}
    by_len = {n: (w, c) for n, w, c in rows_of(text.words_by_length(df))}
    assert by_len[1] == (["A", "a", "b", "t"], 4)
    assert by_len[3] == (["x_1"], 1)


def test_keep_empty_follows_java_split(spark):
    df = lines(spark, ["# a b.", "", "...", "A a"])
    assert dict(rows_of(text.word_count(df))) == {"a": 2, "A": 1, "b": 1}
    assert dict(rows_of(text.word_count(df, keep_empty=True))) == {"a": 2, "A": 1, "b": 1, "": 2}


def test_words_by_length_golden(spark):
    df = lines(spark, ["A mk cd abc zp"])
    got = sorted(rows_of(text.words_by_length(df)))
    assert got == [(1, ["A"], 1), (2, ["cd", "mk", "zp"], 3), (3, ["abc"], 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_words_bounds(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = dict(rows_of(jobs.word_count(spark, tables)))
    total = sum(exact.values())
    got = dict(rows_of(jobs.word_frequency_approx(spark, tables)))
    for word, c in exact.items():
        if c >= 0.001 * total:
            assert word in got
        if c < 0.0009 * total:
            assert word not in got
    for word, n in got.items():
        assert exact[word] - 0.0001 * total <= n <= exact[word] + 0.0001 * total


def test_frequent_items_with_tiny_summaries(spark):
    # With 4 counters per task the summary must prune; bounds still hold.
    from quarry.operators.sketches import frequent_items
    values = ["a"] * 50 + ["b"] * 30 + [f"w{i}" for i in range(40)] + ["c"] * 20
    df = spark.createDataFrame([(v,) for v in values], "item string").repartition(3)
    got = dict(rows_of(frequent_items(df, "item", support=0.2, epsilon=0.25)))
    total = len(values)
    exact = {"a": 50, "b": 30, "c": 20}
    assert "a" in got
    for k, n in got.items():
        c = exact.get(k, 1)
        assert c - 0.25 * total <= n <= c


def weather_line(year, temp, quality, station="700001"):
    body = f"0067{station}99999{year}0106003" + "04+51000+28000119N9"
    assert len(body) == 45
    return body + temp + quality + "9" * 24


def test_weather_rules(spark):
    rows = [weather_line(1950, "+0022", "1"), weather_line(1950, "+0078", "1"),
            weather_line(1950, "+9999", "1"), weather_line(1949, "+0111", "1"),
            weather_line(1949, "+0500", "2"), weather_line(1951, "-9999", "0"),
            weather_line(1951, "-0011", "4") + " ", weather_line(1952, "+0300", "3")]
    got = sorted(rows_of(weather.yearly_max(lines(spark, rows))))
    assert got == [(1949, 111), (1950, 78), (1951, -11)]
    station = rows_of(weather.readings(lines(spark, rows[:1])).select("station"))
    assert station == [("700001",)]


def test_weather_short_line_fails(spark):
    df = lines(spark, [weather_line(1950, "+0022", "1"), "too short"])
    with pytest.raises(PySparkException):
        weather.yearly_max(df).collect()


def test_weather_bad_number_fails(spark):
    df = lines(spark, [weather_line(1950, "+00x2", "1")])
    with pytest.raises(PySparkException):
        weather.readings(df).collect()


@pytest.mark.parametrize("temperature,quality", [("+9999", "1"), ("+0022", "2")])
def test_weather_bad_year_fails_on_invalid_readings_too(spark, temperature, quality):
    df = lines(spark, [weather_line(1950, "+0022", "1"), weather_line("19x0", temperature, quality)])
    with pytest.raises(PySparkException):
        weather.yearly_max(df).collect()
