"""Film reports, keywords and station climates against SQL; made-up ratings for the odd cases."""

import datetime
import re

import pytest

from quarry.jobs import recommend as jobs
from quarry.jobs import text as text_jobs
from quarry.operators import films, recommend, text, weather
from quarry.streaming import jobs as streaming

from tests.compare import duck, rows_of, same_rows

RATED = "user_id long, item_id long, rating double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    same_rows(rows_of(jobs.similar_films(spark, tables)), duck(tables, films.SIMILAR_FILMS_SQL))
    same_rows(rows_of(text_jobs.note_keywords(spark, tables)), duck(tables, text.NOTE_KEYWORDS_SQL))
    same_rows(rows_of(text_jobs.weather_outliers(spark, tables)), duck(tables, weather.WEATHER_OUTLIERS_SQL))


def test_users_with_many_films_in_pieces(spark):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(12) for i in range(40) if (u + i) % 3]
    ratings = spark.createDataFrame(rows, RATED)
    titles = spark.createDataFrame([(1, "One (1990)")], "item_id long, title string")
    whole = sorted(rows_of(films.similar_films(ratings, titles)), key=str)
    assert len(whole) == 400
    assert sorted(rows_of(films.similar_films(ratings, titles, piece_size=7)), key=str) == whole


def test_partitions_follow_the_pairs(spark, monkeypatch):
    plans, write = [], films.write_once

    def noted(frame, base):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return write(frame, base)

    monkeypatch.setattr(films, "write_once", noted)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        # 8,000 ratings make 16 million pairs.
        ratings = spark.range(8000).selectExpr("id div 4000 AS user_id", "id % 4000 AS item_id", "1D AS rating")
        titles = spark.createDataFrame([], "item_id long, title string")
        assert films.similar_films(ratings, titles, min_common=3).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    dealt = re.findall(r"hashpartitioning\(([^()]*), (\d+)\)", plans[-1])
    assert {int(n) for _, n in dealt} == {17}
    assert sum(keys.startswith("user_id") and "p#" in keys for keys, _ in dealt) == 2


def test_similar_films_of_odd_ratings(spark):
    titles = spark.createDataFrame([(1, "One")], "item_id long, title string")
    rows = [(u, i, 2.0) for u in range(5) for i in (1, 2)]
    rows += [(0, 1, 4.0), (0, 1, 0.0), (None, 1, 4.0), (None, 2, None), (7, None, 3.0), (7, 1, None), (8, 2, 0.0)]
    found = films.similar_films(spark.createDataFrame(rows, RATED), titles)
    # The rating without a user only makes film 1 longer: 20 / (sqrt(36) * sqrt(20)).
    assert set(rows_of(found)) == {(1, 1, 2, None, 5, 0.745356), (2, 1, 1, "One", 5, 0.745356)}
    assert films.similar_films(spark.createDataFrame([], RATED), titles).count() == 0


def write_text(folder, name, lines):
    with open(f"{folder}/{name}.txt", "w", encoding="utf-8") as out:
        out.writelines(f"{line}\n" for line in lines)


def test_film_report_reads_text_and_refuses_bad_lines(spark, scratch_dir):
    write_text(scratch_dir, "films", ['1| A, "B" é |x', "2|Unrated||"])
    write_text(scratch_dir, "ratings", ["7\t1\t4.0\t100", "7\t1\t5.0\t101", "8\t3\t2\t102"])
    assert set(rows_of(jobs.film_report(spark, scratch_dir))) == {
        (1, ' A, "B" é ', 2, 1, 4.5), (2, "Unrated", 0, 0, None), (3, None, 1, 1, 2.0)}


@pytest.mark.parametrize("line", ["7\t1\t4.0", "7\t\t4.0\t1", "7\t1\tgood\t1", "7\t1\tNaN\t1"])
def test_film_report_fails_on(spark, scratch_dir, line):
    write_text(scratch_dir, "films", ["1|One"])
    write_text(scratch_dir, "ratings", ["7\t1\t4.0\t100", line])
    with pytest.raises(Exception, match="fewer than 4 fields|Not a number"):
        jobs.film_report(spark, scratch_dir).collect()


def weather_line(station, date, temperature, quality="1"):
    line = f"0000{station}99999{date}0000".ljust(45) + f"{temperature}{quality}"
    return line.ljust(75)


def test_climate_of_files(spark, scratch_dir):
    write_text(scratch_dir, "w", [weather_line("010010", "19900105", "+0010"), weather_line("010010", "19910107", "-0020") + " ",
                                  weather_line("010010", "19910107", "-0020"), weather_line("010010", "19910108", "+9999"),
                                  weather_line("010010", "19920108", "+0500", "2")])
    assert rows_of(text_jobs.weather_climate(spark, f"{scratch_dir}/w.txt")) == [("010010", 1, 2, 3, -20, 10, -10.0)]
    for bad in (weather_line("010010", "1990xx05", "+9999"), "0" * 50):
        write_text(scratch_dir, "bad", [bad])
        with pytest.raises(Exception, match="not an integer|fewer than 51"):
            text_jobs.weather_climate(spark, f"{scratch_dir}/bad.txt").collect()


def test_current_ratings_survive_late_rows_and_restarts(spark, scratch_dir):
    def day(n):
        return datetime.datetime(2024, 1, n)

    def arrive(rows):
        spark.createDataFrame(rows, RATED + ", rated_at timestamp").write.mode("append").parquet(f"{scratch_dir}/ratings.parquet")

    def current():
        frame = streaming.ratings_current_stream(spark, scratch_dir, run_dir=f"{scratch_dir}/run")
        return {(r.user_id, r.item_id): (r.rating, r.rated_at) for r in frame.collect()}

    arrive([(1, 1, 3.0, day(5)), (1, 2, 4.0, day(5))])
    assert current() == {(1, 1): (3.0, day(5)), (1, 2): (4.0, day(5))}
    arrive([(1, 1, 5.0, day(2)), (1, 2, 2.0, day(9)), (2, 1, 1.0, day(1)), (1, 1, 3.0, day(5))])
    arrive([(2, 1, 4.0, day(1))])
    assert current() == {(1, 1): (3.0, day(5)), (1, 2): (2.0, day(9)), (2, 1): (4.0, day(1))}


def test_current_ratings_match_sql(spark, data_root):
    tables = f"{data_root}/odd"
    same_rows(rows_of(streaming.ratings_current_stream(spark, tables)), duck(tables, recommend.RATINGS_CURRENT_SQL))
