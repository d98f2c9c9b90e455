import os

import pytest

from quarry.sources import (read_adjacency_lists, read_delimited, read_fixed_width,
                            read_table, read_text_lines, write_pairs_text)

from tests.compare import rows_of, text_parts


def write_text(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_text_lines_numbered_per_file(spark, scratch_dir):
    write_text(scratch_dir, "a.txt", ["one", "two", "three"])
    write_text(scratch_dir, "b.txt", ["x", "", "z"])
    got = sorted((os.path.basename(f), n, line) for f, n, line in
                 rows_of(read_text_lines(spark, scratch_dir)))
    assert got == [("a.txt", 1, "one"), ("a.txt", 2, "two"), ("a.txt", 3, "three"),
                   ("b.txt", 1, "x"), ("b.txt", 2, ""), ("b.txt", 3, "z")]


def test_delimited_and_fixed_width(spark, scratch_dir):
    path = write_text(scratch_dir, "items.txt", ["1|Film, The (1995)|01-Jan-1995||u", "2|B|||"])
    got = rows_of(read_delimited(spark, path, "|", [("item_id", "long"), ("title", "string")]))
    assert got == [(1, "Film, The (1995)"), (2, "B")]
    short = write_text(scratch_dir, "short.txt", ["1|A", "2"])
    with pytest.raises(Exception, match="fewer than 2 fields"):
        read_delimited(spark, short, "|", [("item_id", "long"), ("title", "string")]).collect()
    fixed = write_text(scratch_dir, "fw.txt", ["0123456789"])
    got = rows_of(read_fixed_width(spark, fixed, [("a", 0, 2), ("b", 5, 8)]))
    assert got == [("0123456789", "01", "567")]
    with pytest.raises(Exception, match="fewer than 12 characters"):
        read_fixed_width(spark, fixed, [("a", 0, 2), ("b", 5, 12)]).collect()


def test_adjacency_round_trip(spark, scratch_dir):
    path = write_text(scratch_dir, "fs.txt", ["A1,A2 A3", "A2,A1"])
    assert rows_of(read_adjacency_lists(spark, path)) == [("A1", "A2 A3"), ("A2", "A1")]


def test_pairs_text_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("0001", 3), ("0002", 1)], "user_id string, n long")
    out = os.path.join(scratch_dir, "out")
    write_pairs_text(df, "user_id", "n", out)
    assert text_parts(out) == ["(0001,3)", "(0002,1)"]


def test_csv_reads_typed_and_fails_fast(spark, scratch_dir):
    from quarry.sources import read_csv
    good = write_text(scratch_dir, "dept.txt", ["10,ACCOUNTING,NEW YORK", "20,RESEARCH,DALLAS"])
    assert rows_of(read_csv(spark, good, "did int, dname string, loc string")) == [
        (10, "ACCOUNTING", "NEW YORK"), (20, "RESEARCH", "DALLAS")]
    bad = write_text(scratch_dir, "bad.txt", ["x,ACCOUNTING,NEW YORK"])
    with pytest.raises(Exception):
        read_csv(spark, bad, "did int, dname string, loc string").collect()


def test_line_numbers_across_many_splits(spark, scratch_dir):
    # Two made-up files of numbered lines, read with a tiny split size so each
    # file spans many splits.
    for name, n in [("big1.txt", 3000), ("big2.txt", 1700)]:
        write_text(scratch_dir, name, [f"{name} line {i}" for i in range(1, n + 1)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, scratch_dir)
        assert df.rdd.getNumPartitions() > 10
        got = rows_of(df)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 4700
    for f, n, line in got:
        assert line == f"{os.path.basename(f)} line {n}"


def test_command_line_runs_a_job(spark, data_root, scratch_dir):
    from quarry.__main__ import main, resolve
    from quarry.jobs import logs
    assert resolve("logs.weblog_top_pages") is logs.weblog_top_pages
    out = os.path.join(scratch_dir, "top")
    main(["logs.weblog_top_pages", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 10


def test_command_line_runs_jobs_on_text(spark, scratch_dir):
    from quarry.__main__ import main
    # Made-up raw files as the jobs receive them.
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(tables)
    write_text(tables, "access_log.txt", [f"#header {i}" for i in range(4)] + [
        f"2026-01-01 00:00:0{i} 10.0.0.{i} GET 80 200 5 /a 100 - agent" for i in range(3)])
    write_text(tables, "search_log.txt", ["00:00:01\t0001\t[film]\t1 1\texample.test/a"])
    write_text(tables, "weather_records.txt", ["0" * 15 + "1950" + "0" * 26 + "+00221" + "0" * 24])
    write_text(tables, "employees.txt", ["1,ANN,CLERK,,01-9月-82,100,,10", "2,BOB,CLERK,1,02-9月-82,50,5,10"])
    write_text(tables, "departments.txt", ["10,ACCOUNTING,ROME"])
    write_text(tables, "ratings.txt", ["1\t2\t4\t881250949"])
    for job, want in [("logs.weblog_top_pages", [("/a", 3)]), ("logs.search_record_count", [(1,)]),
                      ("text.weather_yearly_max", [(1950, 22)]),
                      ("staff.salary_by_location", [("ROME", 150.0)])]:
        out = os.path.join(scratch_dir, job)
        main([job, tables, "--out", out])
        assert [row[-len(want[0]):] for row in rows_of(spark.read.parquet(out))] == want, job
    ratings = read_table(spark, tables, "ratings").selectExpr("user_id", "rating", "unix_seconds(rated_at)")
    assert rows_of(ratings) == [(1, 4.0, 881250949)]
    write_text(tables, "ratings.txt", ["1\t2"])
    with pytest.raises(Exception, match="fewer than 4 fields"):
        read_table(spark, tables, "ratings").collect()


def test_line_numbers_of_compressed_files(spark, scratch_dir):
    import gzip
    # A made-up gzip file; compressed text is read as one split.
    with gzip.open(os.path.join(scratch_dir, "c.txt.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(f"row {i}" for i in range(1, 501)) + "\n")
    got = sorted((n, line) for _, n, line in rows_of(read_text_lines(spark, scratch_dir)))
    assert got == sorted((i, f"row {i}") for i in range(1, 501))
