import os

from quarry.session import (checkpoint_root, committed_attempt, committed_under,
                            input_fingerprint, read_once, write_once)

from tests.compare import rows_of


def test_write_once_commits_once(spark, scratch_dir):
    base = os.path.join(scratch_dir, "table")
    first = write_once(spark.createDataFrame([(1,)], "x int"), base)
    second = write_once(spark.createDataFrame([(2,)], "x int"), base)
    assert first == second == committed_attempt(spark, base)
    assert rows_of(read_once(spark, base)) == [(1,)]


def test_unfinished_attempt_is_left_alone_and_superseded(spark, scratch_dir):
    base = os.path.join(scratch_dir, "table")
    crashed = os.path.join(base, "attempt=crashed")
    os.makedirs(crashed)
    with open(os.path.join(crashed, "part-00000.txt"), "w") as fh:
        fh.write("partial")
    assert committed_attempt(spark, base) is None
    path = write_once(spark.createDataFrame([(3,)], "x int"), base)
    assert path.endswith(committed_attempt(spark, base).split("/")[-1])
    assert os.path.exists(os.path.join(crashed, "part-00000.txt"))
    assert rows_of(read_once(spark, base)) == [(3,)]


def test_committed_under_lists_each_table_once(spark, scratch_dir):
    for epoch in range(3):
        write_once(spark.createDataFrame([(epoch,)], "x int"),
                   os.path.join(scratch_dir, f"epoch={epoch}"))
    found = committed_under(spark, os.path.join(scratch_dir, "epoch=*"))
    assert len(found) == 3 and all("/attempt=" in p for p in found)


def test_fingerprint_follows_input(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "input")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("one\n")
    before = input_fingerprint(spark, folder)
    assert input_fingerprint(spark, folder) == before
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("two\n")
    assert input_fingerprint(spark, folder) != before


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
