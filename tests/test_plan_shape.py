"""Physical-plan checks: the properties the jobs are tuned for stay in place."""

import contextlib
import io
import re

from quarry.operators import graph, staff, text, visits, weblog
from quarry.sources import read_table, read_text_lines


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_log_report_pushes_filter_prunes_columns_and_splits_once(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.01/access_log.parquet")
    plan = physical_plan(weblog.top_pages(log))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,4)]" in plan
    assert "ReadSchema: struct<file:string,line_no:bigint,line:string>" in plan
    assert len(re.findall(r"split\(", plan)) == 1
    assert "TakeOrderedAndProject" in plan
    assert "SortAggregate" not in plan


def test_word_count_reads_one_column(spark, data_root):
    notes = spark.read.parquet(f"{data_root}/sf0.01/text_lines.parquet")
    plan = physical_plan(text.word_count(notes))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_staff_report_shuffles_only_needed_columns(spark, data_root):
    emp = spark.read.parquet(f"{data_root}/sf0.01/employees.parquet")
    dept = spark.read.parquet(f"{data_root}/sf0.01/departments.parquet")
    plan = physical_plan(staff.salary_by_location(emp, dept))
    assert "ReadSchema: struct<eid:bigint,sal:double,did:int>" in plan
    assert "BroadcastHashJoin" in plan


def test_pagerank_round_shuffles_only_ranks(spark, data_root):
    links = spark.read.parquet(f"{data_root}/odd/page_links.parquet")
    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        weights = graph.link_weights(links)
        heavy = graph.heavy_sources(weights, 1_000_000)
        kept = graph.salted_weights(weights, heavy).repartition(partitions, "src", "salt").persist()
        kept.count()
        ranked = graph.pagerank_round(kept, graph.initial_ranks(links), heavy)
        ranked.collect()
        plan = ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        lines = plan.splitlines()
        scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
        join = max(i for i, line in enumerate(lines[:scan]) if "Join" in line)
        assert not any("Exchange" in line or "ShuffleQueryStage" in line for line in lines[join:scan])
        kept.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)


def test_numbered_text_lines_are_not_shuffled(spark, scratch_dir):
    with open(f"{scratch_dir}/notes.txt", "w", encoding="utf-8") as out:
        out.write("one\ntwo\n")
    plan = read_text_lines(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_web_log_is_scanned_once(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "access_log")

    def final_plan(frame):
        frame.collect()
        return frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]

    assert final_plan(visits.next_pages(log)).count("FileScan") == 1
    # Visitors are read back from the pairs of page and client, written in one pass over the log.
    visitors = final_plan(weblog.page_visitors(log))
    assert "FileScan" in visitors and "access_log" not in visitors


def test_next_pages_drop_copies_without_a_shuffle_of_their_own(spark, data_root):
    plan = physical_plan(visits.next_pages(read_table(spark, f"{data_root}/sf0.001", "access_log")))
    dealt = {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)}
    assert dealt == {"ip, slot", "ip", "page, next_page", "page"}
