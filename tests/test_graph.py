from pathlib import Path

import pytest

from quarry.jobs import graph as jobs
from quarry.operators import graph

from tests.compare import close_rows, duck, rows_of, same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("friend_edges", graph.FRIEND_EDGES_SQL),
                                      ("friend_pairs", graph.FRIEND_PAIRS_SQL),
                                      ("mutual_friends", graph.MUTUAL_FRIENDS_SQL)])
def test_friends_match_sql(spark, data_root, scale, name, sql):
    tables = f"{data_root}/{scale}"
    same_rows(rows_of(getattr(jobs, name)(spark, tables)), duck(tables, sql))


def test_pagerank_matches_sql(spark, data_root, scratch_dir):
    tables = f"{data_root}/odd"
    close_rows(rows_of(jobs.pagerank_trace(spark, tables, run_dir=scratch_dir)),
               duck(tables, graph.PAGERANK_TRACE_SQL), rel=1e-9)
    top = rows_of(jobs.pagerank_top_pages(spark, tables, run_dir=scratch_dir))
    close_rows(top, duck(tables, graph.PAGERANK_TOP_PAGES_SQL), rel=1e-9, ordered=True)


LINKS = [("A", "B"), ("A", "C"), ("B", "A"), ("B", "C"), ("C", "A"), ("C", "B"), ("C", "D"),
         ("D", "C")]


def test_pagerank_golden(spark, scratch_dir):
    links = spark.createDataFrame(LINKS, "src string, dst string")
    trace = graph.pagerank_rounds(spark, links, scratch_dir, 20)
    by_round = {}
    for it, node, rank in rows_of(trace):
        by_round.setdefault(it, {})[node] = rank
    assert by_round[1] == pytest.approx({"A": 0.858333, "B": 0.858333, "C": 1.85, "D": 0.433333},
                                        abs=1e-6)
    assert by_round[2] == pytest.approx({"A": 1.038958, "B": 1.038958, "C": 1.247917,
                                         "D": 0.674167}, abs=1e-6)
    assert by_round[20] == pytest.approx({"A": 0.983722, "B": 0.983722, "C": 1.466903,
                                          "D": 0.565652}, abs=1e-6)
    assert sum(by_round[20].values()) == pytest.approx(4.0)


def test_pagerank_leaks_and_repeats(spark, scratch_dir):
    # E has no in-links, F no out-links, A->B is repeated, B links to itself.
    links = spark.createDataFrame(LINKS + [("E", "A"), ("A", "F"), ("A", "B"), ("B", "B")],
                                  "src string, dst string")
    trace = rows_of(graph.pagerank_rounds(spark, links, scratch_dir, 3))
    r1 = {n: r for it, n, r in trace if it == 1}
    assert "E" not in r1
    # A sends 1/4 to B twice, 1/4 to C and 1/4 to F; B sends 1/3 to A, C and B.
    assert r1["B"] == pytest.approx(0.15 + 0.85 * (0.5 + 1 / 3 + 1 / 3))
    assert r1["F"] == pytest.approx(0.15 + 0.85 * 0.25)
    assert sum(r1.values()) < 6


def test_pagerank_resumes_from_finished_rounds(spark, scratch_dir):
    links = spark.createDataFrame(LINKS, "src string, dst string")
    first = sorted(rows_of(graph.pagerank_rounds(spark, links, scratch_dir, 5)))
    # Without links, only finished rounds can give the same ranks again.
    again = sorted(rows_of(graph.pagerank_rounds(spark, links.limit(0), scratch_dir, 5)))
    assert again == first
    longer = sorted(rows_of(graph.pagerank_rounds(spark, links.limit(0), scratch_dir, 8)))
    whole = sorted(rows_of(graph.pagerank_rounds(spark, links, f"{scratch_dir}/whole", 8)))
    assert [r[:2] for r in longer] == [r[:2] for r in whole]
    assert [r[2] for r in longer] == pytest.approx([r[2] for r in whole])


def test_pagerank_rounds_carry_no_addresses(spark, scratch_dir):
    links = spark.createDataFrame([(f"http://{a}", f"http://{b}") for a, b in LINKS], "src string, dst string")
    trace = graph.pagerank_rounds(spark, links, scratch_dir, 2)
    assert {row.node for row in trace.collect()} == {f"http://{page}" for page in "ABCD"}
    written = spark.read.option("recursiveFileLookup", True).parquet(
        *map(str, Path(scratch_dir).rglob("ranks/iteration=*")))
    assert dict(written.dtypes) == {"node": "bigint", "rank": "double"}


FRIENDS = [("A1", "A2 A3 A4 A5 A6 A7"), ("A2", "A1 A3 A4"), ("A3", "A1 A2 A4 A5"),
           ("A4", "A1 A2 A3"), ("A5", "A1 A3 A7"), ("A6", "A1"), ("A7", "A2")]


def test_mutual_friends_golden(spark):
    df = spark.createDataFrame(FRIENDS, "person string, friends string")
    got = {(a, b): m for a, b, m in rows_of(graph.mutual_friends(df))}
    assert got == {
        ("A1", "A2"): ["A3", "A4"], ("A1", "A3"): ["A2", "A4", "A5"], ("A1", "A4"): ["A2", "A3"],
        ("A1", "A5"): ["A3", "A7"], ("A1", "A6"): [], ("A1", "A7"): [],
        ("A2", "A3"): ["A1", "A4"], ("A2", "A4"): ["A1", "A3"], ("A2", "A7"): [],
        ("A3", "A4"): ["A1", "A2"], ("A3", "A5"): ["A1"], ("A5", "A7"): []}
    assert len(rows_of(graph.friend_pairs(df))) == 21


def test_friend_list_cleaning(spark):
    # Made-up lists: a repeated name, a self-mention, a different case, extra
    # spaces, an empty and a null list, and one person on two rows.
    rows = [("p1", " p2  p2 p1 P3 "), ("p1", "p4"), ("p2", "p1\tp4"), ("p3", ""), ("p4", None)]
    df = spark.createDataFrame(rows, "person string, friends string")
    assert sorted(rows_of(graph.friend_edges(df))) == [
        ("p1", "P3"), ("p1", "p2"), ("p1", "p4"), ("p2", "p1"), ("p2", "p4")]
    pairs = sorted(rows_of(graph.friend_pairs(df)))
    assert ("p1", "p2", "p1", ["P3", "p2", "p4"]) in pairs
    assert ("p1", "p2", "p2", ["p1", "p4"]) in pairs
    mutual = dict(((a, b), m) for a, b, m in rows_of(graph.mutual_friends(df)))
    assert mutual[("p1", "p2")] == ["p4"]
    assert mutual[("p1", "p4")] == []


def test_friend_pairs_long_lists_split_into_pieces(spark, data_root):
    lists = spark.read.parquet(f"{data_root}/odd/friend_lists.parquet")
    whole = rows_of(graph.friend_pairs(lists))
    pieces = rows_of(graph.friend_pairs(lists, piece_size=3))
    same_rows(pieces, whole)


def test_pagerank_with_salted_heavy_sources(spark, data_root, scratch_dir):
    # Every source with more than two destinations is split into pieces; the ranks
    # must not change.
    tables = f"{data_root}/odd"
    links = spark.read.parquet(f"{tables}/page_links.parquet")
    got = rows_of(graph.pagerank_rounds(spark, links, scratch_dir, 20, piece_size=2))
    close_rows(got, duck(tables, graph.PAGERANK_TRACE_SQL), rel=1e-9)
