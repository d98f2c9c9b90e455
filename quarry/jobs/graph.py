"""PageRank and friend-list jobs over ``page_links`` and ``friend_lists``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs._io import input_run_folder, run_folder, write_table
from quarry.operators import graph
from quarry.sources import read_table

ROUNDS = 20
DAMPING = 0.85


def pagerank_trace(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every page's rank after each round.  Finished rounds are kept in a run folder
    named after the links' fingerprint, so the final-rank and top-page jobs over
    the same links reuse them."""
    state = input_run_folder(spark, "pagerank", tables_dir, ["page_links"],
                             f"r{ROUNDS}-d{DAMPING}", run_dir)
    return graph.pagerank_rounds(spark, read_table(spark, tables_dir, "page_links"), state,
                                 ROUNDS, DAMPING)


def pagerank(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Ranks after the last round; reads only that round's table."""
    trace = pagerank_trace(spark, tables_dir, run_dir)
    return trace.filter(F.col("iteration") == ROUNDS).select("node", "rank")


def pagerank_top_pages(spark: SparkSession, tables_dir: str,
                       run_dir: str | None = None) -> DataFrame:
    """The hundred highest-ranked pages after the last round, numbered from 1."""
    return graph.top_ranked(pagerank(spark, tables_dir, run_dir), 100)


def friend_edges(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write the listings table and return it."""
    out = run_folder(spark, "friend_edges", run_dir)
    edges = graph.friend_edges(read_table(spark, tables_dir, "friend_lists"))
    return write_table(edges, f"{out}/listings")


def friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing as an ordered pair with the lister's whole sorted list."""
    return graph.friend_pairs(read_table(spark, tables_dir, "friend_lists"))


def mutual_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friends common to both people of each listed pair (empty for one-way pairs)."""
    return graph.mutual_friends(read_table(spark, tables_dir, "friend_lists"))


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten people to suggest to every person, by how many of their friends list them."""
    return graph.friend_suggestions(read_table(spark, tables_dir, "friend_lists"))


def friend_cores(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Mutual friends of every person, and how deep they sit in the core of the network."""
    state = input_run_folder(spark, "friend_cores", tables_dir, ["friend_lists"], "cores", run_dir)
    return graph.friend_cores(spark, read_table(spark, tables_dir, "friend_lists"), state)
