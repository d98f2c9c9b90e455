"""Frequent items in one bounded-memory pass (mergeable Misra-Gries summaries).

Each task folds its Arrow batches into a summary of at most ``k`` counters: a
batch's exact counts are added, and when more than ``k`` items are held the
(k+1)-th largest count is subtracted from every counter and non-positive ones are
dropped (Agarwal et al., "Mergeable Summaries", 2012).  A counter then under-counts
its item by at most n_task / (k + 1).  Summaries of all tasks are added with a
partial-aggregated ``groupBy``; the sum under-counts by at most N / (k + 1) over
the whole input, never over-counts, and memory per task stays O(k).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, cnt long"


def _summarize(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[column].dropna()
            if values.empty:
                continue
            total += len(values)
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"item": summary.index.astype(object), "cnt": summary.values})
        # One row with a null item carries the number of items this task saw.
        yield pd.concat([out, pd.DataFrame({"item": [None], "cnt": [total]})],
                        ignore_index=True)
    return run


def frequent_items(df: DataFrame, column: str, support: float, epsilon: float,
                   name: str = "item", count_name: str = "n_est") -> DataFrame:
    """Items whose frequency may reach ``support`` of all non-null values.

    Every item with count >= support * N is returned, none with count below
    (support - epsilon) * N, and each estimate lies in [count - epsilon * N, count].
    Summaries hold ceil(1 / epsilon) counters.  The summary table is small (at most
    k rows per task) and is cached so the total and the candidates come from one
    pass over the input.
    """
    k = math.ceil(1.0 / epsilon)
    summaries = (df.select(F.col(column).cast("string").alias(column))
                 .mapInPandas(_summarize(column, k), SUMMARY_SCHEMA)
                 .persist())
    total = summaries.filter(F.col("item").isNull()).agg(F.sum("cnt")).first()[0] or 0
    threshold = (support - epsilon) * total
    return (summaries.filter(F.col("item").isNotNull())
            .groupBy("item").agg(F.sum("cnt").cast("long").alias(count_name))
            .filter(F.col(count_name) >= threshold)
            .withColumnRenamed("item", name))
