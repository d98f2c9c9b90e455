"""How well recommendations rank the films that users turn out to like.

Each judged user's unseen films are ranked by a fitted model and, for comparison, by plain
popularity; hits are films among the first ten that the user liked in the held-out ratings.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METHODS = ("model", "popular")
TOP_SCHEMA = "user_id bigint, method string, item_id bigint, score double"


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the lower id; minus infinity never counts."""
    open_ = np.flatnonzero(scores > -np.inf)
    if len(open_) > k:
        limit = np.partition(scores[open_], len(open_) - k)[len(open_) - k]
        open_ = open_[scores[open_] >= limit]
    return open_[np.lexsort((ids[open_], -scores[open_]))][:k]


def _top_unseen(users: DataFrame, items: DataFrame, k: int, block: int) -> DataFrame:
    """Each user's ``k`` best films they have no rating for, by method.

    ``users`` has user_id, features and seen (item ids), ``items`` item_id, features and n.  Films
    are compared in blocks of about ``block``, so what is broadcast doesn't grow with the catalogue.
    """
    schema = pa.schema([("user_id", pa.int64()), ("method", pa.string()), ("item_id", pa.int64()),
                        ("score", pa.float64())])
    spark = users.sparkSession

    def rank(shared, batches):
        ids, factors, popularity = shared.value
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in schema.names}
            for user, vector, seen in zip(*(batch[c].to_pylist() for c in ("user_id", "features", "seen"))):
                place = np.searchsorted(ids, seen)
                place = place[(place < len(ids)) & (ids[np.minimum(place, len(ids) - 1)] == seen)]
                for method, scores in zip(METHODS, (factors @ np.array(vector, float), popularity.copy())):
                    scores[place] = -np.inf
                    for i in _best(scores, ids, k):
                        for column, value in zip(rows.values(), (user, method, int(ids[i]), float(scores[i]))):
                            column.append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=schema)

    n_blocks = items.count() // block + 1
    tops = []
    for number in range(n_blocks):
        rows = sorted(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == number)
                      .select("item_id", "features", "n").collect())
        if rows:
            shared = spark.sparkContext.broadcast((
                np.array([row.item_id for row in rows]), np.array([row.features for row in rows], float),
                np.array([row.n for row in rows], float)))
            tops.append(users.select("user_id", "features", "seen")
                        .mapInArrow(functools.partial(rank, shared), TOP_SCHEMA))
    found = functools.reduce(DataFrame.unionByName, tops, spark.createDataFrame([], TOP_SCHEMA))
    pos = F.row_number().over(Window.partitionBy("user_id", "method").orderBy(F.desc("score"), "item_id"))
    return found.withColumn("pos", pos).filter(F.col("pos") <= k).drop("pos")


def ranking_quality(train: DataFrame, test: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                    liked_rating: float = 4.0, k: int = 10, block: int = 100_000) -> DataFrame:
    """Per method: users judged, and the means of hits / ``k`` (precision) and hits / liked (recall).

    Judged are users with a train row who rated a film ``liked_rating`` or more in ``test``.
    """
    liked = test.filter(F.col("rating") >= liked_rating).select("user_id", "item_id").distinct()
    n_liked = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked"))
    seen = (train.select("user_id", "item_id").distinct().join(n_liked.select("user_id"), "user_id")
            .groupBy("user_id").agg(F.collect_list("item_id").alias("seen")))
    users = seen.join(user_factors.withColumnRenamed("id", "user_id"), "user_id")
    items = (train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
             .join(item_factors.withColumnRenamed("id", "item_id"), "item_id"))
    hits = (_top_unseen(users, items, k, block).join(liked, ["user_id", "item_id"])
            .groupBy("user_id", "method").agg(F.count(F.lit(1)).alias("hits")))
    judged = (seen.join(n_liked, "user_id")
              .select("user_id", "liked", F.explode(F.array(*map(F.lit, METHODS))).alias("method")))
    hit = F.coalesce("hits", F.lit(0))
    return (judged.join(hits, ["user_id", "method"], "left").groupBy("method")
            .agg(F.count(F.lit(1)).alias("users"), F.avg(hit / k).alias("precision"),
                 F.avg(hit / F.col("liked")).alias("recall")))


# DuckDB statement for the method ``popular`` over the view ``ratings``.
POPULAR_RANKING_SQL = """
WITH r AS (SELECT user_id, item_id, rating,
                  ('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIGINT % 10 AS b FROM ratings),
train AS (SELECT * FROM r WHERE b < 8),
liked AS (SELECT DISTINCT user_id, item_id FROM r WHERE b = 9 AND rating >= 4
          AND user_id IN (SELECT user_id FROM train)),
items AS (SELECT item_id, count(*) AS n FROM train GROUP BY item_id),
top AS (SELECT u.user_id, i.item_id FROM (SELECT DISTINCT user_id FROM liked) u CROSS JOIN items i
        WHERE (u.user_id, i.item_id) NOT IN (SELECT (user_id, item_id) FROM train)
        QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY n DESC, i.item_id) <= 10),
h AS (SELECT l.user_id, count(*) AS liked, count(top.item_id) AS hits
      FROM liked l LEFT JOIN top ON top.user_id = l.user_id AND top.item_id = l.item_id GROUP BY l.user_id)
SELECT 'popular' AS method, count(*)::BIGINT AS users, avg(hits / 10) AS precision, avg(hits / liked) AS recall
FROM h
"""
