"""Film recommendation with alternating least squares.

Ratings: ``ratings(user_id, item_id, rating, rated_at)``; repeated rows are kept
and count each time.  A model is a pair of factor tables ``(id, features)`` for
users and items, so scoring and evaluation work on any factors, fitted here or
loaded from storage.

Fitting uses ``pyspark.ml.recommendation.ALS`` with explicit feedback.  Its
regularisation is weighted by each user's or item's number of ratings
(weighted-lambda ALS).  Everything is seeded, so a run is repeatable.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import dot
from quarry.operators.rating_blocks import RatingBlocks
from quarry.session import (committed_attempt, ensure_checkpoint_dir, partitions_for, save_model_once,
                            work_dir, write_once)

SEED = 42
SPLITS = ("train", "validation", "test")
RATINGS_PER_BLOCK = 200_000
# A factor travels to every block that rated it, so more blocks than this only come with more than
# MOST_PER_BLOCK ratings in each.
USUAL_BLOCKS = 12
MOST_PER_BLOCK = 10_000_000

# The default tuning grid, in its nesting order (150 fits).
GRID_RANKS = (5, 10, 15, 20, 50, 100)
GRID_ITERATIONS = (5, 10, 15, 20, 25)
GRID_REGS = (0.05, 0.1, 1.0, 5.0, 10.0)


def load_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, item_id, rating)`` for every ratings row, repeats kept."""
    return ratings.select(F.col("user_id").cast("long").alias("user_id"),
                          F.col("item_id").cast("long").alias("item_id"),
                          F.col("rating").cast("double").alias("rating"))


def title_lookup(films: DataFrame) -> DataFrame:
    return films.select(F.col("item_id").cast("long").alias("item_id"), "title")


def split_bucket(user: str = "user_id", item: str = "item_id", seed: int = SEED):
    """Bucket 0-9 of a (user, item) pair: the first 8 hex digits of
    md5('seed:user:item') as an integer, modulo 10.  A pure function of the pair,
    so repeats of a pair share a split and every engine gets the same buckets."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(user).cast("string"),
                       F.col(item).cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(10))


def ratings_split(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split``: buckets 0-7 train, 8 validation, 9 test (80/10/10).  A narrow
    column computation: no shuffle, and every row keeps its place."""
    bucket = split_bucket(seed=seed)
    split = (F.when(bucket < 8, F.lit("train")).when(bucket == 8, F.lit("validation"))
             .otherwise(F.lit("test")))
    return ratings.select(F.col("user_id").cast("long").alias("user_id"),
                          F.col("item_id").cast("long").alias("item_id"),
                          F.col("rating").cast("double").alias("rating"),
                          "rated_at", split.alias("split"))


def split_rows(ratings: DataFrame, which: str, seed: int = SEED) -> DataFrame:
    return ratings_split(ratings, seed).filter(F.col("split") == which).drop("split")


# ---------------------------------------------------------------- fitting


def rating_blocks(ratings: DataFrame) -> int:
    """User and item blocks for a fit: two, and one more per ``RATINGS_PER_BLOCK`` ratings up to
    ``USUAL_BLOCKS``; from there on as many as keep a block at ``MOST_PER_BLOCK`` ratings."""
    rows = ratings.count()
    return max(min(2 + rows // RATINGS_PER_BLOCK, USUAL_BLOCKS), -(-rows // MOST_PER_BLOCK))


def fit(train: DataFrame, rank: int = 10, iterations: int = 10, reg: float = 0.01,
        seed: int = SEED, blocks: int | None = None, prepared: RatingBlocks | None = None) -> ALSModel:
    """Explicit-feedback ALS on ``(user_id, item_id, rating)``.

    ``blocks`` sets the number of user and item blocks; by default it follows the
    number of ratings, so the same input and seed give the same model on any cluster.
    Factors are checkpointed every 10 iterations to the shared checkpoint folder,
    which keeps long fits' lineage short.  With the ratings ``prepared`` for many fits, the
    model is the same, and iterations that a shorter fit has already run are not repeated.
    """
    if prepared is not None:
        return prepared.fit(rank, iterations, reg)
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    n_blocks = blocks or rating_blocks(train)
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed,
              userCol="user_id", itemCol="item_id", ratingCol="rating",
              coldStartStrategy="drop", implicitPrefs=False, nonnegative=False,
              numUserBlocks=n_blocks, numItemBlocks=n_blocks, checkpointInterval=10)
    return als.fit(train.select("user_id", "item_id", "rating"))


def factor_tables(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """The model's ``(id, features)`` tables for users and items, ids as bigint."""
    def table(df):
        return df.select(F.col("id").cast("long").alias("id"), "features")
    return table(model.userFactors), table(model.itemFactors)


# ---------------------------------------------------------------- scoring


def predict(users: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score ``(user_id, item_id)`` pairs as the dot product of their factors, in
    double; a pair with an unknown user or item gives no row."""
    u = users.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    i = items.select(F.col("id").alias("item_id"), F.col("features").alias("if_"))
    return (pairs.join(u, "user_id").join(i, "item_id")
            .select("user_id", "item_id", dot("uf", "if_").alias("prediction")))


def rmse(users: DataFrame, items: DataFrame, truth: DataFrame) -> DataFrame:
    """Error on held-out rows: ``rmse`` divides the squared error of the scorable
    rows by all rows (so unscorable rows lower it), ``rmse_scored`` by the
    scorable rows only (null when none).  Every row counts once, repeats included.
    Factor lookups are left joins, so rows are never multiplied."""
    u = users.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    i = items.select(F.col("id").alias("item_id"), F.col("features").alias("if_"))
    err = dot("uf", "if_") - F.col("rating")
    scored = truth.select("user_id", "item_id", "rating").join(u, "user_id", "left") \
        .join(i, "item_id", "left").select(err.alias("err"))
    agg = scored.agg(F.count(F.lit(1)).alias("n_total"), F.count("err").alias("n_scored"),
                     F.sum(F.col("err") * F.col("err")).alias("sse"))
    return agg.select(
        F.when(F.col("n_total") > 0, F.sqrt(F.coalesce(F.col("sse"), F.lit(0.0)) / F.col("n_total")))
        .alias("rmse"),
        F.when(F.col("n_scored") > 0, F.sqrt(F.col("sse") / F.col("n_scored"))).alias("rmse_scored"),
        "n_total", "n_scored")


def mean_baseline_rmse(train: DataFrame, truth: DataFrame) -> DataFrame:
    """RMSE of predicting the train mean for every row of ``truth``."""
    mean = train.select(F.avg("rating")).scalar()
    return truth.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2)).alias("rmse"))


# ---------------------------------------------------------------- top-k


def _top_k(model: ALSModel, k: int, by: str, subset: DataFrame | None = None) -> DataFrame:
    """Top k of the other side for each entity of side ``by`` ('user' or 'item').

    Candidates come from ALS's blocked recommender, which scores blocks of users
    against blocks of items and keeps a bounded queue per entity, so the full
    user x item product is never materialised.  It ranks by float scores and breaks
    ties arbitrarily, so k + 1 candidates are taken, rescored in double and ranked by
    (score desc, id asc).  An entity whose last candidate comes within float
    precision of its k-th may have more tied items beyond the candidates; such
    entities (normally none) are scored against the whole other side instead.
    """
    own, other = ("user_id", "item_id") if by == "user" else ("item_id", "user_id")
    users, items = factor_tables(model)
    own_f, other_f = (users, items) if by == "user" else (items, users)
    if subset is None:
        recs = (model.recommendForAllUsers if by == "user" else model.recommendForAllItems)(k + 1)
    else:
        who = subset.select(F.col(own).cast("int").alias(own))
        recs = (model.recommendForUserSubset if by == "user" else model.recommendForItemSubset)(who, k + 1)
    spark = recs.sparkSession
    recs = spark.read.parquet(write_once(recs, work_dir(spark, "top_k")))
    kth, last = (F.get("recommendations", F.lit(i))["rating"] for i in (k - 1, k))
    near = last.isNotNull() & (kth - last <= 1e-5 * F.abs(kth) + 1e-9)
    recs = recs.select(F.col(own).cast("long").alias(own), "recommendations", near.alias("near"))

    of = own_f.select(F.col("id").alias(own), F.col("features").alias("a"))
    tf = other_f.select(F.col("id").alias(other), F.col("features").alias("b"))
    chosen = recs.filter(~F.col("near")).select(own, F.explode(f"recommendations.{other}").alias(other))
    tied = recs.filter("near").select(own).join(of, own).crossJoin(tf)
    scored = (chosen.withColumn(other, F.col(other).cast("long")).join(of, own).join(tf, other)
              .unionByName(tied).select(own, other, dot("a", "b").alias("score")))
    order = Window.partitionBy(own).orderBy(F.desc("score"), F.asc(other))
    ranked = scored.withColumn("pos", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("pos") <= k).select(own, "pos", other, "score")


def recommend_items(model: ALSModel, k: int = 5, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, pos, item_id, score)``: each known user's k best items (rated
    items are not excluded, scores are not clamped)."""
    return _top_k(model, k, "user", users)


def recommend_users(model: ALSModel, k: int = 5, items: DataFrame | None = None) -> DataFrame:
    """``(item_id, pos, user_id, score)``: each known item's k best users."""
    return _top_k(model, k, "item", items)


def with_titles(recs: DataFrame, titles: DataFrame) -> DataFrame:
    """Add the item title; an id missing from the lookup gets null."""
    return (recs.join(titles.select("item_id", "title"), "item_id", "left")
            .select("user_id", "pos", "item_id", "title", "score"))


# ---------------------------------------------------------------- tuning


def grid(ranks=GRID_RANKS, iterations=GRID_ITERATIONS, regs=GRID_REGS) -> list[tuple]:
    """``(trial, rank, iterations, reg)`` in nesting order."""
    return [(t, r, it, reg) for t, (r, it, reg)
            in enumerate(itertools.product(ranks, iterations, regs))]


def grid_search(spark: SparkSession, train: DataFrame, validation: DataFrame, state_dir: str,
                ranks=GRID_RANKS, iterations=GRID_ITERATIONS, regs=GRID_REGS,
                seed: int = SEED, parallelism: int = 8) -> DataFrame:
    """Fit every combination on ``train``, score each on ``validation``.

    Returns ``(trial, rank, iterations, reg, val_rmse, is_best, model)``; the best is the
    lowest ``val_rmse``, the first in nesting order on ties.  Fits that differ only in their
    iterations run one after the other, each going on from the last; ``parallelism`` such series,
    those of high rank first, run at a time from driver threads.  Each fit is recorded in a folder
    named after its parameters as soon as it is scored, and skipped when a search is restarted.
    A model is saved when no recorded one is better, so the best one always is.
    """
    train = train.select("user_id", "item_id", "rating").persist()
    validation = validation.select("user_id", "item_id", "rating").persist()
    blocks = rating_blocks(train)
    combos = grid(ranks, iterations, regs)
    fields = "rank int, iterations int, reg double, val_rmse double, model string"

    def folder(combo) -> str:
        name = json.dumps([*combo[1:], seed])
        return f"{state_dir.rstrip('/')}/fit={hashlib.sha1(name.encode()).hexdigest()[:16]}"

    def recorded(of: list[tuple]) -> dict[tuple, str]:
        found = ((combo, committed_attempt(spark, f"{folder(combo)}/result")) for combo in of)
        return {combo: path for combo, path in found if path}

    done = recorded(combos)
    trial_of = {(rank, its, float(reg)): trial for trial, rank, its, reg in combos}
    scores = [(row.val_rmse, trial_of[row.rank, row.iterations, row.reg])
              for row in (spark.read.schema(fields).parquet(*done.values()).collect() if done else [])]

    series: dict[tuple, list[tuple]] = {}
    for combo in sorted(combos, key=lambda combo: (-combo[1], combo[3], combo[2])):
        if combo not in done:
            series.setdefault((combo[1], combo[3]), []).append(combo)
    prepared = RatingBlocks(train, blocks, seed) if series else None

    def run(combo) -> None:
        model = fit(train, *combo[1:], seed, blocks, prepared)
        score = rmse(*factor_tables(model), validation).first().rmse or 0.0, combo[0]
        saved = save_model_once(spark, model, f"{folder(combo)}/model") if score < min(scores, default=(math.inf,)) else None
        row = (*combo[1:3], float(combo[3]), float(score[0]), saved)
        write_once(spark.createDataFrame([row], fields).coalesce(1), f"{folder(combo)}/result")
        scores.append(score)

    def run_series(of: list[tuple]) -> None:
        for combo in of:
            run(combo)

    if prepared:
        with partitions_for(spark, validation.count()), ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(run_series, series.values()))
        prepared.close()
    train.unpersist()
    validation.unpersist()
    trials = spark.createDataFrame([(t, r, i, float(reg)) for t, r, i, reg in combos],
                                   "trial int, rank int, iterations int, reg double")
    fits = spark.read.schema(fields).parquet(*recorded(combos).values())
    winner = min(scores)[1]
    return (trials.join(fits, ["rank", "iterations", "reg"])
            .select("trial", "rank", "iterations", "reg", "val_rmse",
                    (F.col("trial") == winner).alias("is_best"), "model"))


def best_model(fits: DataFrame) -> ALSModel:
    """The winning model of a finished search, loaded from the search's storage."""
    return ALSModel.load(fits.filter("is_best").first().model)


RATINGS_SPLIT_SQL = """
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN b < 8 THEN 'train' WHEN b = 8 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, (('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIGINT % 10) AS b
      FROM ratings)
"""

RATINGS_LOAD_SQL = "SELECT user_id, item_id, rating FROM ratings"

RATINGS_CURRENT_SQL = """
SELECT DISTINCT ON (user_id, item_id) user_id, item_id, rating, rated_at FROM ratings
ORDER BY user_id, item_id, rated_at DESC, rating DESC
"""
