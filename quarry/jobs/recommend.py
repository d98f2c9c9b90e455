"""Recommender jobs over ``ratings`` and ``films``.

All jobs split the ratings with the seeded MD5 rule (80/10/10) and fit on the train
split, so every job of one run sees the same split and the same model parameters.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs._io import input_run_folder, run_folder, write_table
from quarry.operators import factorize, ranking, recommend
from quarry.operators import films as film_reports
from quarry.session import committed_attempt, input_fingerprint, save_model_once, work_dir
from quarry.sources import find_table, read_table

RANK, ITERATIONS, REG = 10, 10, 0.01


def _ratings(spark, tables_dir):
    return read_table(spark, tables_dir, "ratings")


def _split(spark, tables_dir, which):
    return recommend.split_rows(_ratings(spark, tables_dir), which)


def fixed_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None):
    """The fixed-parameter model (rank 10, 10 iterations, λ 0.01) of the train split.

    Fitted once per version of the ratings input: the model is saved in a folder
    named after a fingerprint of the ratings files and the parameters, and later
    jobs over unchanged input load it.  Every job of the family therefore scores
    with the same factors, and a lost driver does not lose a finished fit.
    """
    if model_dir is None:
        fingerprint = input_fingerprint(spark, find_table(spark, tables_dir, "ratings"))
        model_dir = work_dir(spark, "als_fixed", f"{fingerprint}-r{RANK}-i{ITERATIONS}-l{REG}")
    saved = committed_attempt(spark, f"{model_dir}/model")
    if saved is None:
        model = recommend.fit(_split(spark, tables_dir, "train"), RANK, ITERATIONS, REG)
        saved = save_model_once(spark, model, f"{model_dir}/model")
    return ALSModel.load(saved)


def ratings_load(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write the ratings table and the title lookup; return the ratings."""
    out = run_folder(spark, "ratings_load", run_dir)
    write_table(recommend.title_lookup(read_table(spark, tables_dir, "films")), f"{out}/titles")
    return write_table(recommend.load_ratings(_ratings(spark, tables_dir)), f"{out}/ratings")


def ratings_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with its train, validation or test split."""
    return recommend.ratings_split(_ratings(spark, tables_dir))


def als_train(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Fit the fixed-parameter model and save user and item factors as two tables."""
    out = run_folder(spark, "als_train", run_dir)
    users, items = recommend.factor_tables(fixed_model(spark, tables_dir))
    users = write_table(users, f"{out}/user_factors")
    items = write_table(items, f"{out}/item_factors")
    return (users.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(items.select(F.lit("item").alias("side"), "id", "features")))


def als_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the distinct validation pairs with the fixed-parameter model."""
    users, items = recommend.factor_tables(fixed_model(spark, tables_dir))
    pairs = _split(spark, tables_dir, "validation").select("user_id", "item_id").distinct()
    return recommend.predict(users, items, pairs)


def als_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of the fixed-parameter model (all-rows and scored-rows forms)."""
    users, items = recommend.factor_tables(fixed_model(spark, tables_dir))
    return recommend.rmse(users, items, _split(spark, tables_dir, "validation"))


def tuning_search(spark: SparkSession, tables_dir: str, run_dir: str | None = None):
    """Run (or resume) the grid search.  Its folder is named after a fingerprint of the
    ratings input, so the jobs that need the search (grid, sweep, hold-out evaluation,
    whole tuning run) share one search over unchanged input and only the first one fits."""
    state = input_run_folder(spark, "als_grid_search", tables_dir, ["ratings"], "grid", run_dir)
    train = _split(spark, tables_dir, "train")
    val = _split(spark, tables_dir, "validation")
    return recommend.grid_search(spark, train, val, state)


def als_grid_search(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """All 150 fits of the grid with their validation error and the winner marked;
    finished fits and the winner's factors are kept in the run folder."""
    fits = tuning_search(spark, tables_dir, run_dir)
    return fits.select("rank", "iterations", "reg", "val_rmse", "is_best")


def als_param_sweep(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The winner's rank, iteration count and regularisation, one row each."""
    fits = tuning_search(spark, tables_dir, run_dir)
    best = fits.filter("is_best")
    return best.select(F.explode(F.array(
        F.struct(F.lit("rank").alias("param"), F.col("rank").cast("double").alias("value")),
        F.struct(F.lit("iterations").alias("param"), F.col("iterations").cast("double").alias("value")),
        F.struct(F.lit("reg").alias("param"), F.col("reg").cast("double").alias("value")),
    )).alias("p"), "val_rmse").select("p.param", "p.value", "val_rmse")


def als_holdout_eval(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Tune on validation, then score the winning factors on the test split."""
    fits = tuning_search(spark, tables_dir, run_dir)
    users, items = recommend.factor_tables(recommend.best_model(fits))
    test = recommend.rmse(users, items, _split(spark, tables_dir, "test")).select(
        F.col("rmse").alias("test_rmse"))
    best = fits.filter("is_best").select("rank", "iterations", "reg", "val_rmse")
    return best.withColumn("test_rmse", test.scalar())


def recommend_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best-scoring films for every user the model knows."""
    return recommend.recommend_items(fixed_model(spark, tables_dir), 5)


def recommend_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best-scoring users for every film the model knows."""
    return recommend.recommend_users(fixed_model(spark, tables_dir), 5)


def recommend_titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten numbered, titled film recommendations for every known user."""
    recs = recommend.recommend_items(fixed_model(spark, tables_dir), 10)
    return recommend.with_titles(recs, recommend.title_lookup(read_table(spark, tables_dir, "films")))


def fixed_als_recommend(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                        user_id: int = 196, item_id: int = 464, k: int = 5) -> DataFrame:
    """Fit the fixed model; return user ``user_id``'s top k titled films and write
    item ``item_id``'s top k users to ``<run>/item_users``."""
    out = run_folder(spark, "fixed_als_recommend", run_dir)
    model = fixed_model(spark, tables_dir)
    titles = recommend.title_lookup(read_table(spark, tables_dir, "films"))
    who = spark.createDataFrame([(user_id,)], "user_id long")
    films = recommend.with_titles(recommend.recommend_items(model, k, who), titles)
    what = spark.createDataFrame([(item_id,)], "item_id long")
    recommend.recommend_users(model, k, what).write.parquet(f"{out}/item_users")
    return films


def factor_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact user factors against the fixed model's item factors."""
    train = _split(spark, tables_dir, "train")
    _, items = recommend.factor_tables(fixed_model(spark, tables_dir))
    return factorize.refit(train, items, "user_id", "item_id", "rating", RANK, REG)


def _dense(spark, tables_dir, run_dir):
    state = input_run_folder(spark, "dense_factorize", tables_dir, ["ratings"],
                             "r10-n5-l0.01-s42", run_dir)
    cells = factorize.rating_cells(_split(spark, tables_dir, "train"))
    return factorize.dense_factorize(spark, cells, state, rank=10, rounds=5, reg=0.01, seed=42)


def dense_factorize(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Error after each of five alternating refit rounds over the train cells."""
    errors, _, _ = _dense(spark, tables_dir, run_dir)
    return errors


def reconstruction_rmse(spark: SparkSession, tables_dir: str,
                        run_dir: str | None = None) -> DataFrame:
    """Error of the final dense factors over the train cells."""
    _, users, items = _dense(spark, tables_dir, run_dir)
    cells = factorize.rating_cells(_split(spark, tables_dir, "train"))
    return factorize.reconstruction_rmse(cells, users, items)


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten films most alike to every film in how the same users rated them."""
    return film_reports.similar_films(_ratings(spark, tables_dir), read_table(spark, tables_dir, "films"))


def film_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raters and mean rating of every film of the catalogue or the ratings."""
    return film_reports.film_report(_ratings(spark, tables_dir), read_table(spark, tables_dir, "films"))


def recommend_ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many films that users like in the test split reach their top ten, by the fixed-parameter
    model and by plain popularity."""
    users, items = recommend.factor_tables(fixed_model(spark, tables_dir))
    return ranking.ranking_quality(_split(spark, tables_dir, "train"), _split(spark, tables_dir, "test"),
                                   users, items)
