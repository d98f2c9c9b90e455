import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.jobs import recommend as jobs
from quarry.operators import factorize, ranking, recommend

from tests.compare import duck, rows_of, same_rows


@pytest.fixture(scope="module")
def small(spark, data_root):
    tables = f"{data_root}/sf0.01"
    ratings = spark.read.parquet(f"{tables}/ratings.parquet")
    train = recommend.split_rows(ratings, "train").persist()
    model = recommend.fit(train, 10, 10, 0.01)
    return tables, ratings, train, model


def factors_np(df):
    return {r.id: np.array(r.features, dtype=np.float64) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_matches_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    same_rows(rows_of(jobs.ratings_split(spark, tables)), duck(tables, recommend.RATINGS_SPLIT_SQL))


def test_split_is_disjoint_and_complete(spark, data_root):
    df = jobs.ratings_split(spark, f"{data_root}/odd")
    assert df.count() == spark.read.parquet(f"{data_root}/odd/ratings.parquet").count()
    per_pair = df.groupBy("user_id", "item_id").agg(F.countDistinct("split").alias("k"))
    assert per_pair.filter("k > 1").count() == 0
    shares = dict(rows_of(df.groupBy("split").count()))
    assert 0.7 < shares["train"] / df.count() < 0.9


def test_model_fits_train_well(small):
    _, _, train, model = small
    users, items = recommend.factor_tables(model)
    fitted = recommend.rmse(users, items, train).first().rmse_scored
    baseline = recommend.mean_baseline_rmse(train, train).first().rmse
    assert fitted <= 0.6 * baseline


def test_predict_and_rmse_match_numpy(spark, small):
    _, ratings, _, model = small
    users, items = recommend.factor_tables(model)
    u, i = factors_np(users), factors_np(items)
    val = recommend.split_rows(ratings, "validation")
    rows = val.select("user_id", "item_id", "rating").collect()
    errs = [float(u[r.user_id] @ i[r.item_id]) - r.rating for r in rows
            if r.user_id in u and r.item_id in i]
    got = recommend.rmse(users, items, val).first()
    assert got.n_total == len(rows) and got.n_scored == len(errs)
    assert got.rmse == pytest.approx(np.sqrt(np.sum(np.square(errs)) / len(rows)), rel=1e-9)
    assert got.rmse == pytest.approx(got.rmse_scored * np.sqrt(got.n_scored / got.n_total))
    pairs = val.select("user_id", "item_id").distinct()
    for r in recommend.predict(users, items, pairs).collect():
        assert r.prediction == pytest.approx(float(u[r.user_id] @ i[r.item_id]), rel=1e-9)


def test_rmse_denominator_rule(spark):
    users = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id long, features array<double>")
    items = spark.createDataFrame([(10, [1.0])], "id long, features array<double>")
    truth = spark.createDataFrame([(1, 10, 2.0), (2, 10, 1.0), (3, 10, 1.0), (1, 11, 4.0)],
                                  "user_id long, item_id long, rating double")
    got = recommend.rmse(users, items, truth).first()
    assert got.rmse == pytest.approx(np.sqrt(2 / 4)) and got.rmse_scored == pytest.approx(1.0)
    empty = recommend.rmse(users, items, truth.filter("user_id = 3")).first()
    assert empty.rmse_scored is None and empty.n_scored == 0


def brute_top_k(own, other, k):
    out = {}
    ids = np.array(sorted(other))
    mat = np.stack([other[j] for j in ids])
    for o, vec in own.items():
        scores = mat @ vec
        order = np.lexsort((ids, -scores))[:k]
        out[o] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


@pytest.mark.parametrize("by", ["user", "item"])
def test_top_k_matches_brute_force(small, by):
    _, _, _, model = small
    users, items = recommend.factor_tables(model)
    u, i = factors_np(users), factors_np(items)
    if by == "user":
        got, want = recommend.recommend_items(model, 5), brute_top_k(u, i, 5)
    else:
        got, want = recommend.recommend_users(model, 5), brute_top_k(i, u, 5)
    seen = {}
    for own, pos, other, score in rows_of(got):
        seen.setdefault(own, []).append((pos, other, score))
    assert seen.keys() == want.keys()
    for own, rows in seen.items():
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1))
        assert [o for _, o, _ in rows] == [o for o, _ in want[own]]
        assert [s for _, _, s in rows] == pytest.approx([s for _, s in want[own]], rel=1e-9)


def test_factor_refit_solves_normal_equations(spark, small):
    _, _, train, model = small
    _, items = recommend.factor_tables(model)
    v = factors_np(items)
    got = factors_np(factorize.refit(train, items, "user_id", "item_id", "rating", 10, 0.01))
    rows = train.select("user_id", "item_id", "rating").collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((v[r.item_id], r.rating))
    assert got.keys() == by_user.keys()
    for user, cells in list(by_user.items())[:50]:
        a = sum(np.outer(x, x) for x, _ in cells) + 0.01 * len(cells) * np.eye(10)
        b = sum(r * x for x, r in cells)
        assert got[user] == pytest.approx(np.linalg.solve(a, b), rel=1e-6, abs=1e-9)


def test_refit_at_a_high_rank(spark):
    rank, reg = 100, 0.1
    rng = np.random.default_rng(3)
    fixed = {i: rng.random(rank) for i in range(40)}
    cells = [(u, i, float(rng.integers(1, 6))) for u in range(3) for i in range(10 * u, 40)]
    got = factorize.refit(
        spark.createDataFrame(cells, "user_id long, item_id long, rating double"),
        spark.createDataFrame([(i, v.tolist()) for i, v in fixed.items()], "id long, features array<double>"),
        "user_id", "item_id", "rating", rank, reg)
    found = {row.id: row.features for row in got.collect()}
    assert len(found) == 3
    for user, features in found.items():
        v = np.array([fixed[i] for u, i, _ in cells if u == user])
        r = np.array([rating for u, _, rating in cells if u == user])
        want = np.linalg.solve(v.T @ v + reg * len(r) * np.eye(rank), v.T @ r)
        assert np.allclose(features, want)


def planted_cells(spark, n_rows=30, n_cols=40, rank=2, seed=1):
    rng = np.random.default_rng(seed)
    x, y = rng.random((n_rows, rank)), rng.random((n_cols, rank))
    m = x @ y.T
    cells = [(r, c, float(m[r, c])) for r in range(n_rows) for c in range(n_cols)
             if rng.random() < 0.7]
    return spark.createDataFrame(cells, "user_id long, item_id long, value double")


def test_refit_shuffles_partial_sums_of_crowded_entities_only(spark):
    rng = np.random.default_rng(5)
    cells = spark.createDataFrame([(u, i, float(rng.integers(1, 6))) for u in range(12) for i in range(20) if i % (u + 1) < 2],
                                  "user_id long, item_id long, value double")
    assert sorted(factorize.crowded_entities(cells, "user_id", most=15)) == [0, 1]
    items = factorize.start_factors(cells.select(F.col("item_id").alias("id")), 6, 1)
    plans, found = [], []
    for crowded in (None, [], [0, 1]):
        solved = factorize.refit_with_error(cells, items, "user_id", "item_id", "value", 6, 0.1, crowded)
        found.append({row.id: [*row.features, row.sse, row.n] for row in solved.collect()})
        prepared = solved._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
        plans.append(len(re.findall(r"Exchange hashpartitioning\(user_id#\d+L?, tile#", prepared)))
    assert plans == [1, 0, 1]
    for other in found[1:]:
        assert other.keys() == found[0].keys() == set(range(12))
        assert all(other[u] == pytest.approx(found[0][u], abs=1e-9) for u in other)


def test_dense_factorize_converges_and_resumes(spark, scratch_dir):
    cells = planted_cells(spark)
    errors, users, items = factorize.dense_factorize(spark, cells, scratch_dir, rank=2, rounds=5,
                                                     reg=0.01, seed=42)
    errs = [r.rmse for r in errors.orderBy("iteration").collect()]
    assert errs[-1] <= errs[0] and errs[-1] > 0
    final = factorize.reconstruction_rmse(cells, users, items).first().rmse
    assert final == pytest.approx(errs[-1], rel=1e-9)
    # From other start factors, only finished rounds can give the same errors again.
    again, _, _ = factorize.dense_factorize(spark, cells.limit(0), scratch_dir, rank=2, rounds=5, seed=7)
    assert [r.rmse for r in again.orderBy("iteration").collect()] == errs


def test_written_tables_of_the_jobs(spark, small, scratch_dir):
    tables, ratings, train, _ = small
    films = spark.read.parquet(f"{tables}/films.parquet")
    loaded = jobs.ratings_load(spark, tables, f"{scratch_dir}/load")
    assert loaded.count() == ratings.count()
    same_rows(rows_of(spark.read.parquet(f"{scratch_dir}/load/titles")), rows_of(films.select("item_id", "title")))

    factors = jobs.als_train(spark, tables, f"{scratch_dir}/train")
    written = {side: factors_np(spark.read.parquet(f"{scratch_dir}/train/{side}_factors")) for side in ("user", "item")}
    for side, found in written.items():
        assert set(found) == {r[0] for r in train.select(f"{side}_id").distinct().collect()}
        returned = factors_np(factors.filter(F.col("side") == side))
        assert all(np.array_equal(found[i], returned[i]) for i in found)

    # The users to whom a film is recommended are those with the highest scores of all.
    item_id = min(written["item"])
    jobs.fixed_als_recommend(spark, tables, f"{scratch_dir}/fixed", user_id=min(written["user"]), item_id=item_id)
    scores = {user: vector @ written["item"][item_id] for user, vector in written["user"].items()}
    best = sorted(scores, key=lambda user: (-scores[user], user))[:5]
    users = spark.read.parquet(f"{scratch_dir}/fixed/item_users").orderBy("pos").collect()
    assert [r.user_id for r in users] == best
    assert [r.score for r in users] == pytest.approx([scores[user] for user in best])


def test_als_beats_mean_on_planted_data(spark):
    cells = planted_cells(spark, 60, 80, 2, seed=3).withColumnRenamed("value", "rating")
    train = recommend.split_rows(cells.withColumn("rated_at", F.current_timestamp()), "train")
    val = recommend.split_rows(cells.withColumn("rated_at", F.current_timestamp()), "validation")
    model = recommend.fit(train, 2, 10, 0.01)
    users, items = recommend.factor_tables(model)
    fitted = recommend.rmse(users, items, val).first().rmse_scored
    baseline = recommend.mean_baseline_rmse(train, val).first().rmse
    assert fitted < 0.5 * baseline


def test_grid_search_records_and_resumes(spark, small, scratch_dir):
    _, ratings, train, _ = small
    val = recommend.split_rows(ratings, "validation")
    fits = recommend.grid_search(spark, train, val, scratch_dir, ranks=(2, 4), iterations=(3,),
                                 regs=(0.1, 1.0), parallelism=2)
    rows = sorted(rows_of(fits.drop("model")))
    assert [r[0] for r in rows] == [0, 1, 2, 3]
    best = [r for r in rows if r[-1]]
    assert len(best) == 1
    assert best[0][4] == min(r[4] for r in rows)
    # Without any ratings left, only recorded fits can give the same rows again.
    again = recommend.grid_search(spark, train.limit(0), val.limit(0), scratch_dir, ranks=(2, 4),
                                  iterations=(3,), regs=(0.1, 1.0))
    assert sorted(rows_of(again.drop("model"))) == rows
    other = recommend.grid_search(spark, train, val, scratch_dir, ranks=(3,), iterations=(3,),
                                  regs=(0.1, 1.0))
    assert {r.rank for r in other.collect()} == {3}
    model = recommend.best_model(fits)
    users, items = recommend.factor_tables(model)
    assert recommend.rmse(users, items, val).first().rmse == pytest.approx(best[0][4], rel=1e-9)


def test_stopped_grid_search_repeats_only_missing_fits(spark, small, scratch_dir, monkeypatch):
    _, ratings, train, _ = small
    val = recommend.split_rows(ratings, "validation")
    fit, fitted = recommend.fit, []

    def fit_three(*args, **kwargs):
        if len(fitted) == 3:
            raise KeyboardInterrupt("stopped")
        fitted.append(args[1:4])
        return fit(*args, **kwargs)

    grid = {"ranks": (3,), "iterations": (2, 3), "regs": (0.1, 1.0, 5.0), "parallelism": 1}
    monkeypatch.setattr(recommend, "fit", fit_three)
    with pytest.raises(KeyboardInterrupt):
        recommend.grid_search(spark, train, val, scratch_dir, **grid)
    first = list(fitted)
    fitted.clear()
    fits = recommend.grid_search(spark, train, val, scratch_dir, **grid)
    assert len(fitted) == 3 and not set(first) & set(fitted)
    best = fits.filter("is_best").first()
    assert fits.count() == 6 and best.val_rmse == min(row.val_rmse for row in fits.collect())
    users, items = recommend.factor_tables(recommend.best_model(fits))
    assert recommend.rmse(users, items, val).first().rmse == pytest.approx(best.val_rmse, rel=1e-9)


def test_blocks_stay_few_as_ratings_grow(spark):
    blocks = [recommend.rating_blocks(spark.range(rows)) for rows in (0, 199_999, 1_000_000, 8_000_000, 48_000_000)]
    assert blocks == [2, 2, 7, 12, 12]
    assert recommend.rating_blocks(spark.range(300_000_001)) == 31


def test_ranking_quality_matches_brute_force(spark, small):
    _, ratings, train, _ = small
    test = recommend.split_rows(ratings, "test")
    users, items = recommend.factor_tables(recommend.fit(train, 3, 3, 0.1))
    u, i = factors_np(users), factors_np(items)
    seen, counts, liked = {}, {}, {}
    for row in train.collect():
        seen.setdefault(row.user_id, set()).add(row.item_id)
        counts[row.item_id] = counts.get(row.item_id, 0) + 1
    for row in test.filter("rating >= 4").collect():
        if row.user_id in seen:
            liked.setdefault(row.user_id, set()).add(row.item_id)
    expected = {}
    for method in ("model", "popular"):
        hits = {}
        for user in liked:
            score = {k: float(np.dot(u[user], i[k])) if method == "model" else n for k, n in counts.items()}
            top = sorted((k for k in counts if k not in seen[user]), key=lambda k: (-score[k], k))[:10]
            hits[user] = len(liked[user] & set(top))
        expected[method] = (len(liked), np.mean([h / 10 for h in hits.values()]),
                            np.mean([h / len(liked[x]) for x, h in hits.items()]))
    for block in (100_000, 50):
        found = ranking.ranking_quality(train, test, users, items, block=block).collect()
        assert {r.method: (r.users, r.precision, r.recall) for r in found} == {
            m: (n, pytest.approx(p), pytest.approx(r)) for m, (n, p, r) in expected.items()}


def test_top_k_ties_go_to_lower_id(spark):
    # Made-up ratings: films 1-20 share one rating pattern, so their factors are
    # equal and their scores tie exactly for every user.
    rows = [(u, i, float(1 + (u % 5)) if i <= 20 else float(1 + ((u + i) % 5)))
            for u in range(1, 41) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    model = recommend.fit(df, 3, 5, 0.1)
    users, items = recommend.factor_tables(model)
    u, i = factors_np(users), factors_np(items)
    ids = np.array(sorted(i))
    mat = np.stack([i[j] for j in ids])
    got = {}
    for own, pos, other, score in rows_of(recommend.recommend_items(model, 5)):
        got.setdefault(own, []).append((pos, other))
    for uid, vec in u.items():
        scores = np.round(mat @ vec, 6)
        want = list(ids[np.lexsort((ids, -scores))[:5]])
        assert [o for _, o in sorted(got[uid])] == want


def test_unknown_ids_and_missing_titles(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0])], "id long, features array<double>")
    items = spark.createDataFrame([(10, [2.0, 1.0]), (11, [0.5, 3.0])],
                                  "id long, features array<double>")
    pairs = spark.createDataFrame([(1, 10), (2, 10), (1, 12)], "user_id long, item_id long")
    assert rows_of(recommend.predict(users, items, pairs)) == [(1, 10, 2.0)]
    recs = spark.createDataFrame([(1, 1, 10, 2.0), (1, 2, 11, 0.5)],
                                 "user_id long, pos int, item_id long, score double")
    # Made-up catalogue that lacks film 11.
    titles = spark.createDataFrame([(10, "Film Ten (1990)")], "item_id long, title string")
    got = sorted(rows_of(recommend.with_titles(recs, titles)))
    assert got == [(1, 1, 10, "Film Ten (1990)", 2.0), (1, 2, 11, None, 0.5)]
