"""Exact least-squares refits of one side of a factor model.

Holding one side's factors fixed, every entity x of the other side solves

    (sum_j v_j v_j^T + reg * n * I) x = sum_j r_j v_j

over its n cells (ratings r_j against fixed vectors v_j); this is the
weighted-lambda ALS update (Zhou et al., 2008).  The Gram matrix and right-hand
side are ordinary aggregate sums: Spark builds partial sums inside every task and
combines them after the shuffle, so an entity with a huge share of the cells (a
heavy user, a blockbuster) never sends its rows to one place.  Only the small
per-entity systems, about rank^2 / 2 numbers each, reach Python, where
``numpy.linalg.solve`` solves a whole Arrow batch of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import dot, uniform_vector
from quarry.session import partitions_for, write_once

# Gram matrices are summed in square tiles of this width, so the number of aggregate
# columns is the same for every rank.
TILE = 5
# Cells of one entity that a task sums on its own.
CROWDED = 1_000_000


def _tiles(rank: int) -> list[tuple[int, int]]:
    """(row, column) of the tiles that cover the upper triangle of a Gram matrix."""
    n = -(-rank // TILE)
    return [(row, column) for row in range(n) for column in range(row, n)]


def crowded_entities(cells: DataFrame, entity: str, most: int = CROWDED) -> list[int]:
    """Entities with more than ``most`` cells; there are at most cells / most of them."""
    counts = cells.groupBy(entity).agg(F.count(F.lit(1)).alias("n"))
    return [row[0] for row in counts.filter(F.col("n") > most).select(entity).collect()]


def normal_equations(cells: DataFrame, fixed: DataFrame, entity: str, other: str,
                     value: str, rank: int, crowded: list[int] | None = None) -> DataFrame:
    """Per ``entity``: ``tiles``, ``vv`` = sum value^2 and the count ``n``.

    ``tiles`` holds, tile after tile, the sums of v_i v_j and then of value * v_i for the
    rows i and columns j of the tile.  ``cells`` holds ``(entity, other, value)``;
    ``fixed`` holds ``(id, features)`` for the other side; cells whose other side has no
    factors drop out.

    Partial sums are several times larger than a cell with its factor.  With the ``crowded``
    entities named, only theirs are shuffled; the cells of every other entity go to one task.
    """
    v = fixed.select(F.col("id").alias(other), F.col("features").alias("v"))
    places = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(row * TILE).alias("row"),
                                F.lit(column * TILE).alias("column"))
                       for i, (row, column) in enumerate(_tiles(rank))))
    valued = (cells.select(entity, other, F.col(value).cast("double").alias("value")).join(v, other)
              .select(entity, "value", "v"))
    if crowded is None:
        return _summed(valued, entity, places)
    many = F.col(entity).isin(crowded)
    few = _summed(valued.filter(~many).repartition(entity), entity, places)
    return few.unionByName(_summed(valued.filter(many), entity, places)) if crowded else few


def _summed(valued: DataFrame, entity: str, places: Column) -> DataFrame:
    """The sums of ``normal_equations`` over rows ``(entity, value, v)``."""
    spread = valued.select(entity, "value", "v", F.explode(places).alias("tile"))

    def factor(start: str, i: int) -> Column:
        # Places beyond the rank count as zero.
        return F.coalesce(F.get("v", F.col(start) + i).cast("double"), F.lit(0.0))

    parts = spread.select(
        entity, "value", F.col("tile.i").alias("tile"),
        *(factor("tile.row", i).alias(f"a{i}") for i in range(TILE)),
        *(factor("tile.column", i).alias(f"b{i}") for i in range(TILE)))
    sums = [F.sum(F.col(f"a{i}") * F.col(f"b{j}")) for i in range(TILE) for j in range(TILE)]
    sums += [F.sum(F.col("value") * F.col(f"a{i}")) for i in range(TILE)]
    tiles = parts.groupBy(entity, "tile").agg(
        F.array(*sums).alias("sums"),
        F.sum(F.col("value") ** 2).alias("vv"), F.count(F.lit(1)).alias("n"))
    in_order = F.array_sort(F.collect_list(F.struct("tile", "sums")))
    return tiles.groupBy(entity).agg(F.flatten(in_order["sums"]).alias("tiles"),
                                     F.max("vv").alias("vv"), F.max("n").alias("n"))


def _solver(entity: str, rank: int, reg: float, with_error: bool = False):
    """Batched solve of the per-entity systems.  With ``with_error`` it also returns
    each entity's squared error over its cells at the new factors,
    sum value^2 - 2 x.b + x^T G x (G and b without the ridge term), and its cell count."""
    places = _tiles(rank)
    width = -(-rank // TILE) * TILE

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            m = len(pdf)
            tiles = np.stack(pdf["tiles"]).reshape(m, len(places), TILE + 1, TILE)
            gram, b = np.zeros((m, width, width)), np.zeros((m, width))
            for i, (row, column) in enumerate(places):
                down = slice(row * TILE, (row + 1) * TILE)
                across = slice(column * TILE, (column + 1) * TILE)
                gram[:, down, across] = tiles[:, i, :TILE]
                gram[:, across, down] = tiles[:, i, :TILE].transpose(0, 2, 1)
                b[:, down] = tiles[:, i, TILE]
            gram, b = gram[:, :rank, :rank], b[:, :rank]
            n = pdf["n"].to_numpy(dtype=np.float64)
            a = gram.copy()
            a[:, np.arange(rank), np.arange(rank)] += (reg * n)[:, None]
            x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
            out = {"id": pdf[entity].astype("int64").to_numpy(), "features": list(x)}
            if with_error:
                fit = np.einsum("mi,mij,mj->m", x, gram, x)
                out["sse"] = pdf["vv"].to_numpy(dtype=np.float64) - 2 * np.einsum("mi,mi->m", x, b) + fit
                out["n"] = pdf["n"].astype("int64").to_numpy()
            yield pd.DataFrame(out)
    return run


def refit(cells: DataFrame, fixed: DataFrame, entity: str, other: str, value: str,
          rank: int, reg: float, crowded: list[int] | None = None) -> DataFrame:
    """New ``(id, features array<double>)`` for every entity with cells, holding
    ``fixed`` constant."""
    eq = normal_equations(cells, fixed, entity, other, value, rank, crowded)
    return eq.mapInPandas(_solver(entity, rank, reg), "id long, features array<double>")


def refit_with_error(cells: DataFrame, fixed: DataFrame, entity: str, other: str, value: str,
                     rank: int, reg: float, crowded: list[int] | None = None) -> DataFrame:
    """As ``refit``, plus ``sse`` (squared error of the entity's cells at its new
    factors) and ``n`` (its cell count): the error of the whole refit is then a sum
    over one row per entity, with no second pass over the cells."""
    eq = normal_equations(cells, fixed, entity, other, value, rank, crowded)
    return eq.mapInPandas(_solver(entity, rank, reg, with_error=True),
                          "id long, features array<double>, sse double, n long")


def rating_cells(train: DataFrame) -> DataFrame:
    """Distinct ``(user_id, item_id)`` of the rows with ``value`` their mean rating."""
    return train.groupBy("user_id", "item_id").agg(F.avg("rating").alias("value"))


def reconstruction_rmse(cells: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``sqrt(mean((value - u.v)^2))`` over all cells; a cell whose user or item has
    no factors is predicted as 0."""
    u = users.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    i = items.select(F.col("id").alias("item_id"), F.col("features").alias("if_"))
    pred = F.coalesce(dot("uf", "if_"), F.lit(0.0))
    joined = cells.join(u, "user_id", "left").join(i, "item_id", "left")
    return joined.agg(F.sqrt(F.avg((F.col("value") - pred) ** 2)).alias("rmse"))


def start_factors(ids: DataFrame, rank: int, seed: int) -> DataFrame:
    """Seeded start factors, uniform on [0, 1), as ``(id, features)``."""
    return ids.select(F.col("id").cast("long").alias("id")).distinct().select(
        "id", uniform_vector("id", rank, seed).alias("features"))


def dense_factorize(spark: SparkSession, cells: DataFrame, state_dir: str, rank: int = 10,
                    rounds: int = 5, reg: float = 0.01,
                    seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Alternating refits: each round refits items with users fixed, then users with
    items fixed, and measures the error over all cells.

    The error after a round comes from the user refit itself (see
    ``refit_with_error``): every cell's user is refitted in that step, so the summed
    per-user errors cover all cells with no extra join.  Every finished step (item
    factors, user factors, error) of a round is written
    once under ``state_dir/round=r`` and read back, which cuts the lineage and lets
    a stopped run resume from its last finished step.  Returns ``(errors, users, items)`` where ``errors`` is
    ``(iteration, rmse)``.
    """
    base = state_dir.rstrip("/")
    cells = spark.read.parquet(
        write_once(cells.select("user_id", "item_id", "value"), f"{base}/cells"))
    # Each refit joins on the fixed side's id, so the cells are kept parted by either id.
    with partitions_for(spark, cells.count()) as partitions:
        by_user = cells.repartition(partitions, "user_id").persist()
        by_item = cells.repartition(partitions, "item_id").persist()
        crowded = {side: crowded_entities(cells, side) for side in ("user_id", "item_id")}
        users = start_factors(cells.select(F.col("user_id").alias("id")), rank, seed)
        items = None
        errors = []
        for r in range(1, rounds + 1):
            path = f"{base}/round={r}"
            items = spark.read.parquet(write_once(
                refit(by_user, users, "item_id", "user_id", "value", rank, reg, crowded["item_id"]),
                f"{path}/items"))
            solved = spark.read.parquet(write_once(
                refit_with_error(by_item, items, "user_id", "item_id", "value", rank, reg, crowded["user_id"]),
                f"{path}/users"))
            users = solved.select("id", "features")
            rmse = F.sqrt(F.sum("sse") / F.sum("n"))
            errors.append(write_once(
                solved.agg(rmse.alias("rmse")).select(F.lit(r).alias("iteration"), "rmse"),
                f"{path}/error"))
    by_user.unpersist()
    by_item.unpersist()
    errors_df = spark.read.parquet(*errors)
    return errors_df.select(F.col("iteration").cast("int"), "rmse"), users, items
