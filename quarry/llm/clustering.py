"""Centroid clustering (k-means) of vectors in exact integer arithmetic.

Every vector keeps its dot product with each centroid.  After a round a centroid has usually moved
in a few components only, so the products are brought up to date by those alone; with the squared
lengths they give the distances.  Integers make results independent of the order of sums.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import written

# Larger components could overflow the 64-bit distance of two vectors of up to 64 components.
LARGEST = 1 << 27

VECTORS = "vec_id bigint, vector array<int>"
STATE = f"{VECTORS}, dots array<bigint>, cluster int, distance bigint"


def _lists(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _to_integers(dimensions: int, scale: int, batches):
    for batch in batches:
        whole = pc.fill_null(pc.equal(pc.list_value_length(batch["embedding"]), dimensions), False)
        batch = batch.filter(whole)
        # Null components arrive as NaN.
        values = _matrix(batch["embedding"], dimensions).astype(float)
        finite = np.isfinite(values).all(axis=1)
        scaled = np.floor(scale * values[finite])
        if np.abs(scaled).max(initial=0) > LARGEST:
            raise ValueError(f"A scaled component is over {LARGEST}, too large for exact distances")
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"].filter(pa.array(finite)), _lists(scaled.astype(np.int32))], ["vec_id", "vector"])


def _assign(centroids: np.ndarray, change: np.ndarray, batches):
    """Bring the dot products up to date with each centroid's ``change`` and pick the nearest one."""
    for batch in batches:
        vectors = _matrix(batch["vector"], centroids.shape[1]).astype(np.int64)
        dots = _matrix(batch["dots"], len(centroids)).copy()
        for number, moved in enumerate(change):
            changed = np.flatnonzero(moved)
            dots[:, number] += vectors[:, changed] @ moved[changed]
        distances = (centroids * centroids).sum(axis=1) - 2 * dots
        nearest = distances.argmin(axis=1)
        distance = distances[np.arange(len(nearest)), nearest] + (vectors * vectors).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["vector"], _lists(dots), pa.array(nearest.astype(np.int32)),
             pa.array(distance)], ["vec_id", "vector", "dots", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64,
                    scale: int = 1024) -> DataFrame:
    """Cluster (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia and centroid.

    Components become floor(``scale`` * x).  Vectors that are null, have another number of
    components than ``dimensions``, or a null or non-finite one are left out.  The first centroids
    are the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, fewer when there are not so
    many; null ids come last.  A round assigns every vector to the nearest centroid, the lowest of
    several, and moves each centroid to the floor of its vectors' mean; one without vectors stays.
    ``distance`` is squared, and the inertias are its sums per cluster and over all.  Repeated rows
    count each; other columns are ignored.

    The vectors stay in the partitions they are read in, cached with their products.  Only ``k``
    sums leave a task, and a lost partition is computed again from the table.
    """
    read = functools.partial(_to_integers, dimensions, scale)
    state = vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(read, VECTORS)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(len(first), dimensions)
    state = state.withColumn("dots", F.array_repeat(F.lit(0).cast("bigint"), max(1, len(first))))
    if not first:
        return _described(state.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids)

    change = centroids
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(dimensions)]
    for number in range(rounds + 1):
        before, state = state, (state.select("vec_id", "vector", "dots")
                                .mapInArrow(functools.partial(_assign, centroids, change), STATE)
                                .persist(StorageLevel.MEMORY_AND_DISK))
        if number == rounds:
            break
        moved = centroids.copy()
        for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
            moved[row.cluster] = [row[f"s{i}"] // row.n for i in range(dimensions)]
        before.unpersist()
        centroids, change = moved, moved - centroids
        if not change.any():
            break
    found = written(state.select("vec_id", "cluster", "distance"), "clusters")
    before.unpersist()
    state.unpersist()
    return _described(found, centroids)


def _described(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the inertias and the centroid of each row's cluster; there are at most ``k`` of them."""
    inertia = {row.cluster: row.total for row in
               found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}

    def per_cluster(values: list, kind: str):
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    numbers = range(len(centroids))
    return found.select(
        "vec_id", "cluster", "distance",
        per_cluster([inertia.get(i, 0) for i in numbers], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        per_cluster([",".join(map(str, row)) for row in centroids.tolist()], "string").alias("centroid"))
