"""A per-micro-batch changelog for running aggregates, with periodic compaction.

An aggregate stream in update mode emits, each micro-batch, the keys whose value
changed.  ``changelog_sink`` writes those rows once to ``<path>/epoch=<batch id>``
(see ``quarry.session.write_once``): a batch replayed after a failure finds its
table already committed and is skipped, or writes a fresh attempt if the earlier
one never committed, so each batch lands exactly once.

Every ``compact_every`` batches the sink also writes ``<path>/snapshot/epoch=<id>``,
the newest value of every key up to that batch, built from the previous snapshot
and the batches since.  ``latest`` reads the newest snapshot and only the batches
after it, so reading stays proportional to the keys plus a bounded tail.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import committed_under, path_exists, write_once


def _epochs(spark: SparkSession, folder: str) -> dict[int, str]:
    out = {}
    if not path_exists(spark, folder):
        return out
    for path in committed_under(spark, f"{folder}/epoch=*"):
        m = re.search(r"/epoch=(\d+)/attempt=", path)
        if m:
            out[int(m.group(1))] = path
    return out


def _newest(frames: list[tuple[int, DataFrame]], keys: Sequence[str],
            values: Sequence[str]) -> DataFrame:
    """Newest value per key across ``(epoch, frame)`` pairs."""
    tagged = [df.select(*keys, *values).withColumn("epoch", F.lit(e)) for e, df in frames]
    log = tagged[0]
    for df in tagged[1:]:
        log = log.unionByName(df)
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _state_upto(spark: SparkSession, base: str, keys: Sequence[str], values: Sequence[str],
                upto: int | None) -> tuple[list[tuple[int, DataFrame]], int]:
    """Frames holding every key's newest value up to epoch ``upto`` (all if None):
    the newest snapshot at or before it, and the committed batches after that."""
    snaps = {e: p for e, p in _epochs(spark, f"{base}/snapshot").items()
             if upto is None or e <= upto}
    start = max(snaps) if snaps else -1
    frames = [(start, spark.read.parquet(snaps[start]))] if snaps else []
    for e, p in sorted(_epochs(spark, base).items()):
        if e > start and (upto is None or e <= upto):
            frames.append((e, spark.read.parquet(p)))
    return frames, start


def changelog_sink(path: str, keys: Sequence[str] = (), values: Sequence[str] = (),
                   compact_every: int = 50) -> Callable[[DataFrame, int], None]:
    base = path.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_once(batch, f"{base}/epoch={epoch_id}")
        if keys and compact_every and epoch_id > 0 and epoch_id % compact_every == 0:
            spark = batch.sparkSession
            frames, _ = _state_upto(spark, base, keys, values, epoch_id)
            write_once(_newest(frames, keys, values), f"{base}/snapshot/epoch={epoch_id}")
    return write


def latest(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Newest value per key; empty (with ``schema``) before the first batch commits."""
    base = path.rstrip("/")
    values = [f.name for f in schema.fields if f.name not in keys]
    frames, _ = _state_upto(spark, base, keys, values, None)
    if not frames:
        return spark.createDataFrame([], schema)
    return _newest(frames, keys, values)
