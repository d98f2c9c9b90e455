"""Session defaults and the shared work folder.

Jobs that write tables, keep finished rounds or hold stream checkpoints put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that a
restarted driver or a replacement executor finds them again.  A machine-local
temporary folder would not survive an executor loss on a cluster.
"""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (dedup keys, running counts) lives in RocksDB on executor
    # disk instead of the JVM heap, so large state does not exhaust memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    Taken from ``spark.checkpoint.dir``; when only ``SparkContext.setCheckpointDir``
    was called, its parent folder is used.  Raises when neither is set, since
    durable job state needs a folder that every executor and a restarted driver
    can reach.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # Local mode runs on one machine, so a local folder is shared by every
        # task; it is created once and registered for the rest of the session.
        import tempfile

        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        spark.sparkContext.setCheckpointDir(root + "/rdd")
        return root
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext checkpoints at the shared folder if they are not yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


@contextlib.contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[int]:
    """Number of partitions for a table of ``rows`` that later steps join again and again; inside
    the block, shuffles have as many.

    At least one per million rows, and enough to use every core when there are 10,000 rows for each.
    """
    cores = spark.sparkContext.defaultParallelism
    number = max(1, -(-rows // 1_000_000), min(cores, rows // 10_000))
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(number))
    try:
        yield number
    finally:
        spark.conf.set(key, before)


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder.

    Pass the same ``run_id`` again to resume a stopped run; a fresh id is drawn
    otherwise.
    """
    return f"{checkpoint_root(spark)}/quarry/{job}/{run_id or uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the (possibly distributed) file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of a file's or folder's path, sizes and modification times.

    Jobs use it to name a run folder that a later call over unchanged input finds
    again (and resumes), while changed input gets a new folder.
    """
    import hashlib

    fs, jpath = _fs(spark, path)
    parts = [path]
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def mark_done(spark: SparkSession, path: str) -> None:
    """Write an empty marker file; used to record a finished step."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


# ---------------------------------------------------------------- write-once tables
#
# Steps that must survive a restart write their table into a fresh
# ``<base>/attempt=<id>`` folder and then create the marker ``<base>/_COMMITTED_<id>``.
# A table counts as written once a marker exists; a retry after a crash writes a new
# attempt, so nothing already on storage is ever overwritten or removed.


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The committed attempt folder of ``base``, or None when none is committed."""
    fs, _ = _fs(spark, base)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/_COMMITTED_*"))
    if not found:
        return None
    names = sorted(st.getPath().getName() for st in found)
    return f"{base.rstrip('/')}/attempt={names[0][len('_COMMITTED_'):]}"


def write_once(df, base: str) -> str:
    """Write ``df`` as the table at ``base`` unless one is already committed there;
    returns the committed folder."""
    spark = df.sparkSession
    done = committed_attempt(spark, base)
    if done:
        return done
    attempt = uuid.uuid4().hex
    path = f"{base.rstrip('/')}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path)
    mark_done(spark, f"{base.rstrip('/')}/_COMMITTED_{attempt}")
    return path


def read_once(spark: SparkSession, base: str):
    """Read the committed table at ``base``."""
    path = committed_attempt(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed table at {base}")
    return spark.read.parquet(path)


def save_model_once(spark: SparkSession, model, base: str) -> str:
    """Save a Spark ML model at ``base`` unless one is committed there; returns the
    committed folder (load it with the model class's ``load``)."""
    done = committed_attempt(spark, base)
    if done:
        return done
    attempt = uuid.uuid4().hex
    path = f"{base.rstrip('/')}/attempt={attempt}"
    model.write().save(path)
    mark_done(spark, f"{base.rstrip('/')}/_COMMITTED_{attempt}")
    return path


def committed_under(spark: SparkSession, pattern: str) -> list[str]:
    """Committed attempt folders of every table matching ``pattern`` (a glob of
    table folders, such as ``<changelog>/epoch=*``)."""
    fs, _ = _fs(spark, pattern)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_COMMITTED_*"))
    chosen: dict[str, str] = {}
    for st in found or []:
        parent = st.getPath().getParent().toString()
        name = st.getPath().getName()[len("_COMMITTED_"):]
        if parent not in chosen or name < chosen[parent]:
            chosen[parent] = name
    return [f"{parent}/attempt={name}" for parent, name in sorted(chosen.items())]
