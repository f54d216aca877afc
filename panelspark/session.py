"""Session settings and materialisation helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# skewed partitions at run time, and a join side is broadcast only when its
# measured size is under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps every key seen (late rows must still be
    # recognised); RocksDB keeps that state on local disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "panelspark", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, from the session."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local context (Spark Connect) only expose the setting.
        return spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def session_id(spark: SparkSession) -> str:
    """An identifier of the running application, for per-session caches."""
    return spark.conf.get("spark.app.id", None) or str(id(spark))


def use_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Set ``path`` as checkpoint folder only when the session names none (tests, local runs)."""
    current = checkpoint_dir(spark)
    if current:
        return current
    try:
        sc = spark.sparkContext
    except Exception:
        spark.conf.set("spark.checkpoint.dir", path)
        return path
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def _require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only where driver and executors are one process may it be unset; a scratch
    folder of this machine then serves all of them.
    """
    folder = checkpoint_dir(spark)
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
        folder = use_checkpoint_dir_if_unset(spark, tempfile.mkdtemp(prefix="panelspark-ckpt-"))
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a shared, reliable path) on the session"
        )
    return folder


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder for one run's files, inside the session's checkpoint folder."""
    return f"{_require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` as a parquet table in the checkpoint folder and read it back, cutting its lineage.

    A lost executor then re-reads the written files instead of recomputing
    the plan, later readers get column pruning and filter pushdown, and the
    planner sees the table's real size.  The files are compressed well, as
    they stay until the folder is cleaned.
    """
    path = f"{_require_checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` that keeps its partitions and the row order inside them."""
    _require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
