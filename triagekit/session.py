"""Session helpers: storage roots for written tables and lineage checkpoints."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session setting naming the shared folder where jobs store their tables.
STORE_CONF = "spark.triagekit.store.dir"


def builder(app_name: str = "triagekit", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at runtime (broadcast conversion, skew
    splitting, partition coalescing); the session time zone is pinned so that
    wall-clock timestamps without a zone are read the same on every node.
    Streaming state lives in RocksDB on local disk with changelog checkpoints,
    so the recommendation stream's one-key-per-request-id state grows on disk,
    not in executor heap.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if master:
        b = b.master(master)
    return b


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    Uses ``spark.triagekit.store.dir`` when set, otherwise a ``triagekit`` folder in
    the session's warehouse directory, which on a cluster is shared storage.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "triagekit")
    return root


def table_path(spark: SparkSession, name: str) -> str:
    """Storage path of the named job table."""
    return posixpath.join(store_root(spark), name)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if none is set.

    The cluster's own ``spark.checkpoint.dir`` always wins; without it the
    checkpoints go next to the stored tables, never to a node-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(store_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Iterative fits (IRLS, tree levels, imputation sweeps) scan their input
    many times; reading a written table keeps each scan cheap, keeps the plan
    flat, and lets a lost executor's partitions be re-read instead of
    recomputed from the sources.  Unlike ``checkpoint()``, the table read back
    carries its real size, so size estimates do not compound across steps.
    """
    spark = df.sparkSession
    path = posixpath.join(ensure_checkpoint_dir(spark), "frames", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
