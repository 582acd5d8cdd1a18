"""Spark session defaults and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting), Arrow transfer for the vectorised helpers and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored pages are large; keep Arrow batches small so a batch fits in a worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "bizprofile", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    It is read from the session. Only when it is unset (a local session, as in
    tests) is a private folder created and registered as the checkpoint dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured and sc.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="bizprofile-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "bizprofile", job, uuid.uuid4().hex)


def stable(df):
    """``df`` computed once and read back from the shared checkpoint folder.

    For small derived tables (a column profile, a correlation table) that
    several later steps read: each step then reads the stored rows instead of
    recomputing the pass over the data, and lineage is cut so a lost executor
    does not replay it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def rows_with_ids(rows, ids, column: str, most: int = 10_000_000):
    """The rows whose ``column`` is among the distinct ``ids``, without moving wide rows.

    The ids are broadcast in groups of some dozens: about 10 bytes each, where a plain
    broadcast join takes several times as much. Only with more than ``most`` ids are the
    rows shuffled to them.
    """
    count = ids.count()
    if count > most:
        return rows.join(ids, column, "left_semi")
    group = F.pmod(F.xxhash64(column), F.lit(count // 64 + 1))
    groups = ids.groupBy(group.alias("_group")).agg(F.collect_list(column).alias("_ids"))
    return rows.join(F.broadcast(groups), (group == F.col("_group")) & F.array_contains("_ids", F.col(column)), "left_semi")
