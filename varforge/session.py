"""Session helpers: the shared work folder and recommended settings.

Jobs write their tables, stream checkpoints and lineage-cutting checkpoints
under the folder that the cluster names in ``spark.checkpoint.dir``. The
setting is read from the session. Only a local session with no such setting
gets a private folder of its own, so tests and single-machine runs work
without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK_KEY = "spark.varforge.localWorkDir"

# Settings a job of this library expects; a cluster sets them at submit time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir``. On a local session without it, a private
    folder is made once per session and registered as the checkpoint folder.
    A cluster session without the setting is an error, because a machine-local
    folder is not visible to executors.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    fallback = spark.conf.get(_LOCAL_FALLBACK_KEY, None)
    if fallback:
        return fallback
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="varforge-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    spark.conf.set(_LOCAL_FALLBACK_KEY, folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{checkpoint_root(spark)}/varforge/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register a checkpoint folder for ``DataFrame.checkpoint`` when none is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd-checkpoints")


def configure(builder: SparkSession.Builder, overrides: dict | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` (and ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
