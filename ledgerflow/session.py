"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ledgerflow job relies on: UTC so day and hour buckets are UTC
# days and hours, AQE for runtime coalescing and skew splitting, and the RocksDB
# state store that stateful streaming processors need.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with ledgerflow's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, sink tables and lineage cuts live below it, so that
    any executor can read them after another one is lost.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs that write state")
        # Single-machine session without a setting: a private folder of this run.
        path = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return os.path.join(shared_dir(spark), "ledgerflow", f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "lineage"))
    return df.checkpoint(eager=True)
