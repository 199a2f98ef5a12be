"""Sink tables with one folder per micro-batch.

Micro-batch ``n`` is written into its own folder ``batch_id=n`` with overwrite, so a batch
that runs again after a failure replaces its own output and never doubles it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

#: For tables in which an account's id list comes again and again: zstandard finds the repeats, and
#: pages are cut after a few rows, however long the lists are.
ID_LISTS = {"compression": "zstd", "parquet.page.size.row.check.min": "8"}


def batch_folder(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All micro-batch outputs of a sink table (``batch_id`` kept as a column)."""
    return spark.read.parquet(table)


def batch_ids(spark: SparkSession, table: str, before: int | None = None, marker: str = "_SUCCESS") -> list[int]:
    """Batches, before batch ``before`` if given, whose folder in ``table`` holds ``marker``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop.Path(path, f"batch_id=*/{marker}")) or []
    depth = marker.count("/") + 2
    ids = [int(f.getPath().toString().split("/")[-depth].split("=")[1]) for f in found]
    return [i for i in ids if before is None or i < before]


def last_batch(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """What the last complete batch (before batch ``before``) wrote to ``table``, if any."""
    ids = batch_ids(spark, table, before)
    return spark.read.parquet(batch_folder(table, max(ids))) if ids else None


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an availableNow query has drained its input, however long that takes."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def start_job(df: DataFrame, checkpoint: str, write, available_now: bool = True, every_ms: int = 0) -> StreamingQuery:
    """Start a job that hands every micro-batch to ``write(batch, batch_id)``.

    Without ``available_now`` it runs until it is stopped and looks for work every ``every_ms``.
    """
    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if every_ms:
        w = w.trigger(processingTime=f"{every_ms} milliseconds")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
