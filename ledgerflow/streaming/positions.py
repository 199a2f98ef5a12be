"""Which records a job has landed: runs of consecutive offsets per partition.

(partition, offset) names a record.  A job keeps the offsets it has read as runs, which stay few
however many records there are, and lands what lies outside them.  Exports may therefore arrive in
any order, overlap, or come twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.streaming.tables import batch_folder, last_batch

#: Offsets are compared in spans of this many, so that a busy partition is shared out among tasks.
SPAN = 1 << 18
RUN = ["partition", "first_offset", "last_offset"]


def _joined(runs: DataFrame, *group: str) -> DataFrame:
    """Join runs that follow each other without a gap; ``new_records`` add up."""
    order = Window.partitionBy(*group).orderBy("first_offset")
    begins = F.when(F.col("first_offset") == F.lag("last_offset").over(order) + 1, 0).otherwise(1)
    return runs.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order)).groupBy(*group, "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("new_records").alias("new_records")).drop("_run")


def offset_runs(records: DataFrame) -> DataFrame:
    """Runs of the offsets of ``records``, each as long as possible, with their ``new_records``."""
    offsets = records.select("partition", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"),
                             F.lit(1).cast("long").alias("new_records"), F.floor(F.col("offset") / SPAN).alias("_span")).distinct()
    return _joined(_joined(offsets, "partition", "_span").drop("_span"), "partition")


def outside(records: DataFrame, landed: DataFrame) -> DataFrame:
    """The ``records`` whose offset lies in none of the runs ``landed``."""
    spans = F.sequence(F.floor(F.col("first_offset") / SPAN), F.floor(F.col("last_offset") / SPAN))
    # One row per span, so that the join multiplies no record.
    known = landed.select(F.col("partition").alias("_partition"), F.struct("first_offset", "last_offset").alias("run"), F.explode(spans).alias("_known")) \
        .groupBy("_partition", "_known").agg(F.collect_list("run").alias("_runs"))
    here = (F.col("partition") == F.col("_partition")) & (F.floor(F.col("offset") / SPAN) == F.col("_known"))
    seen = F.exists("_runs", lambda run: F.col("offset").between(run["first_offset"], run["last_offset"]))
    return records.join(known, here, "left").where(~F.coalesce(seen, F.lit(False))).select(records.columns)


def new_records(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """The records of a micro-batch that no earlier batch of this job has landed, each once."""
    landed = last_batch(batch.sparkSession, os.path.join(table_dir, "offsets"), batch_id)
    batch = batch.dropDuplicates(["partition", "offset"])
    return batch if landed is None else outside(batch, landed)


def write_positions(new: DataFrame, batch_id: int, table_dir: str) -> None:
    """Store the offsets landed so far, now that the records ``new`` of this batch are written.

    ``new_records`` counts, for each run, the offsets that this batch added.
    """
    spark, table = new.sparkSession, os.path.join(table_dir, "offsets")
    landed, runs = last_batch(spark, table, batch_id), offset_runs(new)
    if landed is not None:
        runs = _joined(runs.unionByName(landed.withColumn("new_records", F.lit(0).cast("long"))), "partition")
    runs.coalesce(1).write.mode("overwrite").parquet(batch_folder(table, batch_id))
