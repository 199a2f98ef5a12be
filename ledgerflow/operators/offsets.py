"""Consumer positions: resume points, lag and unread records, dump completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = ["group_id", "topic", "partition"]


def resume_points(commits: DataFrame) -> DataFrame:
    """The commit in force per group, topic and partition: last write wins
    (latest commit_ts, then largest offset); identical rows count once."""
    distinct = commits.dropDuplicates()
    return distinct.groupBy(*POSITION).agg(
        F.max_by(F.struct("committed_offset", "commit_ts"),
                 F.struct("commit_ts", "committed_offset")).alias("c"),
        F.count(F.lit(1)).alias("commits")
    ).select(*POSITION, "c.committed_offset", "c.commit_ts", "commits")


def end_offsets(records: DataFrame, topic: str) -> DataFrame:
    """1 + the largest offset of each partition of one topic's dump."""
    return records.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset")) \
        .withColumn("topic", F.lit(topic))


def consumer_lag(points: DataFrame, ends: DataFrame) -> DataFrame:
    j = points.join(ends, ["topic", "partition"], "left")
    return j.select(*POSITION, "committed_offset", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def records_after(records: DataFrame, points: DataFrame) -> DataFrame:
    """Records at or after the group's resume point of their partition.

    ``points`` holds one group's resume points on this topic (one row per
    partition); partitions without one contribute nothing.
    """
    p = points.select("partition", "committed_offset")
    return records.select("seq", "partition", "offset").join(p, "partition") \
        .where(F.col("offset") >= F.col("committed_offset")) \
        .select("seq", "partition", "offset").dropDuplicates(["seq"])


def partition_offset_gaps(records: DataFrame) -> DataFrame:
    """Per partition: offset range, distinct offsets, missing offsets, copies."""
    per_offset = records.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))
    g = per_offset.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("_rows").alias("_rows"))
    return g.select("partition", "first_offset", "last_offset", "records",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
                    .alias("missing"),
                    (F.col("_rows") - F.col("records")).alias("copies"))


def consumed_runs(records: DataFrame, points: DataFrame) -> DataFrame:
    """The offsets that a group is through with, as a run per partition: those before its resume point.

    A partition without one starts at the latest offset, so all of its records are behind the group.
    """
    ends = records.groupBy("partition").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("_last"))
    return ends.join(points.select("partition", "committed_offset"), "partition", "left").select(
        "partition", "first_offset", F.least("_last", F.coalesce(F.col("committed_offset") - 1, "_last")).alias("last_offset"),
        F.col("committed_offset").isNotNull().alias("committed")).where("last_offset >= first_offset")
