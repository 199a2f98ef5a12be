"""Streaming sources of raw topic records.

Topics come from Kafka in production; topic dumps (Parquet files landing in a
folder) use the file source with the same raw schema, which is also how the
jobs are replayed and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas as S


def file_topic_stream(spark: SparkSession, folder: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one topic table in ``folder``: a single file or a folder of parts."""
    reader = spark.readStream.schema(S.RAW_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a file; a plain path has to be a folder.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Stream a Kafka topic as raw records (needs the Kafka connector on the classpath).

    ``seq`` orders records the way each partition delivers them: partition in
    the high bits, offset in the low 40 bits.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("kafka.isolation.level", "read_committed"))
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    seq = F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")
    return raw.select(seq.alias("seq"), F.col("partition").cast("int"),
                      F.col("offset").cast("long"), F.col("timestamp").alias("ts"),
                      F.col("key").cast("string"), F.col("value").cast("string"))
