"""Topic dumps: raw keyed records with their arrival position.

A dump is a Parquet table ``seq, partition, offset, ts, key, value``.  ``seq``
orders every record of the table by arrival; rows that share a ``seq`` are
copies of one record written twice by an export and are kept once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas as S

# Table names of the ledger's topics and their topic names.
TXN_TABLE = "txn_records"
CHANGE_TABLE = "txn_change_records"
BUSY_TABLE = "busy_change_records"
ACCOUNT_TOTAL_TABLE = "account_total_records"
COMMITS_TABLE = "offset_commits"
TOPIC_TABLES = {"ledger.txn": TXN_TABLE, "ledger.txn-changes": CHANGE_TABLE}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump with the fixed raw schema (no inference)."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in S.RAW_RECORD.fields]
    return spark.read.parquet(path).select(*cols)


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record: export copies sharing a ``seq`` are dropped.

    Copies are identical rows, so any later projection or filter of them is
    identical too; callers may narrow the rows first and dedupe afterwards to
    shuffle fewer bytes.
    """
    return raw.dropDuplicates(["seq"])


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw keyed records, one per delivered record, values exactly as stored."""
    return distinct_records(read_raw(spark, path))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    if name == COMMITS_TABLE:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in S.OFFSET_COMMIT.fields]
        return spark.read.parquet(table_path(base, name)).select(*cols)
    return read_raw(spark, table_path(base, name))
