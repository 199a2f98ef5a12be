"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.session import new_job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table of this run and read it back.

    The table cuts the lineage: it survives the loss of executors, and later steps
    read it instead of computing ``df`` again.
    """
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
