"""Id lists per row: right for any chunk size, in small batches, and stored without a copy per row."""

import os

import pyarrow as pa
from conftest import at
from ledgerflow.plans import jobs

# Made up for the tests: one busy account.
RECORDS = 2_000


def size(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def land(spark, folder, table, seconds):
    rows = [(i, 0, i, at(i * seconds), f"k{i}", f'{{"id":{10**12 + i * 7919},"companyId":1,"accountId":10,"debit":1,"credit":0}}')
            for i in range(1, RECORDS + 1)]
    spark.createDataFrame(rows, "seq long, partition int, offset long, ts timestamp, key string, value string") \
        .coalesce(1).write.parquet(f"{folder}/{table}.parquet")


def test_account_book_stores_no_copy_of_the_ids_per_release(spark, tmp_path):
    land(spark, tmp_path / "in", "txn_change_records", 61)
    released = jobs.account_book_job(spark, f"{tmp_path}/in", f"{tmp_path}/out").selectExpr("length(value) AS n").collect()
    assert len(released) == RECORDS / 2
    assert size(tmp_path / "out") < sum(r.n for r in released) / 10


def test_published_totals_take_the_same_room_however_many_ids_there_are(spark, tmp_path):
    land(spark, tmp_path / "in", "txn_change_records", 61)
    jobs.account_book_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    stored = spark.read.parquet(f"{tmp_path}/out/account_totals").selectExpr("max(length(value))").first()[0]
    assert stored < 100


def test_flush_job_stores_no_copy_of_the_ids_per_update(spark, tmp_path):
    land(spark, tmp_path / "in", "txn_records", 0.01)
    assert sum(len(r.ids) for r in jobs.wall_clock_flush_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()) == RECORDS
    assert size(tmp_path / "out") < 1_000_000
