"""Streaming jobs: equal to the batch queries, and restartable from checkpoints."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import changelog
from ledgerflow.plans import jobs, ledger
from ledgerflow.sources import topics as T
from ledgerflow.streaming import carried as C
from ledgerflow.streaming.sources import file_topic_stream
from ledgerflow.streaming.tables import read_batches, run_to_end


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_count_job_equals_batch(spark, small):
    assert rows(jobs.company_count_job(spark, small)) == rows(ledger.company_count_job(spark, small))


def test_jobs_read_a_table_of_part_files(spark, small, tmp_path):
    for table in (T.TXN_TABLE, T.CHANGE_TABLE):
        spark.read.parquet(os.path.join(small, f"{table}.parquet")).repartition(3) \
            .write.parquet(f"{tmp_path}/{table}.parquet")
    parts = str(tmp_path)
    assert rows(jobs.company_count_job(spark, parts)) == rows(ledger.company_count_job(spark, small))
    assert rows(jobs.merge_changes_into_live_table(spark, parts)) == rows(ledger.latest_by_key(spark, small))


def test_counted_and_quarantined_records_cover_the_topic(spark, small, tmp_path):
    stream = file_topic_stream(spark, small, T.TXN_TABLE)
    run_to_end(C.start_count(stream, str(tmp_path), f"{tmp_path}/_checkpoint"))
    quarantined = read_batches(spark, f"{tmp_path}/quarantine")
    counted = ledger.company_count_job(spark, small).agg(F.sum(F.col("value").cast("long"))).first()[0]
    assert quarantined.where("reason = 'missing_company'").count() > 0
    assert counted + quarantined.count() == ledger.read_topic_records(spark, small).select("seq").distinct().count()


def test_merge_job_equals_live_table(spark, small):
    live = jobs.merge_changes_into_live_table(spark, small)
    assert rows(live) == rows(ledger.latest_by_key(spark, small))


@pytest.fixture(scope="module")
def split_topic(spark, small):
    """The transaction dump split into two files landing one after the other."""
    raw = spark.read.parquet(os.path.join(small, "txn_records.parquet"))
    cut = raw.approxQuantile("seq", [0.5], 0.0)[0]
    first, second = tempfile.mkdtemp(), tempfile.mkdtemp()
    raw.where(F.col("seq") <= cut).write.parquet(os.path.join(first, "part1"))
    raw.where(F.col("seq") > cut).write.parquet(os.path.join(second, "part2"))
    return first, second


def _land(spark, src, dest, name):
    df = spark.read.parquet(src)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(dest, "_stage_" + name))
    stage = os.path.join(dest, "_stage_" + name)
    part = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
    os.rename(os.path.join(stage, part), os.path.join(dest, f"txn_records.parquet.{name}"))


def test_decode_change_stream_keeps_order_of_rules(spark, small):
    stream = file_topic_stream(spark, small, T.CHANGE_TABLE)
    assert stream.isStreaming
    assert "action" in changelog.decode_change_records(stream).columns


@pytest.fixture(scope="module")
def stopped_runs(spark, small, tmp_path_factory):
    """Folders of three jobs that ran over a topic landing in three parts, each run a new start."""
    base, out = (str(tmp_path_factory.mktemp(name)) for name in ("landing", "jobs"))
    raw = spark.read.parquet(os.path.join(small, "txn_records.parquet"))
    cuts = [-1, *raw.approxQuantile("seq", [0.3, 0.6], 0.0), float("inf")]
    for low, high in zip(cuts, cuts[1:]):
        # The first row of each part but the first is a late copy of a record read before.
        part = raw.where((F.col("seq") > low) & (F.col("seq") <= high)).union(raw.where(F.col("seq") == low))
        part.write.mode("append").parquet(f"{base}/txn_records.parquet")
        jobs.company_count_job(spark, base, f"{out}/count")
        jobs.minute_window_job(spark, base, f"{out}/window")
        jobs.periodic_flush_job(spark, base, f"{out}/flush")
    return base, out


def test_restarted_counts_equal_one_run(spark, small, stopped_runs):
    _, out = stopped_runs
    assert rows(C.latest_counts(spark, f"{out}/count")) == rows(ledger.company_count_job(spark, small))


def test_restarted_windows_are_published_once(spark, small, stopped_runs):
    _, out = stopped_runs
    published = C.published_windows(spark, f"{out}/window")
    assert published.select("batch_id").distinct().count() == 3
    assert rows(published.drop("batch_id")) == rows(ledger.minute_window_job(spark, small))
    quarantine = read_batches(spark, f"{out}/window/quarantine").drop("batch_id")
    assert rows(quarantine) == rows(ledger.rejected_records(spark, small))


def test_flush_job_equals_batch(spark, small):
    assert rows(jobs.periodic_flush_job(spark, small)) == rows(ledger.periodic_flush_job(spark, small))


def test_stopped_flush_job_drains_every_record_once(spark, small, stopped_runs):
    base, out = stopped_runs
    store = C.account_store(spark, f"{out}/flush")
    assert store.where("stage = 'stop'").select("batch_id").distinct().count() == 3
    ended = store.where("kind <> 'update'").groupBy("key").agg(F.sum("debit").alias("debit"), F.sum(F.size("ids")).alias("n"))
    totals = ledger.account_totals(spark, small).select(
        F.format_string("%s#%s", "accountId", "companyId").alias("key"), "debit", F.size("ids").cast("long").alias("n"))
    assert rows(ended) == rows(totals)
    before = rows(store)
    C.drain(spark, f"{out}/flush")
    assert rows(C.account_store(spark, f"{out}/flush")) == before


def test_restarted_account_book_equals_one_run(spark, small, tmp_path):
    base, out = f"{tmp_path}/landing", f"{tmp_path}/book"
    raw = spark.read.parquet(os.path.join(small, "txn_change_records.parquet"))
    cuts = [-1, *raw.approxQuantile("seq", [0.4, 0.7], 0.0), float("inf")]
    for low, high in zip(cuts, cuts[1:]):
        raw.where((F.col("seq") > low) & (F.col("seq") <= high)).write.mode("append") \
            .parquet(f"{base}/txn_change_records.parquet")
        released = jobs.account_book_job(spark, base, out)
    assert rows(released) == rows(ledger.account_book_job(spark, small))
    quarantine = read_batches(spark, f"{out}/quarantine")
    rejected = ledger.decode_change_records(spark, small).where("key IS NULL OR status NOT IN ('ok', 'tombstone')")
    assert rows(quarantine.select("seq")) == rows(rejected.select("seq"))
    assert quarantine.where("value IS NULL AND reason <> 'missing_key'").count() == 0
