"""Jobs that land exports in any order, keep keyed state, or follow the clock on the wall."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.keys import flush_key
from ledgerflow.plans import jobs, ledger
from ledgerflow.sources import topics as T
from ledgerflow.streaming import carried as C
from ledgerflow.streaming import keyed as K
from ledgerflow.streaming import positions
from ledgerflow.streaming.sources import file_topic_stream
from ledgerflow.streaming.tables import read_batches, run_to_end


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def runs(df):
    return sorted(tuple(r) for r in df.select(*positions.RUN, "new_records").collect())


@pytest.fixture
def halves(spark, small):
    """A function that lands the later half of a topic first, then the whole topic, calling a job after each."""
    def land(table, folder, job):
        raw = spark.read.parquet(os.path.join(small, f"{table}.parquet"))
        middle = raw.approxQuantile("seq", [0.5], 0.0)[0]
        for part in (raw.where(F.col("seq") > middle), raw):
            part.write.mode("append").parquet(f"{folder}/{table}.parquet")
            out = job(spark, str(folder), f"{folder}/out")
        return out, middle
    return land


def test_runs_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(positions, "SPAN", 4)
    offsets = [(0, o) for o in (0, 1, 2, 3, 4, 5, 9, 9, 11)] + [(1, 7), (1, 8)]
    found = positions.offset_runs(spark.createDataFrame(offsets, "partition int, offset long"))
    assert runs(found) == [(0, 0, 5, 6), (0, 9, 9, 1), (0, 11, 11, 1), (1, 7, 8, 2)]
    more = spark.createDataFrame([(p, o) for p in (0, 1, 2) for o in range(13)], "partition int, offset long")
    left = {tuple(r) for r in positions.outside(more, found).collect()}
    assert left == {(p, o) for p in (0, 1, 2) for o in range(13)} - set(offsets)
    assert positions.outside(more, found.limit(0)).count() == 39


def test_counts_need_no_order(spark, small, tmp_path, halves):
    found, _ = halves(T.TXN_TABLE, tmp_path, jobs.company_count_job)
    assert rows(found) == rows(ledger.company_count_job(spark, small))
    landed = read_batches(spark, f"{tmp_path}/out/offsets").groupBy().agg(F.sum("new_records")).first()[0]
    assert landed == ledger.read_topic_records(spark, small).count()


def test_ingest_and_audit_land_every_record_once(spark, small, tmp_path, halves):
    found, _ = halves(T.TXN_TABLE, tmp_path / "ingest", jobs.ingest_transactions_job)
    assert rows(found.select("seq")) == rows(ledger._ok(spark, small, ["seq"]))
    found, _ = halves(T.TXN_TABLE, tmp_path / "audit", jobs.raw_audit_job)
    assert rows(found) == rows(ledger.raw_audit_job(spark, small))


def test_ordered_jobs_quarantine_what_comes_too_late(spark, small, tmp_path, halves):
    _, middle = halves(T.TXN_TABLE, tmp_path, jobs.minute_window_job)
    late = read_batches(spark, f"{tmp_path}/out/quarantine").where("reason = 'out_of_order'").select("seq")
    assert rows(late) == rows(ledger.read_topic_records(spark, small).where(F.col("seq") <= middle).select("seq"))


def test_delta_stream_goes_on_after_a_restart(spark, small, tmp_path):
    raw = spark.read.parquet(os.path.join(small, f"{T.CHANGE_TABLE}.parquet"))
    middle = raw.approxQuantile("seq", [0.5], 0.0)[0]
    for part in (raw.where(F.col("seq") <= middle), raw):  # the second export repeats the first
        part.write.mode("append").parquet(f"{tmp_path}/{T.CHANGE_TABLE}.parquet")
        found = jobs.changelog_delta_stream(spark, str(tmp_path), f"{tmp_path}/out")
    assert rows(found.drop("ts")) == rows(ledger.changelog_deltas(spark, small))


def test_flush_by_the_wall_clock_without_new_records(spark, small, tmp_path):
    found = jobs.idle_topic_flush(spark, small, str(tmp_path), interval_ms=2_000)
    assert rows(found.drop("flushes")) == rows(
        ledger.account_totals(spark, small).select(flush_key().alias("key"), "ids", "debit", "credit"))
    assert found.where("flushes < 1 OR flushes > size(ids)").count() == 0
    # Started again over a silent topic, the job has nothing to flush.
    before = K.flushes(spark, str(tmp_path)).count()
    jobs.idle_topic_flush(spark, small, str(tmp_path), interval_ms=2_000)
    assert K.flushes(spark, str(tmp_path)).count() == before


def test_count_job_takes_over_saved_offsets(spark, tmp_path):
    # Records and commits made up for the test: partition 0 was read up to offset 2, partition 1 never.
    value = '{"id":%d,"companyId":%d,"accountId":2,"debit":1,"credit":0}'
    made = [(i, i % 2, i // 2, None, value % (i, 7 + i % 4 // 2)) for i in range(12)] + [(12, 0, 6, None, "broken")]
    spark.createDataFrame(made, "seq long, partition int, offset long, key string, value string") \
        .withColumn("ts", F.lit("2024-01-01").cast("timestamp")).write.parquet(f"{tmp_path}/{T.TXN_TABLE}.parquet")
    spark.createDataFrame([("balance-counter", "ledger.txn", 0, 2, None)],
                          "group_id string, topic string, partition int, committed_offset long, member_id string") \
        .withColumn("commit_ts", F.lit("2024-01-01").cast("timestamp")).write.parquet(f"{tmp_path}/{T.COMMITS_TABLE}.parquet")
    found = jobs.take_over_count_job(spark, str(tmp_path), f"{tmp_path}/out")
    # Partition 0 holds the even seqs: companies 7, 8, 7, 8, 7, 8.
    assert sorted(tuple(r) for r in found.select("key", "carried", "added", "count").collect()) == [("7", 1, 2, 3), ("8", 1, 2, 3)]
    quarantine = read_batches(spark, f"{tmp_path}/out/quarantine").select("seq", "value", "reason").collect()
    assert [tuple(r) for r in quarantine] == [(12, "broken", "malformed")]


def test_all_offsets_saved_gives_the_counts_of_the_whole_topic(spark, small, tmp_path):
    stream = file_topic_stream(spark, small, T.TXN_TABLE)
    none = spark.createDataFrame([], "companyId long, count long"), spark.createDataFrame([], "partition int, first_offset long, last_offset long")
    C.take_over_count(str(tmp_path), *none)
    run_to_end(C.start_count(stream, str(tmp_path), f"{tmp_path}/_checkpoint"))
    assert rows(C.latest_counts(spark, str(tmp_path))) == rows(ledger.company_count_job(spark, small))
