"""Corrections of published totals, ways of treating broken payloads, and output topics."""

import os
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import model
from ledgerflow.plans import jobs, ledger
from ledgerflow.sources import topics as T
from ledgerflow.streaming.tables import read_batches

FOLDERS = ["sf0.01", "odd"]


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def ms(value):
    return round(value.timestamp() * 1000)


def raw_rows(spark, base, table):
    found = spark.read.parquet(f"{base}/{table}.parquet").dropDuplicates(["seq"]).collect()
    return [(r.seq, ms(r.ts), r.key, r.value) for r in found]


@pytest.mark.parametrize("folder", FOLDERS)
def test_restated_windows(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    records = [(seq, ts, value) for seq, ts, _, value in raw_rows(spark, base, T.TXN_TABLE)]
    replay, right = model.replay_transactions(records), {}
    for seq, ts, value in sorted(records):
        status, i, c, a, d, cr = model.decode(value)
        if status == "ok":
            late, ids, deb, cre = right.get((ts - ts % 60_000, c, a), (0, [], 0, 0))
            right[(ts - ts % 60_000, c, a)] = late + (seq in replay["late"]), ids + [i], deb + d, cre + cr
    want = {k: (late, *replay["closed"].get(k, (0, None, None))[1:], ids, deb, cre)
            for k, (late, ids, deb, cre) in right.items() if late}
    got = {(ms(r.window_start), r.companyId, r.accountId): tuple(r)[3:] for r in ledger.restate_late_windows(spark, base).collect()}
    assert got == want and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_reversals_are_written_once(spark, data_dir, tmp_path, folder):
    raw = spark.read.parquet(f"{data_dir}/{folder}/{T.TXN_TABLE}.parquet")
    middle = raw.approxQuantile("seq", [0.5], 0.0)[0]
    for part in (raw.where(F.col("seq") <= middle), raw.where(F.col("seq") > middle)):
        part.write.mode("append").parquet(f"{tmp_path}/{T.TXN_TABLE}.parquet")
        found = jobs.reverse_resends(spark, str(tmp_path), f"{tmp_path}/out")
    first, want = {}, []
    for seq, _, _, value in sorted(raw_rows(spark, tmp_path, T.TXN_TABLE)):
        status, *content = model.decode(value)
        if status == "ok" and content[0] is not None:
            start = first.setdefault(tuple(content), seq)
            if start < seq:
                want.append((seq, start, *content[:3], -content[3], -content[4]))
    assert sorted(map(tuple, found.collect())) == want and want
    again = jobs.reverse_resends(spark, str(tmp_path), f"{tmp_path}/out")
    assert again.count() == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_adjustments_of_closed_days(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    times = {seq: ts for seq, ts, _, _ in raw_rows(spark, base, T.CHANGE_TABLE)}
    deltas, clock, booked, want = ledger.changelog_deltas(spark, base).collect(), 0, {}, defaultdict(lambda: [set(), 0, 0])
    for r in sorted(deltas, key=lambda r: r.seq):
        clock = max(clock, times[r.seq])
        day = clock // 86_400_000
        if day > booked.setdefault(r.key, day):
            found = want[booked[r.key], day, r.companyId, r.accountId]
            found[0].add(r.seq)
            found[1] += r.sign * r.debit
            found[2] += r.sign * r.credit
    day = [F.unix_date(c).alias(c) for c in ("booked_day", "adjusted_day")]
    got = ledger.closed_day_adjustments(spark, base).select(*day, "companyId", "accountId", "changes", "debit_change", "credit_change")
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()} == {k: (len(s), d, c) for k, (s, d, c) in want.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_ways_of_treating_broken_payloads(spark, data_dir, tmp_path, folder):
    base = os.path.join(data_dir, folder)
    records = raw_rows(spark, base, T.CHANGE_TABLE)
    got = defaultdict(dict)
    for r in jobs.account_book_error_modes(spark, base, str(tmp_path)).collect():
        got[r.mode][r.seq, (r.companyId, r.accountId)] = r.debit, r.credit, r.live_ids
    for mode in ("delete", "quarantine", "fail"):
        updates = model.replay_changes(records, on_broken=mode)[1]
        assert got[mode] == {(seq, account): (d, c, len(ids)) for seq, account, (ids, d, c) in updates}, mode
    broken = {seq: value for seq, _, _, value in records if model.decode(value)[0] in ("malformed", "unknown_field")}
    assert {r.seq: r.value for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == broken
    assert [r.seq for r in spark.read.parquet(f"{tmp_path}/stopped_at").collect()] == [min(broken)]


def test_job_stops_at_a_broken_payload_and_goes_on(spark, tmp_path):
    # Changes made up for the test: the third one can't be read.
    value = '{"id":%d,"companyId":1,"accountId":2,"debit":%d,"credit":0}'
    made = [(1, 0, "a", value % (1, 5)), (2, 100, "b", value % (2, 7)), (3, 200, "a", "{broken"), (4, 300, "c", value % (3, 1)), (5, 400, "c", None)]
    spark.createDataFrame(made, "seq long, t long, key string, value string").select(
        "seq", F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.timestamp_seconds("t").alias("ts"), "key", "value") \
        .write.parquet(f"{tmp_path}/{T.CHANGE_TABLE}.parquet")
    with pytest.raises(StreamingQueryException, match="malformed payload at partition 0, offset 3"):
        jobs.account_book_job(spark, str(tmp_path), f"{tmp_path}/out", on_broken="fail")
    before = read_batches(spark, f"{tmp_path}/out/account_totals").collect()
    assert [(r.release_seq, r.value.count("debit")) for r in before] == [(2, 1)]
    after = jobs.account_book_job(spark, str(tmp_path), f"{tmp_path}/out", on_broken="quarantine")
    ids = F.from_json("value", "ids array<long>")["ids"]
    assert sorted(tuple(r) for r in after.select("release_seq", ids).collect()) == [(2, [1, 2]), (5, [1, 2])]


def test_windows_wait_for_slow_partitions(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/{T.TXN_TABLE}.parquet")
    partitions = [r[0] for r in raw.select("partition").distinct().collect()]
    ahead = (F.col("partition") != partitions[0]) | (F.col("seq") <= raw.approxQuantile("seq", [0.3], 0.0)[0])
    raw.where(ahead).write.parquet(f"{tmp_path}/{T.TXN_TABLE}.parquet")
    first = jobs.minute_window_job(spark, str(tmp_path), f"{tmp_path}/out", partitions).count()
    raw.where(~ahead).write.mode("append").parquet(f"{tmp_path}/{T.TXN_TABLE}.parquet")
    found = jobs.minute_window_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert rows(found) == rows(ledger.minute_window_job(spark, small)) and 0 < first < found.count() / 2
    quarantine = read_batches(spark, f"{tmp_path}/out/quarantine").drop("batch_id")
    assert rows(quarantine) == rows(ledger.rejected_records(spark, small))


def test_results_enter_their_topics_once(spark, small, tmp_path):
    found = jobs.publish_to_topics(spark, small, str(tmp_path))
    once = rows(found)
    assert rows(jobs.publish_to_topics(spark, small, str(tmp_path))) == once
    for topic, batch in {"company-count": ledger.company_count_job, "aggregated-account": ledger.minute_window_job,
                         "corrected-account": ledger.account_book_job}.items():
        assert rows(found.where(F.col("topic") == topic).select("key", "value")) == rows(batch(spark, small).select("key", "value"))
    ends = found.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset") + 1 - F.count("*"), F.count_distinct("offset") - F.count("*"))
    assert {tuple(r)[2:] for r in ends.collect()} == {(0, 0, 0)}
    # A published topic is read like any other.
    assert T.read_raw(spark, f"{tmp_path}/topics/corrected-account.parquet").groupBy("seq").count().where("count > 1").isEmpty()
