"""Queries over the sample tables against brute-force models and expected-result SQL."""

import os
from datetime import timezone

import duckdb
from pyspark.sql import functions as F
import pytest

import model
from ledgerflow.plans import ledger, oracle

TABLES = ("txn_records", "txn_change_records", "account_total_records", "offset_commits")


@pytest.fixture(scope="module")
def raw_rows(spark, small):
    rows = spark.read.parquet(os.path.join(small, "txn_records.parquet")).collect()
    return {r.seq: r for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoder_matches_model(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    raw_rows = {r.seq: r for r in
                spark.read.parquet(os.path.join(base, "txn_records.parquet")).collect()}
    got = {r.seq: r for r in ledger.decode_transactions(spark, base).collect()}
    assert set(got) == set(raw_rows)
    mismatches = []
    for seq, raw in raw_rows.items():
        want = model.decode(raw.value)
        r = got[seq]
        have = (r.status, r.id, r.companyId, r.accountId, r.debit, r.credit)
        if have != want:
            mismatches.append((raw.value, have, want))
    assert mismatches == []


def test_change_actions_match_model(spark, small):
    raw = spark.read.parquet(os.path.join(small, "txn_change_records.parquet")).collect()
    got = {r.seq: r for r in ledger.decode_change_records(spark, small).collect()}
    for r in raw:
        status = model.decode(r.value)[0]
        want = ("ignore" if r.key is None else
                "delete" if status in ("tombstone", "malformed", "unknown_field") else
                "reject" if status in ("amount_out_of_range", "missing_amount") else "upsert")
        assert (got[r.seq].status, got[r.seq].action) == (status, want)


def test_account_totals_match_model(spark, small, raw_rows):
    want = {}
    for seq in sorted(raw_rows):
        status, i, c, a, d, cr = model.decode(raw_rows[seq].value)
        if status == "ok":
            ids, deb, cre = want.setdefault((c, a), ([], 0, 0))
            ids.append(i)
            want[(c, a)] = (ids, deb + d, cre + cr)
    got = {(r.companyId, r.accountId): (r.ids, r.debit, r.credit)
           for r in ledger.account_totals(spark, small).collect()}
    assert got == want


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(small, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(rows):
    def cell(v):
        if hasattr(v, "timestamp"):
            return round(v.timestamp() * 1000)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name, sql", [
    ("read_topic_records", oracle.READ_TOPIC_RECORDS),
    ("raw_audit_job", oracle.RAW_AUDIT),
    ("partition_offset_gaps", oracle.PARTITION_OFFSET_GAPS),
    ("resume_points", oracle.RESUME_POINTS),
    ("consumer_lag", oracle.CONSUMER_LAG),
    ("records_after_commits", oracle.RECORDS_AFTER_COMMITS),
    ("compact_change_topic", oracle.COMPACT_CHANGE_TOPIC),
])
def test_matches_expected_sql(spark, small, duck, name, sql):
    df = getattr(ledger, name)(spark, small)
    want = duck.execute(sql).fetchall()
    assert _norm(df.collect()) == _norm(want)


@pytest.fixture(scope="module")
def replay(spark, small):
    raw = spark.read.parquet(os.path.join(small, "txn_change_records.parquet")) \
        .dropDuplicates(["seq"]).collect()
    recs = [(r.seq, round(r.ts.timestamp() * 1000), r.key, r.value) for r in raw]
    return model.replay_changes(recs)


def test_corrected_totals_match_replay(spark, small, replay):
    accounts = replay[0]
    got = {(r.companyId, r.accountId): (r.ids, r.debit, r.credit)
           for r in ledger.corrected_account_totals(spark, small).collect()}
    assert got == {k: (v[0], v[1], v[2]) for k, v in accounts.items()}


def test_account_updates_match_replay(spark, small, replay):
    updates = replay[1]
    got = sorted(((r.seq, (r.companyId, r.accountId), (r.ids, r.debit, r.credit))
                  for r in ledger.account_total_updates(spark, small).collect()), key=repr)
    assert got == sorted(updates, key=repr)


def test_throttle_matches_replay(spark, small, replay):
    releases = replay[2]
    got = sorted(((r.release_seq, (r.companyId, r.accountId), (r.ids, r.debit, r.credit))
                  for r in ledger.throttled_account_updates(spark, small).collect()), key=repr)
    assert got == sorted(releases, key=repr)


def test_key_history_matches_replay(spark, small, replay):
    history = replay[3]
    got = {r.seq: (r.change, r.version) for r in ledger.key_history(spark, small).collect()}
    assert got == history


def ms(value):
    return round(value.timestamp() * 1000)


@pytest.fixture(scope="module")
def txn_replay(spark, small):
    raw = spark.read.parquet(os.path.join(small, "txn_records.parquet")) \
        .dropDuplicates(["seq"]).collect()
    return model.replay_transactions([(r.seq, ms(r.ts), r.value) for r in raw])


def test_stream_time_matches_replay(spark, small, txn_replay):
    got = {r.seq: ms(r.clock) for r in ledger.stream_time(spark, small).collect()}
    assert got == txn_replay["clocks"]


def test_window_job_matches_replay(spark, small, txn_replay):
    late = {r.seq: r.late_by_ms for r in ledger.late_dropped_records(spark, small).collect()}
    assert late == txn_replay["late"]
    still_open = {(ms(r.window_start), r.companyId, r.accountId): (r.ids, r.debit, r.credit)
                  for r in ledger.open_windows(spark, small).collect()}
    assert still_open == txn_replay["open"]
    published = ledger.minute_window_job(spark, small)
    decoded = published.select("key", "window_start", F.from_json(
        "value", "ids array<bigint>, companyId bigint, accountId bigint, "
                 "debit decimal(38,6), credit decimal(38,6)").alias("v")).collect()
    got = {(ms(r.window_start), r.v.companyId, r.v.accountId): (r.v.ids, r.v.debit, r.v.credit)
           for r in decoded}
    assert got == txn_replay["closed"]


def test_flush_job_matches_replay(spark, small, txn_replay):
    rows = ledger.periodic_flush_job(spark, small).collect()
    flushes = {(ms(r.at), r.key): (r.ids, r.debit, r.credit) for r in rows if r.kind == "flush"}
    drains = {r.key: (r.ids, r.debit, r.credit) for r in rows if r.kind == "drain"}
    updates = {r.seq: (r.key, (r.ids, r.debit, r.credit)) for r in rows if r.kind == "update"}
    assert flushes == txn_replay["flushes"]
    assert drains == txn_replay["drains"]
    assert updates == txn_replay["updates"]


def test_running_totals_end_in_account_totals(spark, small):
    last = {}
    for r in sorted(ledger.running_account_totals(spark, small).collect(), key=lambda r: r.seq):
        last[(r.companyId, r.accountId)] = (r.ids, r.debit, r.credit)
    totals = {(r.companyId, r.accountId): (r.ids, r.debit, r.credit)
              for r in ledger.account_totals(spark, small).collect()}
    assert last == totals
    counts = {}
    for r in sorted(ledger.running_company_count(spark, small).collect(), key=lambda r: r.seq):
        counts[r.companyId] = counts.get(r.companyId, 0) + 1
        assert r["count"] == counts[r.companyId]


@pytest.fixture(scope="module")
def ok_model(raw_rows):
    rows = []
    for seq in sorted(raw_rows):
        status, i, c, a, d, cr = model.decode(raw_rows[seq].value)
        if status == "ok":
            rows.append((seq, i, c, a, d, cr))
    return rows


def test_company_totals_match_model(spark, small, ok_model):
    want = {}
    for _, _, c, a, d, cr in ok_model:
        accounts, n, deb, cre = want.get(c, (set(), 0, 0, 0))
        want[c] = (accounts | {a}, n + 1, deb + d, cre + cr)
    got = {r.companyId: (r.accounts, r.records, r.debit, r.credit)
           for r in ledger.company_totals(spark, small).collect()}
    assert got == {c: (len(v[0]), v[1], v[2], v[3]) for c, v in want.items()}


def test_heavy_and_largest_accounts_match_model(spark, small, ok_model):
    per = {}
    for _, _, c, a, d, cr in ok_model:
        n, deb, cre = per.get((c, a), (0, 0, 0))
        per[(c, a)] = (n + 1, deb + d, cre + cr)
    total = len(ok_model)
    heavy = {(r.companyId, r.accountId): r.records_estimate
             for r in ledger.heavy_accounts(spark, small).collect()}
    for acct, (n, _, _) in per.items():
        if n >= 0.01 * total:
            assert acct in heavy
        if n < 0.005 * total:
            assert acct not in heavy
    for acct, est in heavy.items():
        assert abs(est - per[acct][0]) <= 0.001 * total

    def nulls_first(v):
        return (v is not None, v if v is not None else 0)

    order = sorted(per.items(), key=lambda kv: (-kv[1][1], -kv[1][2], nulls_first(kv[0][0]),
                                                nulls_first(kv[0][1])))
    want = [(i + 1, c, a, n, d, cr) for i, ((c, a), (n, d, cr)) in enumerate(order[:100])]
    got = [(r["rank"], r.companyId, r.accountId, r.records, r.debit, r.credit)
           for r in ledger.largest_accounts(spark, small).orderBy("rank").collect()]
    assert got == want


def test_repeated_ids_and_status_summary_match_model(spark, small, raw_rows, ok_model):
    by_id = {}
    for seq, i, c, a, d, cr in ok_model:
        if i is not None:
            by_id.setdefault(i, []).append((seq, (c, a, d, cr)))
    want = {i: (len(v), min(s for s, _ in v), max(s for s, _ in v), len({p for _, p in v}) == 1)
            for i, v in by_id.items() if len(v) >= 2}
    got = {r.id: (r.records, r.first_seq, r.last_seq, r.same_payload)
           for r in ledger.repeated_payload_ids(spark, small).collect()}
    assert got == want
    summary = {}
    for seq, raw in raw_rows.items():
        day = raw.ts.astimezone(timezone.utc).date()
        k = (raw.partition, day, model.decode(raw.value)[0])
        n, lo, hi = summary.get(k, (0, seq, seq))
        summary[k] = (n + 1, min(lo, seq), max(hi, seq))
    got = {(r.partition, r.day, r.status): (r.records, r.first_seq, r.last_seq)
           for r in ledger.decode_status_summary(spark, small).collect()}
    assert got == summary


def test_daily_and_hourly_match_model(spark, small, raw_rows):
    daily, hourly = {}, {}
    for seq in sorted(raw_rows):
        raw = raw_rows[seq]
        status, _, c, a, d, cr = model.decode(raw.value)
        at = raw.ts.astimezone(timezone.utc)
        if status == "ok":
            n, deb, cre = daily.get((at.date(), c, a), (0, 0, 0))
            daily[(at.date(), c, a)] = (n + 1, deb + d, cre + cr)
        if status in ("ok", "missing_amount", "amount_out_of_range") and c is not None:
            hour = at.replace(minute=0, second=0, microsecond=0)
            hourly[(hour, c)] = hourly.get((hour, c), 0) + 1
    got = {(r.day, r.companyId, r.accountId): (r.records, r.debit, r.credit)
           for r in ledger.daily_account_totals(spark, small).collect()}
    assert got == daily
    got = {(r.hour.astimezone(timezone.utc), r.companyId): r.records
           for r in ledger.hourly_company_counts(spark, small).collect()}
    assert got == hourly
