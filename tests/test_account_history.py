"""Balances by day, chains of holds, rolled-forward totals and movements against plain Python."""

import os
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pytest

import model
from ledgerflow.operators import published
from ledgerflow.plans import ledger


def replay(spark, base, table):
    raw = spark.read.parquet(os.path.join(base, f"{table}.parquet")).dropDuplicates(["seq"]).collect()
    times = {r.seq: round(r.ts.timestamp() * 1000) for r in raw}
    return model.replay_changes([(r.seq, times[r.seq], r.key, r.value) for r in raw]), times


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_balance_by_day(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    (_, updates, _, _), times = replay(spark, base, "txn_change_records")
    balances, clock = defaultdict(dict), 0
    for seq, account, (_, debit, credit) in sorted(updates, key=lambda u: u[0]):
        clock = max(clock, times[seq])
        balances[account][datetime.fromtimestamp(clock / 1000, timezone.utc).date()] = (debit, credit)
    days = sorted({day for by_day in balances.values() for day in by_day})
    want = {}
    for account, by_day in balances.items():
        changed = sorted(by_day)
        for day in days[days.index(changed[0]):]:
            want[(day, account)] = by_day[changed[bisect_right(changed, day) - 1]]
    got = ledger.account_balance_by_day(spark, base).collect()
    assert {(r.day, (r.companyId, r.accountId)): (r.debit, r.credit) for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chain_of_holds(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    (_, updates, releases, _), _ = replay(spark, base, "busy_change_records")
    seqs = defaultdict(list)
    for seq, account, _ in updates:
        seqs[account].append(seq)
    want, holds, taken = set(), Counter(), Counter()
    for release, account, (ids, debit, credit) in releases:
        first = taken[account]
        taken[account] = bisect_right(seqs[account], release)
        holds[account] += 1
        want.add((release, *account, debit, credit, len(ids), holds[account], seqs[account][first],
                  taken[account] - first))
    got = ledger.hot_account_throttle(spark, base).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roll_forward(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    want = {r.key: [r.debit or 0, r.credit or 0, 0, 0, r.ids or []]
            for r in ledger.latest_published_totals(spark, base).collect()}
    for r in ledger.account_totals(spark, base).collect():
        key = "#".join("null" if v is None else str(v) for v in (r.companyId, r.accountId))
        total = want.setdefault(key, [0, 0, 0, 0, []])
        want[key] = [*total[:2], r.debit, r.credit, total[4] + r.ids]
    got = ledger.roll_forward_account_totals(spark, base).collect()
    assert {r.key: [r.opening_debit, r.opening_credit, r.added_debit, r.added_credit, r.ids] for r in got} == want
    assert all(r.debit == r.opening_debit + r.added_debit and r.credit == r.opening_credit + r.added_credit for r in got)


def movements(versions):
    """``versions``: (seq, key, ids, debit, credit, status) in any order."""
    last, out = {}, {}
    for seq, key, ids, debit, credit, status in sorted(versions, key=lambda v: v[0]):
        if status in ("ok", "tombstone"):
            now = (Counter(ids or []), debit or 0, credit or 0)
            then = last.get(key, (Counter(), 0, 0))
            last[key] = now
            listed = [sorted((a - b).elements(), key=lambda i: (i is not None, i or 0))
                      for a, b in ((now[0], then[0]), (then[0], now[0]))]
            out[seq] = (key, *listed, now[1] - then[1], now[2] - then[2])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movements(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    decoded = ledger.decode_account_records(spark, base).select("seq", "key", "ids", "debit", "credit", "status").collect()
    got = ledger.published_total_movements(spark, base).collect()
    assert {r.seq: tuple(r)[1:] for r in got} == movements(decoded)


def test_movements_of_repeated_and_null_ids(spark):
    # Versions made up for the test: ids repeat, are null, leave and come back after a tombstone.
    one = Decimal(1)
    versions = [(1, "a", [5, 5, None], one, None, "ok"), (2, "a", [None, None, 5], one, one, "ok"),
                (3, "a", None, None, None, "tombstone"), (4, "a", [9], None, None, "malformed"),
                (5, "a", [7, 5], 3 * one, one, "ok"), (6, "a", [5, 7], 3 * one, one, "ok"), (7, "A", None, one, one, "ok")]
    frame = spark.createDataFrame(
        versions, "seq long, key string, ids array<bigint>, debit decimal(38,6), credit decimal(38,6), status string")
    got = {r.seq: tuple(r)[1:] for r in published.published_movements(frame).collect()}
    assert got == movements(versions)
    assert got[2][1:3] == ([None], [5]) and got[6][1:3] == ([], [])
