"""Keys, published transactions and reports against plain Python over the sample tables."""

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import model
from ledgerflow.operators import records, sketches
from ledgerflow.plans import jobs, ledger

COUNTED = ("ok", "missing_amount", "amount_out_of_range")


def text(value):
    return "null" if value is None else str(value)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def decoded(spark, base, table):
    """seq -> (key, status, id, companyId, accountId, debit, credit)."""
    rows = spark.read.parquet(f"{base}/{table}.parquet").select("seq", "key", "value").collect()
    return {r.seq: (r.key, *model.decode(r.value)) for r in rows}


@pytest.fixture(scope="module")
def transactions(spark, base):
    return decoded(spark, base, "txn_records")


def test_keys(spark, base, transactions):
    accounts = {s: (f"{text(r[3])}#{text(r[4])}", f"{text(r[4])}#{text(r[3])}") for s, r in transactions.items() if r[1] == "ok"}
    found = ledger.key_by_account(spark, base).collect()
    assert {r.seq: (r.account_key, r.flush_key) for r in found} == accounts and len(found) == len(accounts)
    companies = {s: str(r[3]) for s, r in transactions.items() if r[1] in COUNTED and r[3] is not None}
    found = ledger.key_by_company(spark, base).collect()
    assert {r.seq: r.company_key for r in found} == companies and len(found) == len(companies)


def test_published_transactions_are_read_back_unchanged(spark, base, transactions):
    again = records.with_decoded(ledger.encode_transactions(spark, base)).collect()
    assert {r.seq: (r.key, r.status, r.id, r.companyId, r.accountId, r.debit, r.credit) for r in again} == {
        s: r for s, r in transactions.items() if r[1] == "ok"}


def test_totals_without_ids(spark, base, transactions):
    want = defaultdict(lambda: [0, set(), 0, 0])
    for _, status, i, c, a, debit, credit in transactions.values():
        if status == "ok":
            found = want[c, a]
            found[0] += 1
            found[1] |= {i} - {None}
            found[2] += debit
            found[3] += credit
    got = {(r.companyId, r.accountId): (r.records, r.distinct_ids, r.debit, r.credit) for r in ledger.account_totals_without_ids(spark, base).collect()}
    assert got == {k: (n, len(ids), d, c) for k, (n, ids, d, c) in want.items()}


def test_quantiles_are_debits_near_their_rank(spark, base, transactions):
    debits = defaultdict(list)
    for _, status, _, company, _, debit, _ in transactions.values():
        if status == "ok" and debit > 0:
            debits[company].append(debit)
    found = ledger.amount_quantiles_by_company(spark, base).collect()
    assert {r.companyId: r.n for r in found} == {c: len(v) for c, v in debits.items()}
    for r in found:
        own = sorted(debits[r.companyId])
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = own.index(value), len(own) - own[::-1].index(value)
            assert low - 1 - len(own) / 100 <= share * len(own) <= high + 1 + len(own) / 100


def test_quantiles_keep_every_digit(spark):
    debit = Decimal("12345678901234567.89")
    one = spark.createDataFrame([(None, debit), (7, Decimal(1))], "companyId long, debit decimal(28,6)")
    found = {r.companyId: {r.p50, r.p90, r.p99} for r in sketches.amount_quantiles_by_company(one).collect()}
    assert found == {None: {debit}, 7: {Decimal(1)}}


def test_reports_on_changes(spark, base):
    live, last, moves = {}, {}, set()
    for seq, (key, status, *value) in sorted(decoded(spark, base, "txn_change_records").items()):
        if key is None or status in ("missing_amount", "amount_out_of_range"):
            continue
        old, new = live.pop(key, None), tuple(value) if status == "ok" else None
        if new:
            live[key] = new
        for touched in filter(None, (old, new)):
            last[touched[1:3]] = seq
        if old and new and old[1:3] != new[1:3]:
            moves.add((key, seq, *old[1:3], *new[1:3]))
    found = ledger.moved_transactions(spark, base).select("key", "seq", "from_company", "from_account", "to_company", "to_account")
    assert {tuple(r) for r in found.collect()} == moves
    held = {v[1:3] for v in live.values()}
    assert {tuple(r) for r in ledger.emptied_accounts(spark, base).collect()} == {(*a, seq) for a, seq in last.items() if a not in held}
    keys = Counter(v[0] for v in live.values() if v[0] is not None)
    want = {(i, n, len({v[1:3] for v in live.values() if v[0] == i})) for i, n in keys.items() if n > 1}
    assert {tuple(r) for r in ledger.ids_under_many_keys(spark, base).select("id", "live_keys", "accounts").collect()} == want


def test_account_store_is_the_same_after_a_second_run(spark, base, tmp_path):
    first, second = (sorted(map(repr, jobs.upsert_account_store(spark, base, str(tmp_path)).collect())) for _ in range(2))
    assert first == second and len(os.listdir(tmp_path)) == 1
