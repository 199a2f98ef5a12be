"""Keyed changes: live table, retractions, corrected totals and throttling."""

from decimal import Decimal

import pytest

from conftest import at
from ledgerflow.operators import changelog, ordering


def payload(i, c, a, d, cr):
    return f'{{"id":{i},"companyId":{c},"accountId":{a},"debit":{d},"credit":{cr}}}'


# Made up for the test.  seq, t, key, value: inserts, an update, a move, a null
# key, bad JSON that deletes, a tombstone for an absent key, a value held at the end.
CORRECTIONS = [
    (1, 0, "a", payload(1, 1, 10, "100.00", 0)), (2, 10, "b", payload(2, 1, 10, 0, "30.00")),
    (3, 20, "a", payload(1, 1, 10, "120.00", 0)), (4, 30, "c", payload(3, 2, 20, "5.00", 0)),
    (5, 40, None, payload(4, 1, 10, "1.00", 0)), (6, 60, "d", payload(5, 3, 30, "1.00", 0)),
    (7, 70, "b", payload(2, 1, 11, 0, "30.00")), (8, 80, "c", '{"id":'),
    (9, 85, "z", "null"), (10, 130, "e", payload(6, 3, 30, "2.00", 0)),
    (11, 140, "f", payload(7, 3, 30, "4.00", 0)),
]


def raw_frame(spark, rows):
    return spark.createDataFrame([(s, 0, s, at(t), k, v) for s, t, k, v in rows],
                                 "seq long, partition int, offset long, ts timestamp, "
                                 "key string, value string")


@pytest.fixture(scope="module")
def changes(spark):
    return changelog.decode_change_records(raw_frame(spark, CORRECTIONS))


def test_live_table(changes):
    assert sorted(r.key for r in changelog.latest_by_key(changes).collect()) == \
        ["a", "b", "d", "e", "f"]


def test_deltas(changes):
    d = changelog.changelog_deltas(changes).collect()
    assert sum(1 for r in d if r.sign > 0) == 8 and sum(1 for r in d if r.sign < 0) == 3


def test_corrected_totals(changes):
    got = {(r.companyId, r.accountId): (r.ids, r.debit, r.credit) for r in
           changelog.corrected_account_totals(changelog.changelog_deltas(changes)).collect()}
    assert got == {(1, 10): ([1], Decimal(120), Decimal(0)), (1, 11): ([2], 0, Decimal(30)),
                   (2, 20): ([], 0, 0), (3, 30): ([5, 6, 7], Decimal(7), 0)}


def test_first_equal_id_is_removed(spark):
    # Made up for the test: one id under two keys in one account, then one deleted.
    rows = [(1, 0, "a", payload(7, 1, 10, 1, 0)), (2, 1, "b", payload(8, 1, 10, 2, 0)),
            (3, 2, "c", payload(7, 1, 10, 4, 0)), (4, 3, "c", "null")]
    ch = changelog.decode_change_records(raw_frame(spark, rows))
    r = changelog.corrected_account_totals(changelog.changelog_deltas(ch)).first()
    assert r.ids == [8, 7] and r.debit == 3


@pytest.mark.parametrize("blocks", [2, 3, 5])
def test_updates_do_not_depend_on_blocks(changes, blocks):
    deltas = changelog.changelog_deltas(changes, with_ts=True)
    one = changelog.account_total_updates(deltas).collect()
    splits = ordering.seq_splits(deltas, blocks=blocks)
    many = changelog.account_total_updates(deltas, splits).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, many))


def test_key_history(changes):
    h = {r.seq: (r.change, r.version) for r in changelog.key_history(changes).collect()}
    assert h[1] == ("insert", 1) and h[3] == ("update", 2) and h[7] == ("move", 2)
    assert h[8] == ("delete", 2) and h[9] == ("noop", 1) and 5 not in h
