"""Keyed change records: the live table, retractions and corrected totals.

Each record of the change topic replaces its key's previous value; a null value
or the text ``null`` deletes the key.  An undecodable payload also deletes (it
is read as a null value); a payload with a bad or missing amount is rejected and
leaves the key as it was; a null key is ignored.  Keys compare byte for byte.

Totals follow the changes by retraction and addition: a change retracts the
key's old value from its account (sign -1) and adds the new one (sign +1), so
updates, moves between accounts and deletes all keep totals exact.  Removing a
retracted id takes out the *first* equal id of the account's list, so an
updated id moves to the end.  Over a whole history that rule equals: for each
account and id with r retractions, drop the r earliest additions.

Per-key windows are bounded by the number of versions of one key; per-account
folds are expressed as aggregates (sums are partially aggregated).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.timeutil import utc_day
from ledgerflow.operators import ordering
from ledgerflow.operators.id_lists import with_ids
from ledgerflow.operators.records import with_decoded
from ledgerflow.operators.totals import ACCOUNT, ordered_ids

UPSERT, DELETE, REJECT, IGNORE = "upsert", "delete", "reject", "ignore"
#: Statuses of payloads that can't be read, and what they may do: delete their key, leave it, or stop the job.
BROKEN = (S.MALFORMED, S.UNKNOWN_FIELD)
ON_BROKEN = ("delete", "quarantine", "fail")
VALUE = ["id", "companyId", "accountId", "debit", "credit"]


def decode_change_records(raw: DataFrame) -> DataFrame:
    """Typed change records with status and the action they take on their key, each once."""
    return with_actions(raw).dropDuplicates(["seq"])


def with_actions(raw: DataFrame) -> DataFrame:
    """Raw change records plus typed fields, ``status`` and ``action`` (copies not removed)."""
    d = with_decoded(raw)
    action = (F.when(F.col("key").isNull(), IGNORE)
              .when(F.col("status").isin(S.TOMBSTONE, S.MALFORMED, S.UNKNOWN_FIELD), DELETE)
              .when(F.col("status").isin(S.OUT_OF_RANGE, S.MISSING_AMOUNT), REJECT)
              .otherwise(UPSERT))
    return d.select("seq", "ts", "key", *VALUE, "status", action.alias("action"),
                    "partition", "offset", "value")


def keep_broken_keys(changes: DataFrame) -> DataFrame:
    """``changes`` in which a broken payload leaves its key as it was."""
    broken = F.col("status").isin(*BROKEN) & (F.col("action") == DELETE)
    return changes.withColumn("action", F.when(broken, REJECT).otherwise(F.col("action")))


def first_broken(changes: DataFrame) -> DataFrame:
    """Position and status of the first broken change, even one without a key; no row if none is."""
    at = F.min(F.struct("seq", "partition", "offset", F.col("status").alias("reason"))).alias("at")
    return changes.where(F.col("status").isin(*BROKEN)).agg(at).where("at IS NOT NULL").select("at.*")


def effective_changes(changes: DataFrame) -> DataFrame:
    """Upserts and deletes only: the records that change their key."""
    return changes.where(F.col("action").isin(UPSERT, DELETE))


def latest_by_key(changes: DataFrame) -> DataFrame:
    """The live table: per key, the last effective change, if it is an upsert."""
    eff = effective_changes(changes)
    last = eff.groupBy("key").agg(F.max_by(F.struct("seq", "action", *VALUE), "seq").alias("l"))
    return last.where(F.col("l.action") == UPSERT).select(
        "key", "l.seq", *[F.col(f"l.{c}").alias(c) for c in VALUE])


def _with_previous(changes: DataFrame) -> DataFrame:
    """Effective changes with the key's live value before each (null if none)."""
    eff = effective_changes(changes)
    w = Window.partitionBy("key").orderBy("seq")
    prev = F.lag(F.struct("action", *VALUE)).over(w)
    return eff.withColumn("_prev", prev)


def changelog_deltas(changes: DataFrame, with_ts: bool = False) -> DataFrame:
    """Signed rows: -1 with the old live value, then +1 with the new value."""
    p = _with_previous(changes)
    live_before = F.col("_prev.action") == UPSERT
    minus = p.where(live_before).select(
        "seq", "ts", "key", F.lit(-1).alias("sign"), *[F.col(f"_prev.{c}").alias(c) for c in VALUE])
    plus = p.where(F.col("action") == UPSERT).select(
        "seq", "ts", "key", F.lit(1).alias("sign"), *VALUE)
    out = minus.unionByName(plus)
    cols = ["seq", "key", "sign", *VALUE] + (["ts"] if with_ts else [])
    return out.select(*cols)


def _ranked(deltas: DataFrame) -> DataFrame:
    """Deltas with ``_rank``: per account and id, the rank of an addition among
    additions (or a retraction among retractions) in fold order, and
    ``_retracted``: that account and id's retraction count.  One shuffle."""
    group = Window.partitionBy("companyId", "accountId", "id")
    run = group.orderBy("seq", "sign").rowsBetween(Window.unboundedPreceding, 0)
    is_add = F.when(F.col("sign") > 0, 1).otherwise(0)
    is_ret = F.when(F.col("sign") < 0, 1).otherwise(0)
    return (deltas
            .withColumn("_rank", F.when(F.col("sign") > 0, F.sum(is_add).over(run))
                        .otherwise(F.sum(is_ret).over(run)))
            .withColumn("_retracted", F.sum(is_ret).over(group)))


def _signed(col: str):
    return F.col("sign") * F.col(col)


def corrected_account_totals(deltas: DataFrame) -> DataFrame:
    """Fold of the deltas per account: exact sums and the surviving ids."""
    r = _ranked(deltas)
    survives = (F.col("sign") > 0) & (F.col("_rank") > F.col("_retracted"))
    return r.groupBy(*ACCOUNT).agg(
        ordered_ids(keep=survives).alias("ids"),
        F.sum(_signed("debit")).cast(S.TOTAL).alias("debit"),
        F.sum(_signed("credit")).cast(S.TOTAL).alias("credit"))


def touched_accounts(deltas_ts: DataFrame) -> DataFrame:
    """seq, ts and account of every change to an account's totals, once per account and seq."""
    return deltas_ts.select("seq", "ts", *ACCOUNT).distinct()


def _per_change(deltas_ts: DataFrame) -> DataFrame:
    """Both halves of a change in one row per account and seq."""
    return deltas_ts.groupBy(*ACCOUNT, "seq").agg(
        F.first("ts").alias("ts"), F.sum(_signed("debit")).alias("_d"),
        F.sum(_signed("credit")).alias("_c"), F.sum("sign").alias("_n"))


def _running(per_change: DataFrame, splits: list[float]) -> DataFrame:
    run = ordering.running_totals(per_change, list(ACCOUNT), splits, count_as="updates",
                                  sums={"debit": "_d", "credit": "_c", "live_ids": "_n"})
    return run.withColumns({c: F.col(c).cast(S.TOTAL) for c in ("debit", "credit")})


def account_balance_updates(deltas_ts: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """Each touched account's debit, credit and number of ids after each change."""
    return _running(_per_change(deltas_ts), splits or []) \
        .select("seq", "ts", *ACCOUNT, "debit", "credit", "live_ids")


def id_lifetimes(deltas_ts: DataFrame) -> DataFrame:
    """Each addition of an id to an account: from ``_at`` on, and until the retraction that removes it.

    Every retraction is matched to the addition it removes (same account and id, same rank).
    """
    r = _ranked(deltas_ts)
    match = F.struct(*ACCOUNT, "id", "_rank").alias("_k")  # as one value, nulls are equal
    removals = r.where("sign < 0").select(match, F.col("seq").alias("_until"))
    return r.where("sign > 0").select(match, F.col("seq").alias("_at")).join(removals, "_k", "left") \
        .select(*[f"_k.{c}" for c in ACCOUNT], "_at", "_until", F.col("_k.id").alias("_id"))


def account_total_updates(deltas_ts: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """Each touched account's totals after each change (both halves applied).

    The two halves of a change are collapsed into one row per account and seq, so running sums in seq
    order apply both.  The ids are listed last, see :mod:`id_lists`.
    """
    rows = _running(_per_change(deltas_ts), splits or [])
    return with_ids(rows.select("seq", "ts", *ACCOUNT, "debit", "credit", "updates"), id_lifetimes(deltas_ts), ACCOUNT, "updates") \
        .select("seq", "ts", *ACCOUNT, "ids", "debit", "credit")


def surviving_additions(deltas_ts: DataFrame) -> DataFrame:
    """The deltas cut down to one addition per id still in an account.

    Folding these rows, and later changes after them, gives the same totals as folding the
    whole history.  An id's first row carries the amounts of all its rows in the account.
    """
    net = Window.partitionBy(*ACCOUNT, "id")
    r = _ranked(deltas_ts).withColumns({c: F.sum(_signed(c)).over(net) for c in ("debit", "credit")})
    first = F.col("_rank") == F.col("_retracted") + 1
    return r.where((F.col("sign") > 0) & (F.col("_rank") > F.col("_retracted"))).select(
        *[F.when(first, F.col(c)).otherwise(0).cast(S.TOTAL).alias(c) if c in ("debit", "credit") else F.col(c)
          for c in deltas_ts.columns])


def account_balance_by_day(deltas_ts: DataFrame, splits: list[float]) -> DataFrame:
    """Each account's corrected debit and credit at the end of every UTC day of stream time.

    An account has a row for each day from its first change on; a day without a change to it
    repeats its balance.  Days on which no account changed have no rows.
    """
    clocked = ordering.running_max(deltas_ts, splits, value="ts", out="clock")
    daily = clocked.groupBy(*ACCOUNT, utc_day("clock").alias("_day")).agg(
        F.sum(_signed("debit")).alias("_d"), F.sum(_signed("credit")).alias("_c"))
    by_day = Window.partitionBy(*ACCOUNT).orderBy("_day")
    balance = daily.select(*ACCOUNT, "_day", F.lead("_day").over(by_day).alias("_next"),
                           *[F.sum(c).over(by_day).cast(S.TOTAL).alias(n) for c, n in (("_d", "debit"), ("_c", "credit"))])
    # One row holding the calendar: a date per day of input.
    calendar = daily.agg(F.array_sort(F.collect_set("_day")).alias("_days"))
    lasts = F.filter("_days", lambda d: (d >= F.col("_day")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return balance.crossJoin(F.broadcast(calendar)).select(F.explode(lasts).alias("day"), *ACCOUNT, "debit", "credit")


def closed_day_adjustments(deltas_ts: DataFrame, splits: list[float]) -> DataFrame:
    """What later changes did to accounts of days that were already closed.

    A key is booked on the UTC day, in stream time, of its first change.  Each change of a later day
    adjusts that day: one row per booked day, day of adjustment and account.
    """
    dated = ordering.running_max(deltas_ts, splits, value="ts", out="clock").select(
        "seq", "key", *ACCOUNT, utc_day("clock").alias("adjusted_day"), *[_signed(c).alias(c) for c in ("debit", "credit")])
    booked = dated.withColumn("booked_day", F.min("adjusted_day").over(Window.partitionBy("key")))
    # Both halves of a change count once.
    per_change = booked.where("adjusted_day > booked_day").groupBy("booked_day", "adjusted_day", *ACCOUNT, "seq").agg(
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    return per_change.groupBy("booked_day", "adjusted_day", *ACCOUNT).agg(
        F.count("*").alias("changes"), F.sum("debit").cast(S.TOTAL).alias("debit_change"),
        F.sum("credit").cast(S.TOTAL).alias("credit_change"))


def key_history(changes: DataFrame) -> DataFrame:
    """Every keyed record classified: insert, update, move, delete or noop."""
    keyed = changes.where(F.col("key").isNotNull())
    w = Window.partitionBy("key").orderBy("seq")
    version = F.row_number().over(w).cast("long")
    # The live value before this record: the last effective change, if an upsert.
    last_eff = F.last(F.when(F.col("action").isin(UPSERT, DELETE),
                             F.struct("action", "companyId", "accountId")), ignorenulls=True) \
        .over(w.rowsBetween(Window.unboundedPreceding, -1))
    k = keyed.withColumn("_version", version).withColumn("_last", last_eff)
    live = F.col("_last.action") == UPSERT
    same_account = (F.col("_last.companyId").eqNullSafe(F.col("companyId"))
                    & F.col("_last.accountId").eqNullSafe(F.col("accountId")))
    change = (F.when((F.col("action") == UPSERT) & ~F.coalesce(live, F.lit(False)), "insert")
              .when((F.col("action") == UPSERT) & same_account, "update")
              .when(F.col("action") == UPSERT, "move")
              .when((F.col("action") == DELETE) & F.coalesce(live, F.lit(False)), "delete")
              .otherwise("noop"))
    return k.select("key", "seq", "ts", F.col("_version").alias("version"),
                    change.alias("change"), F.col("_last.companyId").alias("_from_company"),
                    F.col("_last.accountId").alias("_from_account"), "id", "companyId",
                    "accountId")


def moved_transactions(history: DataFrame) -> DataFrame:
    return history.where(F.col("change") == "move").select(
        "key", "seq", "id", F.col("_from_company").alias("from_company"),
        F.col("_from_account").alias("from_account"), F.col("companyId").alias("to_company"),
        F.col("accountId").alias("to_account"))


def emptied_accounts(corrected: DataFrame, deltas: DataFrame) -> DataFrame:
    last = deltas.groupBy(*ACCOUNT).agg(F.max("seq").alias("last_seq"))
    empty = corrected.where(F.size("ids") == 0).select(F.struct(*ACCOUNT).alias("_a"), *ACCOUNT)
    return empty.join(last.select(F.struct(*ACCOUNT).alias("_a"), "last_seq"), "_a") \
        .select(*ACCOUNT, "last_seq")


def ids_under_many_keys(live: DataFrame) -> DataFrame:
    """Ids held by two or more live keys, and how many accounts those span."""
    per_account = live.where(F.col("id").isNotNull()).groupBy("id", *ACCOUNT).agg(
        F.count(F.lit(1)).alias("_keys"))
    return per_account.groupBy("id").agg(F.sum("_keys").cast("long").alias("live_keys"),
                                         F.count(F.lit(1)).alias("accounts")) \
        .where(F.col("live_keys") >= 2)


def compact_change_topic(raw: DataFrame) -> DataFrame:
    """Last record of each non-null key, tombstones included, as stored."""
    keyed = raw.where(F.col("key").isNotNull())
    last = keyed.groupBy("key").agg(
        F.max_by(F.struct("seq", "partition", "offset", "ts", "value"), "seq").alias("l"))
    return last.select("l.seq", "l.partition", "l.offset", "l.ts", "key", "l.value")
