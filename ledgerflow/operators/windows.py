"""Stream time, tumbling windows, lateness and the window job's rules.

Stream time (``clock``) at a record is the largest record time among ok records
with seq up to its own; it is computed with :func:`ordering.running_max`, split
into seq blocks.  Windows are epoch-aligned ``[start, start + size)`` on ``ts``.
A record is late, and dropped by the window job, when ``end + grace <= clock``.
A window is published once the final stream time reaches ``end + grace``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.keys import account_key
from ledgerflow.functions.timeutil import epoch_ms, floor_ms, from_epoch_ms, utc_hour
from ledgerflow.operators import ordering
from ledgerflow.operators.totals import ACCOUNT, ordered_ids, total

MINUTE_MS = 60_000
GRACE_MS = 5_000


def stream_time(ok: DataFrame, splits: list[float]) -> DataFrame:
    """Adds ``clock`` and ``behind_ms`` = clock - ts in whole milliseconds."""
    with_clock = ordering.running_max(ok, splits, value="ts", out="clock")
    return with_clock.withColumn("behind_ms", epoch_ms("clock") - epoch_ms("ts"))


def with_window(df: DataFrame, size_ms: int) -> DataFrame:
    start = floor_ms("ts", size_ms)
    return df.withColumn("window_start", from_epoch_ms(start)) \
             .withColumn("window_end", from_epoch_ms(start + size_ms))


def tumbling_account_totals(ok: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Ids, debit and credit per tumbling window and account, late rows included."""
    w = with_window(ok, size_ms)
    return w.groupBy("window_start", "window_end", *ACCOUNT).agg(
        ordered_ids().alias("ids"), total("debit").alias("debit"),
        total("credit").alias("credit"))


def classify_lateness(clocked: DataFrame, size_ms: int = MINUTE_MS,
                      grace_ms: int = GRACE_MS) -> DataFrame:
    """Adds window bounds, ``late`` and ``late_by_ms`` (clock - (end + grace))."""
    w = with_window(clocked, size_ms)
    late_by = epoch_ms("clock") - (epoch_ms("window_end") + grace_ms)
    return w.withColumn("late_by_ms", late_by).withColumn("late", late_by >= 0)


def late_dropped_records(classified: DataFrame) -> DataFrame:
    return classified.where("late").select("seq", "ts", *ACCOUNT, "window_start", "clock",
                                           "late_by_ms")


def window_totals(classified: DataFrame) -> DataFrame:
    """Totals of kept (not late) records per window and account."""
    return classified.where(~F.col("late")).groupBy("window_start", "window_end", *ACCOUNT).agg(
        ordered_ids().alias("ids"), total("debit").alias("debit"),
        total("credit").alias("credit"))


def restated_windows(classified: DataFrame) -> DataFrame:
    """Windows that late records missed: the sums published for them, and what is right.

    The published sums are null where all of a window's records for the account were late.
    """
    published = {f"published_{c}": F.sum(F.when(~F.col("late"), F.col(c))).cast(S.TOTAL) for c in ("debit", "credit")}
    found = classified.groupBy("window_start", *ACCOUNT).agg(
        F.count_if("late").alias("late_records"), *[column.alias(name) for name, column in published.items()],
        ordered_ids().alias("ids"), total("debit").alias("debit"), total("credit").alias("credit"))
    return found.where("late_records > 0")


def final_clock(ok: DataFrame) -> DataFrame:
    """One row: the largest record time of all ok records (stream time at the end)."""
    return ok.agg(F.max("ts").alias("final_clock"))


def split_closed(totals: DataFrame, final: DataFrame, grace_ms: int = GRACE_MS):
    """(closed, open) windows given the one-row final clock (broadcast: one row)."""
    j = totals.crossJoin(F.broadcast(final))
    closes = epoch_ms("window_end") + grace_ms <= epoch_ms("final_clock")
    return j.where(closes).drop("final_clock"), j.where(~closes).drop("final_clock")


def account_json(ids="ids", company="companyId", account="accountId", debit="debit",
                 credit="credit"):
    """Account total payload: ids, companyId, accountId, debit, credit."""
    return F.to_json(F.struct(F.col(ids).alias("ids"), F.col(company).alias("companyId"),
                              F.col(account).alias("accountId"), F.col(debit).alias("debit"),
                              F.col(credit).alias("credit")), {"ignoreNullFields": "false"})


def publish_windows(closed: DataFrame) -> DataFrame:
    """Keyed JSON of closed windows; the value carries no window bounds."""
    return closed.select(account_key().alias("key"), "window_start",
                         account_json().alias("value"))


def publish_releases(releases: DataFrame) -> DataFrame:
    """Keyed JSON of account totals released by the throttle."""
    return releases.select("release_seq", account_key().alias("key"), account_json().alias("value"))


def lateness_profile(clocked: DataFrame) -> DataFrame:
    """Records per UTC hour of stream time and lateness band."""
    band = (F.when(F.col("behind_ms") < 5_000, "under_5s")
            .when(F.col("behind_ms") < 60_000, "5s_to_1m")
            .when(F.col("behind_ms") < 3_600_000, "1m_to_1h")
            .otherwise("over_1h"))
    return clocked.groupBy(utc_hour("clock").alias("hour"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("records"), F.max("behind_ms").alias("max_behind_ms"))

