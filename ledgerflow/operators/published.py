"""Published account totals: decode, restore the current state, merge updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.keys import account_key
from ledgerflow.functions.payload import decode_accounts_frame


def decode_account_records(raw: DataFrame) -> DataFrame:
    """Typed account totals with a validation status, one row per record."""
    d = decode_accounts_frame(raw.select("seq", "ts", "key", "value"), "value")
    return d.select("seq", "ts", "key", *S.ACCOUNT_FIELDS, "status")


def latest_published_totals(decoded: DataFrame) -> DataFrame:
    """Current total per key: its last ok-or-tombstone version, unless a tombstone."""
    usable = decoded.where(F.col("status").isin(S.OK, S.TOMBSTONE))
    last = usable.groupBy("key").agg(
        F.max_by(F.struct("seq", "status", *S.ACCOUNT_FIELDS), "seq").alias("l"))
    return last.where(F.col("l.status") == S.OK).select(
        "key", "l.seq", *[F.col(f"l.{c}").alias(c) for c in S.ACCOUNT_FIELDS])


def upsert_account_store(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Merge corrected totals over the restored store: whole rows replace."""
    cols = ["companyId", "accountId", "ids", "debit", "credit"]
    src = corrected.select(account_key().alias("key"), *[F.col(c).alias(f"s_{c}") for c in cols],
                           F.lit(True).alias("_in_src"))
    tgt = published.select("key", *[F.col(c).alias(f"t_{c}") for c in cols])
    j = src.join(tgt, "key", "full_outer")
    from_src = F.col("_in_src").isNotNull()
    return j.select("key", *[F.when(from_src, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
                             for c in cols],
                    F.when(from_src, "changes").otherwise("published").alias("origin"))


def roll_forward(published: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Opening balance, new transactions and closing balance of every account key.

    New transactions add to a published total and never replace it; an account in only one of
    the inputs has zeros for the other.
    """
    amounts = ("debit", "credit")
    opening = published.select("key", F.col("ids").alias("_old"), *[F.col(c).alias(f"opening_{c}") for c in amounts])
    added = new_totals.select(account_key().alias("key"), F.col("ids").alias("_new"),
                              *[F.col(c).alias(f"added_{c}") for c in amounts])
    either = opening.join(added, "key", "full_outer").fillna(0, [f"{p}_{c}" for p in ("opening", "added") for c in amounts])
    listed = [F.coalesce(c, F.array().cast("array<bigint>")) for c in ("_old", "_new")]
    return either.select(
        "key", "opening_debit", "opening_credit", "added_debit", "added_credit",
        *[(F.col(f"opening_{c}") + F.col(f"added_{c}")).cast(S.TOTAL).alias(c) for c in amounts],
        F.concat(*listed).alias("ids"))


def published_movements(decoded: DataFrame) -> DataFrame:
    """What each new version of a published total added, removed and changed.

    A version is compared with the one before it of the same key; before the first, and at a
    tombstone, a total is empty.  An id is listed once for each time it occurs more, or less,
    often than before.
    """
    zero = F.lit(0).cast(S.TOTAL)
    none = F.array().cast("array<bigint>")
    versions = decoded.where(F.col("status").isin(S.OK, S.TOMBSTONE)).select(
        "seq", "key", F.coalesce("ids", none).alias("ids"),
        *[F.coalesce(c, zero).alias(c) for c in ("debit", "credit")])
    by_version = Window.partitionBy("key").orderBy("seq")
    versions = versions.select(
        "*", F.lead("seq").over(by_version).alias("_next"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(by_version), zero)).cast(S.TOTAL).alias(f"{c}_change")
          for c in ("debit", "credit")])
    # Each id counts for its own version and against the next one.
    entered = versions.select("seq", F.explode("ids").alias("id"), F.lit(1).alias("_n"))
    left = versions.where("_next IS NOT NULL").select(
        F.col("_next").alias("seq"), F.explode("ids").alias("id"), F.lit(-1).alias("_n"))
    net = entered.unionByName(left).groupBy("seq", "id").agg(F.sum("_n").cast("int").alias("_n"))

    def times(n: Column) -> Column:
        return F.sort_array(F.flatten(F.collect_list(F.array_repeat("id", n))))

    moved = net.where("_n <> 0").groupBy("seq").agg(
        times(F.col("_n")).alias("added_ids"), times(-F.col("_n")).alias("removed_ids"))
    return versions.join(moved, "seq", "left").select(
        "seq", "key", *[F.coalesce(c, none).alias(c) for c in ("added_ids", "removed_ids")],
        "debit_change", "credit_change")
