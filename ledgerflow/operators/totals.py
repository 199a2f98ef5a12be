"""Account and company totals over decoded transactions.

Debit and credit are summed separately and never netted; ``ids`` lists an
account's transaction ids in arrival (``seq``) order with duplicates and nulls
kept.  An account is the pair (companyId, accountId) with null a value of its
own, which ``groupBy`` already does.

Sums are partially aggregated before the shuffle, so a hot account sends one
row per map task.  The id list is inherently one value per account; use
:func:`account_totals_without_ids` where an account is too large to carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.timeutil import utc_day, utc_hour
from ledgerflow.operators import ordering

ACCOUNT = ["companyId", "accountId"]


def ordered_ids(order: str = "seq", value: str = "id", keep: Column | None = None) -> Column:
    """Aggregate: ``value`` of the group's rows sorted by ``order``, nulls kept.

    Rows where ``keep`` is false are left out.
    """
    item = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    if keep is not None:
        item = F.when(keep, item)
    return F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"])


def total(col: str) -> Column:
    return F.sum(col).cast(S.TOTAL)


def account_totals(ok: DataFrame) -> DataFrame:
    """All-time ids, debit and credit per account."""
    return ok.groupBy(*ACCOUNT).agg(ordered_ids().alias("ids"), total("debit").alias("debit"),
                                    total("credit").alias("credit"))


def account_totals_without_ids(ok: DataFrame) -> DataFrame:
    """All-time records, distinct ids, debit and credit per account (no id list)."""
    return ok.groupBy(*ACCOUNT).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("distinct_ids"),
        total("debit").alias("debit"), total("credit").alias("credit"))


def company_totals(ok: DataFrame) -> DataFrame:
    """Per company: distinct accounts (null is one value), records, debit, credit.

    Pre-aggregated per account first, so the distinct count needs no extra
    shuffle of raw rows.
    """
    per_account = ok.groupBy(*ACCOUNT).agg(
        F.count(F.lit(1)).alias("records"), F.sum("debit").alias("debit"),
        F.sum("credit").alias("credit"))
    return per_account.groupBy("companyId").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("records").cast("long").alias("records"),
        total("debit").alias("debit"), total("credit").alias("credit"))


def daily_account_totals(ok: DataFrame) -> DataFrame:
    """Records, debit and credit per UTC day of record time and account."""
    return ok.groupBy(utc_day("ts").alias("day"), *ACCOUNT).agg(
        F.count(F.lit(1)).alias("records"), total("debit").alias("debit"),
        total("credit").alias("credit"))


def hourly_company_counts(counted: DataFrame) -> DataFrame:
    """Counted records per company per UTC hour of record time."""
    return counted.groupBy(utc_hour("ts").alias("hour"), "companyId").agg(
        F.count(F.lit(1)).alias("records"))


def count_by_company(counted: DataFrame) -> DataFrame:
    """All-time count of counted records per company."""
    return counted.groupBy("companyId").agg(F.count(F.lit(1)).alias("count"))


def running_company_count(counted: DataFrame, splits: list[float]) -> DataFrame:
    """Each company's count after every counted record (1, 2, 3, ... in seq order)."""
    run = ordering.running_totals(counted.select("seq", "companyId"), ["companyId"], splits,
                                  count_as="count")
    return run.select("seq", "companyId", F.col("count").cast("long").alias("count"))


def running_account_totals(ok: DataFrame, splits: list[float]) -> DataFrame:
    """The account's ids, debit and credit after each of its records."""
    run = ordering.running_totals(ok.select("seq", "id", *ACCOUNT, "debit", "credit"),
                                  ACCOUNT, splits, sums={"_debit": "debit", "_credit": "credit"},
                                  ids=("id", "ids"))
    return run.select("seq", *ACCOUNT, "ids", F.col("_debit").cast(S.TOTAL).alias("debit"),
                      F.col("_credit").cast(S.TOTAL).alias("credit"))


def repeated_payload_ids(ok: DataFrame) -> DataFrame:
    """Ids found in two or more records; whether all carry the same payload.

    Payloads compare as structs: amounts by value (one fixed scale), nulls
    equal.  min == max avoids the extra shuffle a distinct count would need.
    """
    payload = F.struct(*[F.col(c) for c in ("companyId", "accountId", "debit", "credit")])
    return (ok.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"),
                 F.min(payload).eqNullSafe(F.max(payload)).alias("same_payload"))
            .where(F.col("records") >= 2))


def resend_reversals(ok: DataFrame) -> DataFrame:
    """For each record that repeats an earlier one's id and content, the opposite amounts.

    ``first_seq`` is the earliest record with that content.  Records without an id are no resends.
    """
    rows = ok.where("id IS NOT NULL").select("seq", F.struct(*S.TXN_FIELDS).alias("_content"))
    repeated = rows.groupBy("_content").agg(F.min("seq").alias("first_seq"), F.count("*").alias("_n")).where("_n > 1")
    opposite = [(-F.col(f"_content.{c}")).cast(S.AMOUNT).alias(c) for c in ("debit", "credit")]
    return rows.join(repeated, "_content").where("seq > first_seq").select(
        "seq", "first_seq", *[f"_content.{c}" for c in ("id", *ACCOUNT)], *opposite)


def largest_accounts(without_ids: DataFrame, k: int = 100) -> DataFrame:
    """Top-k accounts by debit, then credit desc, then ids asc nulls first.

    The limit is the feature: a global top-k, computed by each partition's
    top-k and a final merge (TakeOrderedAndProject), never a full sort.
    """
    order = [F.col("debit").desc(), F.col("credit").desc(),
             F.col("companyId").asc_nulls_first(), F.col("accountId").asc_nulls_first()]
    top = without_ids.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *ACCOUNT, "records", "debit", "credit")
