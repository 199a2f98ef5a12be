"""Record-level operators: decode, quarantine, re-key and encode.

All of them are narrow per-row projections plus, where one row per record is
promised, the ``seq`` de-duplication of export copies.  The de-duplication runs
after filters and projections so the shuffle carries as few bytes as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.keys import account_key, company_key, flush_key
from ledgerflow.functions.payload import decode_transactions_frame
from ledgerflow.sources.topics import distinct_records

DECODED_COLUMNS = ["seq", "partition", "offset", "ts", "key", *S.TXN_FIELDS, "status"]


def with_decoded(raw: DataFrame) -> DataFrame:
    """Raw rows plus the typed fields and ``status`` (copies not removed)."""
    return decode_transactions_frame(raw, "value")


def decode_transactions(raw: DataFrame) -> DataFrame:
    """One typed row per record with its validation status."""
    return distinct_records(with_decoded(raw)).select(*DECODED_COLUMNS)


def counted_transactions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Records the count job counts: status ok, missing_amount or out of range,
    with a company; one per seq."""
    cols = columns or ["seq", "ts", "companyId"]
    d = with_decoded(raw).where(F.col("status").isin(*S.COUNTED_STATUSES)
                                & F.col("companyId").isNotNull())
    return d.select(*cols).dropDuplicates(["seq"])


def rejected_records(decoded: DataFrame, value: str = "value") -> DataFrame:
    """Quarantine: records that cannot be totalled, raw text and reason kept.

    ``decoded`` holds one row per record with its status and raw ``value``.
    """
    d = decoded.where(F.col("status") != S.OK)
    return d.select("seq", "partition", "offset", "ts", "key", F.col(value).alias("value"),
                    F.col("status").alias("reason"))


def key_by_account(ok: DataFrame) -> DataFrame:
    """Account key text in both orders the jobs use."""
    return ok.select("seq", "companyId", "accountId",
                     account_key().alias("account_key"), flush_key().alias("flush_key"))


def key_by_company(counted: DataFrame) -> DataFrame:
    """Countable records re-keyed by company (see :func:`counted_transactions`)."""
    return counted.select("seq", "companyId", company_key().alias("company_key"))


def transaction_json(id_: Column | str = "id", company: Column | str = "companyId",
                     account: Column | str = "accountId", debit: Column | str = "debit",
                     credit: Column | str = "credit") -> Column:
    """Canonical payload text; nulls are written as null."""
    return F.to_json(F.struct(
        F.col(id_).alias("id") if isinstance(id_, str) else id_.alias("id"),
        F.col(company).alias("companyId") if isinstance(company, str) else company.alias("companyId"),
        F.col(account).alias("accountId") if isinstance(account, str) else account.alias("accountId"),
        F.col(debit).alias("debit") if isinstance(debit, str) else debit.alias("debit"),
        F.col(credit).alias("credit") if isinstance(credit, str) else credit.alias("credit"),
    ), {"ignoreNullFields": "false"})


def encode_transactions(ok: DataFrame) -> DataFrame:
    """Ok records published as keyed JSON in the canonical payload format."""
    return ok.select("seq", "key", transaction_json().alias("value"))


def raw_audit(raw: DataFrame) -> DataFrame:
    """Every raw record logged with its key and value; nothing filtered."""
    message = F.concat(F.lit("received = "), F.coalesce(F.col("value"), F.lit("null")),
                       F.lit(" with key "), F.coalesce(F.col("key"), F.lit("null")))
    return distinct_records(raw).select("seq", "partition", "offset", "key", "value",
                                        message.alias("message"))


def decode_status_summary(decoded: DataFrame) -> DataFrame:
    """Records per partition, UTC day of record time and decode status."""
    from ledgerflow.functions.timeutil import utc_day
    return (decoded.groupBy("partition", utc_day("ts").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq")))
