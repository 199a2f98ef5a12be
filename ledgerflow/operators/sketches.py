"""Summaries for dashboards: distinct ids, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.timeutil import utc_day
from ledgerflow.operators.totals import ACCOUNT

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_ids_by_company_day(ok: DataFrame) -> DataFrame:
    """Records and distinct ids per company and UTC day.

    The estimate has no error: most companies have few records a day, so that a sketch for each of
    them, of several kilobytes, takes far more memory than counting their ids.
    """
    rows = ok.where(F.col("companyId").isNotNull() & F.col("id").isNotNull())
    per_id = rows.groupBy(utc_day("ts").alias("day"), "companyId", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("day", "companyId").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).cast("double").alias("distinct_ids"))


def amount_quantiles_by_company(ok: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of each company's debits, each one of its debits.

    The sketch holds doubles; a debit with more digits is looked up by its double.
    """
    debits = ok.where(F.col("debit") > 0).select(F.struct("companyId").alias("_c"), "debit", F.col("debit").cast("double").alias("_v"))
    q = F.percentile_approx("_v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    found = debits.groupBy("_c").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select("_c", "n", F.posexplode("_q").alias("_p", "_v"))
    exact = debits.join(found, ["_c", "_v"]).groupBy("_c", "n", "_p").agg(F.min("debit").alias("debit"))
    return exact.groupBy("_c", "n").agg(*[F.max(F.when(F.col("_p") == i, F.col("debit"))).cast(S.AMOUNT).alias(name)
                                          for i, name in enumerate(("p50", "p90", "p99"))]) \
        .select("_c.companyId", "n", "p50", "p90", "p99")


def heavy_accounts(ok: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all records.

    Per-account counts are exact (a partially aggregated count is as cheap as
    a sketch here), so the reported estimate has no error; the total N is one
    row, broadcast to the per-account counts.
    """
    per_account = ok.groupBy(*ACCOUNT).agg(F.count(F.lit(1)).alias("records_estimate"))
    n = ok.agg(F.count(F.lit(1)).alias("_n"))
    return per_account.crossJoin(F.broadcast(n)) \
        .where(F.col("records_estimate") >= F.col("_n") * share) \
        .select(*ACCOUNT, "records_estimate")
