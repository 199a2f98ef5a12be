"""Batch queries over the ledger topic dumps.

Each function reads the tables it needs from ``base`` and composes operators;
nothing is collected except the bounded list of seq split points used to cut
running aggregates into blocks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.keys import company_key
from ledgerflow.operators import changelog, emission, offsets, ordering, published, records, \
    sketches, totals, windows
from ledgerflow.sources import topics as T


_SHARED: dict[tuple, object] = {}


def _shared(spark: SparkSession, key: tuple, build):
    """Per-session memo: a topic is decoded once and shared by every query.

    Decoding is the costly step of every ledger query, so the typed table (one
    row per seq, raw text dropped) is persisted on first use; lost blocks are
    recomputed from the scan.  Split points are small lists and are kept too.
    """
    k = (spark.sparkContext.applicationId, *key)
    if k not in _SHARED:
        _SHARED[k] = build()
    return _SHARED[k]


def _raw(spark: SparkSession, base: str, table: str) -> DataFrame:
    return T.read_table(spark, base, table)


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    def build():
        # Raw text is kept only where the quarantine needs it (non-ok rows).
        d = records.with_decoded(_raw(spark, base, T.TXN_TABLE))
        d = d.withColumn("raw_value", F.when(F.col("status") != S.OK, F.col("value"))).drop("value")
        return d.dropDuplicates(["seq"]).persist(StorageLevel.MEMORY_AND_DISK)
    return _shared(spark, ("decoded", T.table_path(base, T.TXN_TABLE)), build)


def _ok(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    cols = cols or ["seq", "partition", "offset", "ts", "key", *S.TXN_FIELDS]
    return _decoded(spark, base).where(F.col("status") == S.OK).select(*cols)


def _counted(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    d = _decoded(spark, base)
    return d.where(F.col("status").isin(*S.COUNTED_STATUSES) & F.col("companyId").isNotNull()) \
        .select(*cols)


def _seq_splits(spark: SparkSession, base: str, table: str) -> list[float]:
    return _shared(spark, ("splits", T.table_path(base, table)),
                   lambda: ordering.seq_splits(_raw(spark, base, table).select("seq")))


# -- raw records and decoding ---------------------------------------------------------------

def read_topic_records(spark: SparkSession, base: str) -> DataFrame:
    return T.read_topic_records(spark, T.table_path(base, T.TXN_TABLE))


def decode_transactions(spark: SparkSession, base: str) -> DataFrame:
    return _decoded(spark, base).select(*records.DECODED_COLUMNS)


def rejected_records(spark: SparkSession, base: str) -> DataFrame:
    return records.rejected_records(_decoded(spark, base), "raw_value")


def decode_status_summary(spark: SparkSession, base: str) -> DataFrame:
    return records.decode_status_summary(_decoded(spark, base))


def key_by_account(spark: SparkSession, base: str) -> DataFrame:
    return records.key_by_account(_ok(spark, base, ["seq", "companyId", "accountId"]))


def key_by_company(spark: SparkSession, base: str) -> DataFrame:
    return records.key_by_company(_counted(spark, base, ["seq", "companyId"]))


def encode_transactions(spark: SparkSession, base: str) -> DataFrame:
    return records.encode_transactions(_ok(spark, base, ["seq", "key", *S.TXN_FIELDS]))


def raw_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return records.raw_audit(_raw(spark, base, T.TXN_TABLE))


def partition_offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    return offsets.partition_offset_gaps(_raw(spark, base, T.TXN_TABLE))


# -- totals --------------------------------------------------------------------------------

def account_totals(spark: SparkSession, base: str) -> DataFrame:
    return totals.account_totals(_ok(spark, base, ["seq", *S.TXN_FIELDS]))


def account_totals_without_ids(spark: SparkSession, base: str) -> DataFrame:
    return totals.account_totals_without_ids(_ok(spark, base, ["seq", *S.TXN_FIELDS]))


def company_totals(spark: SparkSession, base: str) -> DataFrame:
    return totals.company_totals(_ok(spark, base, ["seq", "companyId", "accountId", "debit",
                                                   "credit"]))


def daily_account_totals(spark: SparkSession, base: str) -> DataFrame:
    return totals.daily_account_totals(_ok(spark, base, ["seq", "ts", "companyId", "accountId",
                                                         "debit", "credit"]))


def hourly_company_counts(spark: SparkSession, base: str) -> DataFrame:
    return totals.hourly_company_counts(_counted(spark, base, ["seq", "ts", "companyId"]))


def company_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Batch replay of the count job: last published count per company."""
    counts = totals.count_by_company(_counted(spark, base, ["seq", "companyId"]))
    return counts.select(company_key().alias("key"), F.col("count").cast("string").alias("value"))


def running_company_count(spark: SparkSession, base: str) -> DataFrame:
    return totals.running_company_count(_counted(spark, base, ["seq", "companyId"]),
                                        _seq_splits(spark, base, T.TXN_TABLE))


def running_account_totals(spark: SparkSession, base: str) -> DataFrame:
    ok = _ok(spark, base, ["seq", *S.TXN_FIELDS])
    return totals.running_account_totals(ok, _seq_splits(spark, base, T.TXN_TABLE))


def repeated_payload_ids(spark: SparkSession, base: str) -> DataFrame:
    return totals.repeated_payload_ids(_ok(spark, base, ["seq", *S.TXN_FIELDS]))


def reverse_resends(spark: SparkSession, base: str) -> DataFrame:
    return totals.resend_reversals(_ok(spark, base, ["seq", *S.TXN_FIELDS]))


def largest_accounts(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return totals.largest_accounts(account_totals_without_ids(spark, base), k)


# -- stream time and windows ---------------------------------------------------------------

def _clocked(spark: SparkSession, base: str) -> DataFrame:
    """Ok records with stream time; shared by the window, flush and lateness queries."""
    def build():
        ok = _ok(spark, base, ["seq", "ts", *S.TXN_FIELDS])
        return windows.stream_time(ok, _seq_splits(spark, base, T.TXN_TABLE)) \
            .persist(StorageLevel.MEMORY_AND_DISK)
    return _shared(spark, ("clocked", T.table_path(base, T.TXN_TABLE)), build)


def stream_time(spark: SparkSession, base: str) -> DataFrame:
    return _clocked(spark, base).select("seq", "ts", "clock", "behind_ms")


def lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    return windows.lateness_profile(_clocked(spark, base))


def tumbling_account_totals(spark: SparkSession, base: str,
                            size_ms: int = windows.MINUTE_MS) -> DataFrame:
    ok = _ok(spark, base, ["seq", "ts", *S.TXN_FIELDS])
    return windows.tumbling_account_totals(ok, size_ms)


def _window_job_parts(spark: SparkSession, base: str):
    clocked = _clocked(spark, base)
    classified = windows.classify_lateness(clocked)
    kept = windows.window_totals(classified)
    final = windows.final_clock(_ok(spark, base, ["seq", "ts"]))
    closed, still_open = windows.split_closed(kept, final)
    return classified, closed, still_open


def late_dropped_records(spark: SparkSession, base: str) -> DataFrame:
    clocked = _clocked(spark, base)
    return windows.late_dropped_records(windows.classify_lateness(clocked))


def restate_late_windows(spark: SparkSession, base: str) -> DataFrame:
    return windows.restated_windows(windows.classify_lateness(_clocked(spark, base)))


def open_windows(spark: SparkSession, base: str) -> DataFrame:
    _, _, still_open = _window_job_parts(spark, base)
    return still_open.select("window_start", "companyId", "accountId", "ids", "debit", "credit")


def minute_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Batch replay of the window job: closed windows as keyed JSON."""
    _, closed, _ = _window_job_parts(spark, base)
    return windows.publish_windows(closed)


def periodic_flush_job(spark: SparkSession, base: str) -> DataFrame:
    """Batch replay of the flush job: update, flush and drain rows."""
    return emission.periodic_flush(_clocked(spark, base), _seq_splits(spark, base, T.TXN_TABLE)) \
        .drop("period_start")


# -- sketches ------------------------------------------------------------------------------

def approx_distinct_ids_by_company_day(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_ids_by_company_day(_ok(spark, base, ["seq", "ts", "id",
                                                                         "companyId"]))


def amount_quantiles_by_company(spark: SparkSession, base: str) -> DataFrame:
    return sketches.amount_quantiles_by_company(_ok(spark, base, ["seq", "companyId", "debit"]))


def heavy_accounts(spark: SparkSession, base: str) -> DataFrame:
    return sketches.heavy_accounts(_ok(spark, base, ["seq", "companyId", "accountId"]))


# -- keyed changes -------------------------------------------------------------------------

def _changes(spark: SparkSession, base: str, cutoff: int | None = None, table: str = T.CHANGE_TABLE) -> DataFrame:
    def build():
        raw = _raw(spark, base, table)
        return changelog.decode_change_records(raw).drop("value") \
            .persist(StorageLevel.MEMORY_AND_DISK)
    changes = _shared(spark, ("changes", T.table_path(base, table)), build)
    if cutoff is not None:
        changes = changes.where(F.col("seq") <= cutoff)
    return changes


def decode_change_records(spark: SparkSession, base: str) -> DataFrame:
    return _changes(spark, base).select("seq", "ts", "key", *changelog.VALUE, "status", "action")


def latest_by_key(spark: SparkSession, base: str) -> DataFrame:
    return changelog.latest_by_key(_changes(spark, base))


def changelog_deltas(spark: SparkSession, base: str) -> DataFrame:
    return changelog.changelog_deltas(_changes(spark, base))


def corrected_account_totals(spark: SparkSession, base: str) -> DataFrame:
    return changelog.corrected_account_totals(changelog.changelog_deltas(_changes(spark, base)))


def corrected_totals_as_of(spark: SparkSession, base: str, cutoff: int | None = None) -> DataFrame:
    """Corrected totals from the change records with seq <= ``cutoff`` (all if None)."""
    return changelog.corrected_account_totals(
        changelog.changelog_deltas(_changes(spark, base, cutoff)))


def account_total_updates(spark: SparkSession, base: str) -> DataFrame:
    deltas = changelog.changelog_deltas(_changes(spark, base), with_ts=True)
    return changelog.account_total_updates(deltas, _seq_splits(spark, base, T.CHANGE_TABLE))


def _time_splits(spark: SparkSession, base: str, table: str) -> list[float]:
    return _shared(spark, ("ts-splits", T.table_path(base, table)), lambda: ordering.seq_splits(
        _raw(spark, base, table).select(F.unix_micros("ts").alias("t")), "t"))


def throttled_account_updates(spark: SparkSession, base: str) -> DataFrame:
    deltas, splits = changelog.changelog_deltas(_changes(spark, base), with_ts=True), _seq_splits(spark, base, T.CHANGE_TABLE)
    return emission.throttle_updates(
        changelog.account_balance_updates(deltas, splits), splits, _time_splits(spark, base, T.CHANGE_TABLE),
        touched=changelog.touched_accounts(deltas), lifetimes=changelog.id_lifetimes(deltas))


def hot_account_throttle(spark: SparkSession, base: str) -> DataFrame:
    """Releases of a topic in which one account takes a third of all changes.

    Shows each account's chain of holds, and how many updates each hold took.
    """
    deltas = changelog.changelog_deltas(_changes(spark, base, table=T.BUSY_TABLE), with_ts=True)
    splits = _seq_splits(spark, base, T.BUSY_TABLE)
    holds = emission.account_holds(changelog.touched_accounts(deltas), splits, _time_splits(spark, base, T.BUSY_TABLE))
    released = emission.held_totals(holds.where("release_seq IS NOT NULL"),
                                    changelog.account_balance_updates(deltas, splits))
    return released.select("release_seq", "companyId", "accountId", "debit", "credit", "live_ids",
                           "hold", "first_seq", "updates")


def account_balance_by_day(spark: SparkSession, base: str) -> DataFrame:
    deltas = changelog.changelog_deltas(_changes(spark, base), with_ts=True)
    return changelog.account_balance_by_day(deltas, _seq_splits(spark, base, T.CHANGE_TABLE))


def closed_day_adjustments(spark: SparkSession, base: str) -> DataFrame:
    deltas = changelog.changelog_deltas(_changes(spark, base), with_ts=True)
    return changelog.closed_day_adjustments(deltas, _seq_splits(spark, base, T.CHANGE_TABLE))


def account_book_error_modes(spark: SparkSession, base: str) -> DataFrame:
    """Account balances after each change, for each way of treating broken payloads.

    A broken payload deletes its key, leaves it (``quarantine``) or ends the book (``fail``).
    """
    changes, splits = _changes(spark, base), _seq_splits(spark, base, T.CHANGE_TABLE)

    def balances(mode: str, changes: DataFrame) -> DataFrame:
        deltas = changelog.changelog_deltas(changes, with_ts=True)
        return changelog.account_balance_updates(deltas, splits).select(
            F.lit(mode).alias("mode"), "seq", "companyId", "accountId", "debit", "credit", F.col("live_ids").cast("long"))

    deleting = balances("delete", changes)
    # Up to the first broken change both modes agree.
    end = changelog.first_broken(changes).agg(F.min("seq").alias("_end"))
    failing = deleting.crossJoin(F.broadcast(end)).where("_end IS NULL OR seq < _end").drop("_end").withColumn("mode", F.lit("fail"))
    return deleting.unionByName(balances("quarantine", changelog.keep_broken_keys(changes))).unionByName(failing)


def account_book_job(spark: SparkSession, base: str) -> DataFrame:
    """Batch replay of the account-book job: each release as keyed JSON."""
    return windows.publish_releases(throttled_account_updates(spark, base))


def key_history(spark: SparkSession, base: str) -> DataFrame:
    return changelog.key_history(_changes(spark, base)).select("key", "seq", "ts", "version",
                                                               "change")


def moved_transactions(spark: SparkSession, base: str) -> DataFrame:
    return changelog.moved_transactions(changelog.key_history(_changes(spark, base)))


def emptied_accounts(spark: SparkSession, base: str) -> DataFrame:
    deltas = changelog.changelog_deltas(_changes(spark, base))
    return changelog.emptied_accounts(changelog.corrected_account_totals(deltas), deltas)


def ids_under_many_keys(spark: SparkSession, base: str) -> DataFrame:
    return changelog.ids_under_many_keys(changelog.latest_by_key(_changes(spark, base)))


def compact_change_topic(spark: SparkSession, base: str) -> DataFrame:
    return changelog.compact_change_topic(_raw(spark, base, T.CHANGE_TABLE))


# -- published totals ----------------------------------------------------------------------

def decode_account_records(spark: SparkSession, base: str) -> DataFrame:
    return published.decode_account_records(_raw(spark, base, T.ACCOUNT_TOTAL_TABLE))


def latest_published_totals(spark: SparkSession, base: str) -> DataFrame:
    return published.latest_published_totals(decode_account_records(spark, base))


def roll_forward_account_totals(spark: SparkSession, base: str) -> DataFrame:
    return published.roll_forward(latest_published_totals(spark, base), account_totals(spark, base))


def published_total_movements(spark: SparkSession, base: str) -> DataFrame:
    return published.published_movements(decode_account_records(spark, base))


def upsert_account_store(spark: SparkSession, base: str) -> DataFrame:
    return published.upsert_account_store(latest_published_totals(spark, base),
                                          corrected_account_totals(spark, base))


# -- consumer offsets ----------------------------------------------------------------------

def resume_points(spark: SparkSession, base: str) -> DataFrame:
    return offsets.resume_points(_raw(spark, base, T.COMMITS_TABLE))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    ends = None
    for topic, table in T.TOPIC_TABLES.items():
        e = offsets.end_offsets(_raw(spark, base, table), topic)
        ends = e if ends is None else ends.unionByName(e)
    return offsets.consumer_lag(resume_points(spark, base), ends)


def records_after_commits(spark: SparkSession, base: str,
                          group: str = "balance-counter") -> DataFrame:
    points = resume_points(spark, base).where(F.col("group_id") == group)
    # A group reads one topic; only that topic's table is scanned.  The list of
    # topic names is tiny (one row per topic the group committed on).
    topics = [r.topic for r in points.select("topic").distinct().collect()]
    parts = None
    for topic in topics:
        table = T.TOPIC_TABLES.get(topic)
        if table is None:
            continue
        r = offsets.records_after(_raw(spark, base, table), points.where(F.col("topic") == topic))
        parts = r if parts is None else parts.unionByName(r)
    if parts is None:
        return spark.createDataFrame([], "seq bigint, partition int, offset bigint")
    return parts
