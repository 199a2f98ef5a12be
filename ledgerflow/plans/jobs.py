"""The streaming jobs run end to end over a topic dump.

Each function starts its job on the file source of the dump (``availableNow``), drains it
into sink tables under ``folder`` and returns the sink's final content.  Called again with
the same folder, a job resumes from its checkpoint and reads only what has been added.
Without one it starts anew in a fresh folder of the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.keys import company_key
from ledgerflow.operators import changelog, offsets, records, totals
from ledgerflow.plans import ledger
from ledgerflow.session import new_job_dir
from ledgerflow.sources import topics as T
from ledgerflow.streaming import carried as C
from ledgerflow.streaming import jobs as J
from ledgerflow.streaming import keyed as K
from ledgerflow.streaming.publish import publish_finished
from ledgerflow.streaming.sources import file_topic_stream
from ledgerflow.streaming.tables import batch_folder, batch_ids, read_batches, run_to_end


def _run(spark: SparkSession, base: str, table: str, start, job: str, folder: str | None, **options) -> str:
    """Run a job over all there is of ``table`` and return its folder."""
    out = folder or new_job_dir(spark, job)
    run_to_end(start(file_topic_stream(spark, base, table), out, os.path.join(out, "_checkpoint"), **options))
    return out


def company_count_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Count job as a stream: the last published count per company."""
    return C.latest_counts(spark, _run(spark, base, T.TXN_TABLE, C.start_count, "company-count", folder))


def minute_window_job(spark: SparkSession, base: str, folder: str | None = None,
                      partitions: list[int] | None = None) -> DataFrame:
    """Window job as a stream: every window published so far, as keyed JSON.

    With ``partitions``, records wait until each of these partitions has caught up.
    """
    out = _run(spark, base, T.TXN_TABLE, C.start_windows, "minute-window", folder, partitions=partitions)
    return C.published_windows(spark, out).select("key", "window_start", "value")


def periodic_flush_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Flush job as a stream: its account store after the drain that ends the run."""
    out = _run(spark, base, T.TXN_TABLE, C.start_flush, "periodic-flush", folder)
    C.drain(spark, out)
    return C.account_store(spark, out).select("kind", "at", "seq", "key", "ids", "debit", "credit")


def account_book_job(spark: SparkSession, base: str, folder: str | None = None, on_broken: str = "delete") -> DataFrame:
    """Account-book job as a stream: every account total released so far, as keyed JSON."""
    out = _run(spark, base, T.CHANGE_TABLE, C.start_account_book, "account-book", folder, on_broken=on_broken)
    return C.published_account_totals(spark, out).select("release_seq", "key", "value")


def ingest_transactions_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Ingest job as a stream: the final content of the typed transaction table."""
    out = _run(spark, base, T.TXN_TABLE, J.start_ingest, "ingest", folder)
    return read_batches(spark, os.path.join(out, "transactions")).select(*J.TYPED_COLUMNS)


def raw_audit_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Listener job as a stream: the audit table."""
    out = _run(spark, base, T.TXN_TABLE, J.start_audit, "raw-audit", folder)
    return read_batches(spark, os.path.join(out, "audit")).drop("batch_id")


def merge_changes_into_live_table(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Merge job as a stream: the live table after the last batch."""
    return J.live_table(spark, _run(spark, base, T.CHANGE_TABLE, J.start_merge, "merge", folder))


def account_book_error_modes(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Account balances after each change, for each way of treating broken payloads.

    The broken changes go to the table ``quarantine`` and the position of the first, at which a job
    that fails on them stops, to ``stopped_at``.
    """
    out = folder or new_job_dir(spark, "error-modes")
    broken = changelog.decode_change_records(T.read_table(spark, base, T.CHANGE_TABLE)).where(F.col("status").isin(*changelog.BROKEN))
    quarantine = os.path.join(out, "quarantine")
    broken.select("*", F.col("status").alias("reason")).write.mode("overwrite").parquet(quarantine)
    changelog.first_broken(spark.read.parquet(quarantine)).write.mode("overwrite").parquet(os.path.join(out, "stopped_at"))
    return ledger.account_book_error_modes(spark, base)


def reverse_resends(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Reversals of all transactions that a resend booked again, kept in a table of their own.

    Called again with the same folder, it adds the reversals of new resends only.
    """
    table = os.path.join(folder or new_job_dir(spark, "reversals"), "reversals")
    ok = records.decode_transactions(T.read_table(spark, base, T.TXN_TABLE)).where(F.col("status") == S.OK)
    new, runs = totals.resend_reversals(ok), batch_ids(spark, table)
    if runs:
        written = read_batches(spark, table).where(F.col("batch_id").isin(runs))
        new = new.join(written.select("seq"), "seq", "left_anti")
    new.write.mode("overwrite").parquet(batch_folder(table, max(runs, default=-1) + 1))
    return read_batches(spark, table).drop("batch_id")


def publish_to_topics(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Run the count, window and account-book jobs and publish their results to output topics.

    The topics lie in ``topics`` as dumps that other jobs can read; returns all their records.
    """
    out = folder or new_job_dir(spark, "publish")
    jobs = {"company-count": (company_count_job, "company_counts", F.xxhash64("key")),
            "aggregated-account": (minute_window_job, "windows", F.unix_millis("window_start")),
            "corrected-account": (account_book_job, "account_totals", F.col("release_seq"))}
    found = []
    for topic, (job, table, order) in jobs.items():
        job_dir, topic_dir = os.path.join(out, topic), os.path.join(out, "topics", f"{topic}.parquet")
        job(spark, base, job_dir)
        fill = ("release_seq", C.fill_account_totals) if job is account_book_job else None
        publish_finished(spark, job_dir, table, topic_dir, order, fill=fill)
        found.append(T.read_raw(spark, topic_dir).select(F.lit(topic).alias("topic"), "partition", "offset", "key", "value"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def upsert_account_store(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the merged account store as a table and return its content.

    The store is rewritten whole from its inputs, so a re-run in the same folder leaves it equal.
    """
    path = os.path.join(folder or new_job_dir(spark, "account-store"), "account_store")
    ledger.upsert_account_store(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def application_entry(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Start the count, window and account-book jobs together, each with its own folder and
    checkpoint, drain them and report how many rows each has published."""
    out = folder or new_job_dir(spark, "application")
    jobs = {"count": (C.start_count, T.TXN_TABLE), "window": (C.start_windows, T.TXN_TABLE),
            "account-book": (C.start_account_book, T.CHANGE_TABLE)}
    running = [start(file_topic_stream(spark, base, table), os.path.join(out, name), os.path.join(out, name, "_checkpoint"))
               for name, (start, table) in jobs.items()]
    for query in running:
        run_to_end(query)
    published = {"count": C.latest_counts(spark, os.path.join(out, "count")),
                 "window": C.published_windows(spark, os.path.join(out, "window")),
                 "account-book": C.published_account_totals(spark, os.path.join(out, "account-book"))}
    count, window, book = (rows.agg(F.count("value").alias("rows")).select(F.lit(name).alias("job"), "rows")
                           for name, rows in published.items())
    return count.unionByName(window).unionByName(book)


def wall_clock_flush_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The flush job on the wall clock of the running job: totals per key and period.

    Returns the flush and drain rows of the account store.
    """
    out = _run(spark, base, T.TXN_TABLE, C.start_flush, "wall-clock-flush", folder, wall_clock=True)
    C.drain(spark, out)
    return C.account_store(spark, out).where("kind <> 'update'") \
        .select("period_start", "kind", "key", "ids", "debit", "credit")


def idle_topic_flush(spark: SparkSession, base: str, folder: str | None = None, interval_ms: int = 5_000) -> DataFrame:
    """Totals flushed by the wall clock while the topic falls silent, added up per account.

    The topic is landed once per record, and the flush job follows the landed table.  It goes on
    after the last record until the interval ends, then stops with nothing pending.
    """
    out = _run(spark, base, T.TXN_TABLE, J.start_ingest, "idle-flush", folder)
    landed = spark.readStream.schema(f"{J.TYPED_SCHEMA}, batch_id long").parquet(os.path.join(out, "transactions"))
    K.stop_when_flushed(K.start_wall_clock_flush(landed, out, os.path.join(out, "_flush_checkpoint"), interval_ms))
    ids = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("seqs", "ids"))))
    return K.flushes(spark, out).groupBy("key").agg(
        F.transform(ids, lambda x: x["ids"]).alias("ids"), F.sum("debit").cast("decimal(38,6)").alias("debit"),
        F.sum("credit").cast("decimal(38,6)").alias("credit"), F.count("*").alias("flushes"))


def changelog_delta_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Retractions and additions of keyed changes, from a stream that remembers each key's last change."""
    out = _run(spark, base, T.CHANGE_TABLE, K.start_deltas, "deltas", folder)
    return read_batches(spark, os.path.join(out, "deltas")).drop("batch_id")


def take_over_count_job(spark: SparkSession, base: str, folder: str | None = None,
                        group: str = "balance-counter", topic: str = "ledger.txn") -> DataFrame:
    """Count job that takes over from the stopped consumers of ``group``: their counts, its own, and both.

    Each partition starts at the group's saved offset, one without any at its latest record.  The
    old counts are those of the records before the saved offsets.
    """
    out = folder or new_job_dir(spark, "take-over")
    raw = T.read_table(spark, base, T.TOPIC_TABLES[topic])
    points = ledger.resume_points(spark, base).where((F.col("group_id") == group) & (F.col("topic") == topic))
    behind = offsets.consumed_runs(raw, points)
    before = raw.join(behind.where("committed").select("partition", "last_offset"), "partition").where("offset <= last_offset")
    C.take_over_count(out, totals.count_by_company(records.counted_transactions(before)), behind)
    _run(spark, base, T.TOPIC_TABLES[topic], C.start_count, "take-over", out)
    counts = read_batches(spark, os.path.join(out, "counts")).groupBy("companyId").agg(
        F.coalesce(F.max(F.when(F.col("batch_id") == -1, F.col("count"))), F.lit(0)).alias("carried"), F.max("count").alias("count"))
    return counts.select(company_key().alias("key"), "carried", (F.col("count") - F.col("carried")).alias("added"), "count")
