"""Streaming jobs that carry tables from one micro-batch to the next.

The jobs keep what they need of the past (stream time, open windows, pending totals, counts,
live keys, held values) in tables with one folder per micro-batch.  Batch ``n`` reads what
the last batch before it wrote, so a batch that is run again writes the same content, and a
job started again on the same folder goes on where it stopped.

Records are told apart by partition and offset (:mod:`positions`), so a record counts once however
often and in whatever order it is exported.  The window, flush and account-book jobs follow the order
of seq: a record that comes after a batch with a higher seq goes to their quarantine with the reason
``out_of_order``.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas as S
from ledgerflow.functions.keys import company_key
from ledgerflow.functions.timeutil import epoch_ms
from ledgerflow.operators import changelog, emission, ordering, records, windows
from ledgerflow.operators.id_lists import with_ids, with_ids_so_far
from ledgerflow.operators.totals import ACCOUNT
from ledgerflow.streaming import positions
from ledgerflow.streaming.tables import batch_folder, batch_ids, last_batch, read_batches, start_job

QUARANTINE_COLUMNS = ["seq", "partition", "offset", "ts", "key", "value", "reason"]
_PROGRESS = "seq long, clock_us long"


class Progress(NamedTuple):
    """How far a job has read: the largest seq, and stream time in microseconds."""

    seq: int | None = None
    clock_us: int | None = None


def progress(spark: SparkSession, table_dir: str, before: int | None = None) -> Progress:
    """Progress after the last batch, or after the last one before batch ``before``."""
    last = last_batch(spark, os.path.join(table_dir, "progress"), before)
    return Progress(*last.select("seq", "clock_us").first()) if last is not None else Progress()


class BrokenPayload(Exception):
    """A payload that can't be read stopped a job that is set to fail on it."""


class _Batch:
    """The new records of a micro-batch, decoded once; ``late`` are those that an ordered job can't take.

    With ``partitions``, records wait until each of these has landed a record with their seq or a higher one.
    """

    def __init__(self, batch: DataFrame, batch_id: int, table_dir: str, decode=records.with_decoded, ordered: bool = True,
                 partitions: list[int] | None = None):
        self.spark, self.id, self.dir = batch.sparkSession, batch_id, table_dir
        self.before = progress(self.spark, table_dir, batch_id)
        self.new = decode(positions.new_records(batch, batch_id, table_dir)).persist()
        ready = self._ready(partitions)
        late = F.lit(False) if self.before.seq is None or not ordered else F.col("seq") <= self.before.seq
        self.late, self.records = ready.where(late), ready.where(~late)
        ok_time = F.when(F.col("status") == S.OK, F.unix_micros("ts"))
        reached = self.records.agg(F.max("seq"), F.max(ok_time)).first()
        self.after = Progress(*(max((v for v in pair if v is not None), default=None)
                                for pair in zip(self.before, reached)))

    def _ready(self, partitions: list[int] | None) -> DataFrame:
        """New and waiting records that no partition can precede any more; the others are carried on."""
        waiting = self.carried("waiting")
        if partitions is None and waiting is None:
            return self.new
        landed = self.new if waiting is None else self.new.unionByName(waiting.select(self.new.columns))
        ready = F.lit(True)
        if partitions is not None:
            reached, before = landed.select("partition", "seq"), self.carried("reached")
            self.write((reached if before is None else reached.unionByName(before)).groupBy("partition").agg(F.max("seq").alias("seq")), "reached")
            # One row per partition of the topic.
            ends = dict(last_batch(self.spark, os.path.join(self.dir, "reached"), self.id + 1).collect())
            ready = F.col("seq") <= min(ends[p] for p in partitions) if ends.keys() >= set(partitions) else F.lit(False)
        self.write(landed.where(~ready), "waiting")
        return landed.where(ready)

    def carried(self, table: str) -> DataFrame | None:
        return last_batch(self.spark, os.path.join(self.dir, table), self.id)

    def write(self, df: DataFrame, table: str, **options) -> None:
        df.write.mode("overwrite").options(**options).parquet(batch_folder(os.path.join(self.dir, table), self.id))

    def quarantine(self, rejected: DataFrame, reason: Column | str = "status") -> None:
        self.write(rejected.withColumn("reason", F.col(reason) if isinstance(reason, str) else reason)
                   .unionByName(self.late.withColumn("reason", F.lit("out_of_order")))
                   .select(*QUARANTINE_COLUMNS), "quarantine")

    def splits(self) -> list[float]:
        return ordering.seq_splits(self.records.select("seq"))

    def clocked(self, splits: list[float]) -> DataFrame:
        """Ok records with stream time, which goes on from the batch before."""
        ok = self.records.where(F.col("status") == S.OK).select("seq", "ts", *S.TXN_FIELDS)
        run = windows.stream_time(ok, splits).drop("behind_ms")
        if self.before.clock_us is None:
            return run
        return run.withColumn("clock", F.greatest("clock", F.timestamp_micros(F.lit(self.before.clock_us))))

    def finish(self) -> None:
        positions.write_positions(self.new, self.id, self.dir)
        self.write(self.spark.createDataFrame([self.after], _PROGRESS).coalesce(1), "progress")
        self.new.unpersist()


def start_count(raw_stream: DataFrame, table_dir: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Count job: publishes the count of every company that a batch changes, as keyed text.

    Records that don't count go to the quarantine with their status as the reason, or
    ``missing_company`` for one that is otherwise ok.
    """
    def write(frame: DataFrame, batch_id: int) -> None:
        b = _Batch(frame, batch_id, table_dir, ordered=False)
        counts = F.col("status").isin(*S.COUNTED_STATUSES) & F.col("companyId").isNotNull()
        b.quarantine(b.records.where(~counts),
                     F.when(F.col("status") == S.OK, "missing_company").otherwise(F.col("status")))
        new = b.records.where(counts).groupBy("companyId").agg(F.count(F.lit(1)).alias("count")) \
            .withColumn("changed", F.lit(True))
        held = b.carried("counts")
        if held is not None:
            new = new.unionByName(held.select("companyId", "count", F.lit(False).alias("changed"))) \
                .groupBy("companyId").agg(F.sum("count").alias("count"), F.max("changed").alias("changed"))
        b.write(new, "counts")
        current = last_batch(b.spark, os.path.join(table_dir, "counts"), batch_id + 1)
        b.write(current.where("changed").select(company_key().alias("key"), F.col("count").cast("string").alias("value")),
                "company_counts")
        b.finish()

    return start_job(raw_stream, checkpoint, write, available_now=available_now)


def take_over_count(table_dir: str, counts: DataFrame, landed: DataFrame) -> None:
    """Let a new count job in ``table_dir`` go on from where other consumers stopped.

    ``counts`` (companyId, count) are theirs, and ``landed`` (partition, first_offset, last_offset) the
    records that the new job leaves out.  Both stand for a batch before the job's first one.
    """
    counts.select("companyId", "count", F.lit(False).alias("changed")) \
        .write.mode("overwrite").parquet(batch_folder(os.path.join(table_dir, "counts"), -1))
    landed.select(*positions.RUN, F.lit(0).cast("long").alias("new_records")) \
        .write.mode("overwrite").parquet(batch_folder(os.path.join(table_dir, "offsets"), -1))


def latest_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The last published count per company key."""
    out = read_batches(spark, os.path.join(table_dir, "company_counts"))
    return out.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def start_windows(raw_stream: DataFrame, table_dir: str, checkpoint: str, size_ms: int = windows.MINUTE_MS,
                  grace_ms: int = windows.GRACE_MS, available_now: bool = True,
                  partitions: list[int] | None = None) -> StreamingQuery:
    """Window job: publishes each window's account totals once, when stream time closes it.

    Records later than the grace are dropped.  Only the records of windows still open are
    carried on.  Name the topic's ``partitions`` where some may run ahead: records then wait for
    the slowest one.  A run without it takes up all that still wait.
    """
    def write(frame: DataFrame, batch_id: int) -> None:
        b = _Batch(frame, batch_id, table_dir, partitions=partitions)
        b.quarantine(b.records.where(F.col("status") != S.OK))
        kept = windows.classify_lateness(b.clocked(b.splits()), size_ms, grace_ms).where(~F.col("late"))
        held = b.carried("open_windows")
        if held is not None:
            kept = kept.unionByName(held.select(kept.columns))
        final = b.spark.range(1).select(F.timestamp_micros(F.lit(b.after.clock_us).cast("long")).alias("final_clock"))
        closed, still_open = windows.split_closed(kept, final, grace_ms)
        b.write(still_open, "open_windows")
        b.write(windows.publish_windows(windows.window_totals(closed)), "windows")
        b.finish()

    return start_job(raw_stream, checkpoint, write, available_now=available_now)


def published_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every window published so far: key, window_start, value and its ``batch_id``."""
    return read_batches(spark, os.path.join(table_dir, "windows"))


def start_flush(raw_stream: DataFrame, table_dir: str, checkpoint: str, period_ms: int = emission.FLUSH_MS,
                wall_clock: bool = False, available_now: bool = True) -> StreamingQuery:
    """Flush job: writes update and flush rows to the account store.

    An update is stored with the one id that it adds; :func:`account_store` lists the ids of its period.
    Totals restart with every period of stream time, or of the clock on the wall at the start
    of each batch.  Records of the current period are carried on until it ends or
    :func:`drain` empties them; call that when the job has stopped.
    """
    def write(frame: DataFrame, batch_id: int) -> None:
        b = _Batch(frame, batch_id, table_dir)
        b.quarantine(b.records.where(F.col("status") != S.OK))
        splits = b.splits()
        clocked = b.clocked(splits).select("seq", *S.TXN_FIELDS, "clock")
        if wall_clock:
            clocked = clocked.withColumn("clock", F.current_timestamp())
        held = b.carried("pending")
        if held is not None and not _drained(b.spark, table_dir, batch_id):
            clocked = clocked.unionByName(held.select(clocked.columns))
        period = F.floor(epoch_ms("clock") / period_ms)
        # Written first: the wall clock must not move between the rows and what is carried on.
        b.write(clocked.withColumn("period", period), "current")
        rows = last_batch(b.spark, os.path.join(table_dir, "current"), batch_id + 1)
        updates = emission.period_updates(rows.drop("period"), splits, period_ms)
        b.write(updates if b.before.seq is None else updates.where(F.col("seq") > b.before.seq), "updates")
        emission.period_ends(rows.drop("period"), period_ms).where("kind = 'flush'") \
            .write.mode("overwrite").parquet(_store(table_dir, batch_id, "run"))
        newest = rows.agg(F.max("period").alias("newest"))
        b.write(rows.join(F.broadcast(newest), F.col("period") == F.col("newest")).drop("period", "newest"), "pending")
        b.finish()

    return start_job(raw_stream, checkpoint, write, available_now=available_now)


def _store(table_dir: str, batch_id: int, stage: str) -> str:
    return os.path.join(batch_folder(os.path.join(table_dir, "account_store"), batch_id), f"stage={stage}")


def _drained(spark: SparkSession, table_dir: str, before: int | None = None) -> bool:
    """True if the totals pending after the last batch (before ``before``) were drained."""
    ids = batch_ids(spark, os.path.join(table_dir, "pending"), before)
    return bool(ids) and max(ids) in batch_ids(spark, os.path.join(table_dir, "account_store"), before, "stage=stop/_SUCCESS")


def drain(spark: SparkSession, table_dir: str, period_ms: int = emission.FLUSH_MS) -> None:
    """Write the pending totals of a stopped flush job to the store; its next run starts from zero.

    Draining again changes nothing.
    """
    ids = batch_ids(spark, os.path.join(table_dir, "pending"))
    if ids and not _drained(spark, table_dir):
        pending = last_batch(spark, os.path.join(table_dir, "pending"))
        emission.period_ends(pending, period_ms).where("kind = 'drain'").write.mode("overwrite").parquet(_store(table_dir, max(ids), "stop"))


def account_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of the flush job's account store, with ``batch_id`` and ``stage``."""
    ends = read_batches(spark, os.path.join(table_dir, "account_store"))
    # Totals start from zero after a drain too, so ids are listed between one and the next.
    drained = sorted(batch_ids(spark, os.path.join(table_dir, "account_store"), marker="stage=stop/_SUCCESS"))
    updates = read_batches(spark, os.path.join(table_dir, "updates")) \
        .withColumn("run", F.size(F.filter(F.lit(drained).cast("array<int>"), lambda d: d < F.col("batch_id"))))
    account = ["key", "period_start", "run"]
    listed = emission.update_rows(with_ids_so_far(updates, account, "number", "id"), "batch_id")
    return listed.withColumn("stage", F.lit("run")).unionByName(ends)


def start_account_book(raw_changes: DataFrame, table_dir: str, checkpoint: str, hold_ms: int = emission.HOLD_MS,
                       available_now: bool = True, on_broken: str = "delete") -> StreamingQuery:
    """Account-book job: publishes corrected account totals, at most once per ``hold_ms`` and account.

    Carried on are the live value of each key, the ids still in each account with their amounts,
    stream time, and each held value with the time its hold began.  Rejected payloads go to the
    quarantine.  A published total is stored without its ids; :func:`published_account_totals` lists them.

    A payload that can't be read deletes its key (``on_broken="delete"``), leaves it (``"quarantine"``) or
    stops the job (``"fail"``) with :class:`BrokenPayload` once the changes before it are published.  The
    stopped batch is run again by the next start, which may choose another way.
    """
    if on_broken not in changelog.ON_BROKEN:
        raise ValueError(f"on_broken is one of {', '.join(changelog.ON_BROKEN)}, not {on_broken}")

    def decode(raw: DataFrame) -> DataFrame:
        changes = changelog.decode_change_records(raw)
        return changelog.keep_broken_keys(changes) if on_broken == "quarantine" else changes

    def write(frame: DataFrame, batch_id: int) -> None:
        b = _Batch(frame, batch_id, table_dir, decode)
        broken = changelog.first_broken(b.records).first() if on_broken == "fail" else None
        if broken:
            b.records = b.records.where(F.col("seq") < broken.seq)
        b.quarantine(b.records.where(~F.col("status").isin(S.OK, S.TOMBSTONE) | F.col("key").isNull()),
                     F.when(F.col("key").isNull(), "missing_key").otherwise(F.col("status")))
        since = -1 if b.before.seq is None else b.before.seq

        changes = changelog.effective_changes(b.records).select("seq", "ts", "key", "action", *changelog.VALUE)
        live = b.carried("live_keys")
        if live is not None:
            changes = changes.unionByName(live)
        b.write(changes.groupBy("key").agg(F.max_by(F.struct(*[c for c in changes.columns if c != "key"]), "seq").alias("l"))
                .select("key", "l.*").where(F.col("action") == changelog.UPSERT), "live_keys")
        b.write(changelog.changelog_deltas(changes, with_ts=True).where(F.col("seq") > since), "deltas")
        deltas = last_batch(b.spark, os.path.join(table_dir, "deltas"), batch_id + 1)
        touched, held = changelog.touched_accounts(deltas), b.carried("held")
        if held is not None:
            touched = touched.unionByName(held.select(touched.columns))

        history, entries = deltas, b.carried("account_ids")
        if entries is not None:
            account = F.struct(*ACCOUNT).alias("_account")
            history = entries.unionByName(deltas)
            deltas = entries.withColumn("_account", account) \
                .join(touched.select(account).distinct(), "_account", "left_semi").drop("_account").unionByName(deltas)
        b.write(changelog.surviving_additions(history), "account_ids")

        splits = b.splits()
        updates = changelog.account_balance_updates(deltas, splits).where(F.col("seq") > since).drop("live_ids")
        if held is not None:
            updates = updates.unionByName(held.select(updates.columns))
        time_splits = ordering.seq_splits(b.records.select(F.unix_micros("ts").alias("t")), "t")
        holds = emission.account_holds(touched, splits, time_splits, hold_ms, b.before.clock_us)
        b.write(emission.held_totals(holds, updates), "holds")
        holds = last_batch(b.spark, os.path.join(table_dir, "holds"), batch_id + 1)
        # A value held since an earlier batch has the ids that its account had when that batch ended.
        b.write(holds.where("release_seq IS NOT NULL").select(
            "release_seq", F.col("account").alias("key"), F.to_json(F.struct(*ACCOUNT, "debit", "credit"), {"ignoreNullFields": "false"}).alias("value"),
            *ACCOUNT, F.greatest("src_seq", F.lit(since)).alias("as_of")), "account_totals", compression="zstd")
        # The held value stands for the update that began the hold, so that its end stays the same.
        b.write(holds.where("release_seq IS NULL").select(
            F.col("first_seq").alias("seq"), F.timestamp_micros("first_us").alias("ts"), *ACCOUNT, "debit", "credit"), "held")
        if broken:
            b.new.unpersist()
            raise BrokenPayload(f"{broken.reason} payload at partition {broken.partition}, offset {broken.offset}, seq {broken.seq}")
        reached = touched.agg(F.max(F.unix_micros("ts"))).first()[0]
        b.after = b.after._replace(clock_us=max((t for t in (b.before.clock_us, reached) if t is not None), default=None))
        b.finish()

    return start_job(raw_changes, checkpoint, write, available_now=available_now)


def _with_ids(published: DataFrame, deltas: DataFrame) -> DataFrame:
    """Published totals with the ids that their accounts held, put in front of the stored value."""
    number = F.row_number().over(Window.partitionBy(*ACCOUNT).orderBy("as_of", "release_seq"))
    listed = with_ids(published, changelog.id_lifetimes(deltas), ACCOUNT, number, "as_of")
    return listed.withColumn("value", F.concat(F.lit('{"ids":'), F.to_json("ids"), F.lit(","), F.expr("substring(value, 2)")))


def fill_account_totals(placed: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Topic records of a batch's releases (key, release_seq and their place in the topic) with their values.

    Values hold whole id lists, so they are made where the records are written and never moved.
    """
    spark = placed.sparkSession
    published, deltas = (last_batch(spark, os.path.join(table_dir, t), batch_id + 1) for t in ("account_totals", "deltas"))
    entries = last_batch(spark, os.path.join(table_dir, "account_ids"), batch_id)
    known = deltas if entries is None else entries.unionByName(deltas)
    return _with_ids(published.join(placed, ["key", "release_seq"]), known).select("seq", "partition", "offset", "ts", "key", "value")


def published_account_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every release of the account-book job: release_seq, key, value and its ``batch_id``."""
    published, deltas = (read_batches(spark, os.path.join(table_dir, t)) for t in ("account_totals", "deltas"))
    return _with_ids(published, deltas.drop("batch_id")).select("release_seq", "key", "value", "batch_id")
