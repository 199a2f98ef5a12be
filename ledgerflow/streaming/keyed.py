"""Stream jobs whose memory is Spark's keyed state: one small entry per account or change key.

A micro-batch reads and writes the state of its own keys only, so it costs about its own size.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerflow import schemas as S
from ledgerflow.functions.keys import flush_key
from ledgerflow.operators import changelog, emission
from ledgerflow.session import DEFAULT_CONF
from ledgerflow.streaming.tables import batch_folder, start_job

_FLUSH = "key string, flushed_at timestamp, seqs array<long>, ids array<long>, debit decimal(38,6), credit decimal(38,6)"
_VALUE = "id long, companyId long, accountId long, debit decimal(28,6), credit decimal(28,6)"


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _start_keyed(df: DataFrame, checkpoint: str, write, **options) -> StreamingQuery:
    """Start a job whose keyed state needs the RocksDB state store, whatever the session's setting is."""
    conf = df.sparkSession.conf
    before = conf.get(_PROVIDER)
    conf.set(_PROVIDER, DEFAULT_CONF[_PROVIDER])
    try:
        return start_job(df, checkpoint, write, **options)  # the query keeps the settings that it starts with
    finally:
        conf.set(_PROVIDER, before)


class _GatherUntilFlush(StatefulProcessor):
    """Gathers one account's transactions until the interval on the wall ends."""

    def __init__(self, interval_ms: int):
        self.interval_ms = interval_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", "seq long, id long, debit decimal(28,6), credit decimal(28,6)")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if not self.pending.exists():
            now = timerValues.getCurrentProcessingTimeInMs()
            self.handle.registerTimer((now // self.interval_ms + 1) * self.interval_ms)
        self.pending.appendList([(r.seq, r.id, r.debit, r.credit) for r in rows])
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        held = sorted(self.pending.get(), key=lambda r: r[0])
        self.pending.clear()
        yield Row(key=key[0], flushed_at=expiredTimerInfo.getExpiryTimeInMs(), seqs=[r[0] for r in held],
                  ids=[r[1] for r in held], debit=sum(r[2] for r in held), credit=sum(r[3] for r in held))

    def close(self) -> None:
        pass


def start_wall_clock_flush(transactions: DataFrame, table_dir: str, checkpoint: str, interval_ms: int = emission.FLUSH_MS,
                           poll_ms: int = 1_000) -> StreamingQuery:
    """Flush each account's gathered totals when an interval of the wall clock ends, with or without new records.

    ``transactions`` is a stream of typed transactions, each once, such as the table that the ingest job
    lands.  Flushes go to the table ``flushes``: ids in seq order with their ``seqs``, and their sums.
    Flushed totals are cleared, so the next interval starts from zero.
    """
    rows = transactions.select(flush_key().alias("key"), "seq", "id", "debit", "credit")
    flushed = rows.groupBy("key").transformWithState(
        _GatherUntilFlush(interval_ms), _FLUSH.replace("flushed_at timestamp", "flushed_at long"), "append", "processingTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("flushed_at", F.timestamp_millis("flushed_at")).write.mode("overwrite") \
            .parquet(batch_folder(os.path.join(table_dir, "flushes"), batch_id))

    return _start_keyed(flushed, checkpoint, write, available_now=False, every_ms=poll_ms)


def stop_when_flushed(query: StreamingQuery, poll_s: float = 0.5) -> None:
    """Stop a flush job once its input has fallen silent and nothing is pending."""
    try:
        while query.isActive:
            last = query.lastProgress
            if last and not last.numInputRows and not sum(s.numRowsTotal for s in last.stateOperators):
                break
            time.sleep(poll_s)
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def flushes(spark: SparkSession, table_dir: str) -> DataFrame:
    """All flushes written so far."""
    return spark.read.schema(f"{_FLUSH}, batch_id long").parquet(os.path.join(table_dir, "flushes"))


class _Deltas(StatefulProcessor):
    """Turns each change of one key into the removal of its live value and the addition of the new one."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", f"seq long, live boolean, {_VALUE}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        last = self.last.get() if self.last.exists() else (-1, False, *[None] * len(changelog.VALUE))
        for r in sorted(rows, key=lambda r: r.seq):
            if r.seq <= last[0]:  # a copy, or a change that a later one has replaced already
                continue
            value = tuple(r[c] for c in changelog.VALUE)
            for sign, found in ((-1, last[2:] if last[1] else None), (1, value if r.action == changelog.UPSERT else None)):
                if found:
                    yield Row(seq=r.seq, ts=r.ts, key=key[0], sign=sign, **dict(zip(changelog.VALUE, found)))
            last = (r.seq, r.action == changelog.UPSERT, *value)
        self.last.update(last)

    def close(self) -> None:
        pass


def start_deltas(raw_changes: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the signed rows of :func:`changelog.changelog_deltas` as keyed changes arrive.

    The state holds each key's last change, deletes included.  A change older than its key's last one
    comes too late and alters nothing.
    """
    changes = changelog.effective_changes(changelog.with_actions(raw_changes)).select("seq", "ts", "key", "action", *changelog.VALUE)
    deltas = changes.groupBy("key").transformWithState(
        _Deltas(), f"seq long, ts timestamp, key string, sign int, {_VALUE}", "append", "none")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(os.path.join(table_dir, "deltas"), batch_id))

    return _start_keyed(deltas, checkpoint, write, available_now=available_now)
