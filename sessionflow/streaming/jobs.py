"""Streaming sessionization jobs: compact and full sessions as changelogs, plus late rows.

Each job reads a stream and joins its micro-batches, one or several at a time, with the sessions stored
so far, writing what changed to the last batch's partition (``seq=<batch id>``) of a changelog table.
A batch retried after a failure rewrites the same partition, so the table is exactly-once.
Progress lives in the checkpoint folder and the sessions in the changelog, so a stopped
job resumes where it stopped and a new work folder replays the whole input.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.config import SessionSettings
from sessionflow.functions.keys import KEY, session_id
from sessionflow.functions.money import PARTS_TYPE, balance_change, joined
from sessionflow.functions.times import NANOS_PER_MILLI, event_millis, millis_to_timestamp
from sessionflow.operators import ledger
from sessionflow.operators.transactions import flatten, late_arrivals, wins, with_event_millis
from sessionflow.sinks.files import write_table
from sessionflow.sources.tables import read_stream_table
from sessionflow.streaming.changes import SessionChangelog, read_changes
from sessionflow.streaming.state import latest_per_identity, sessionize_changes
from sessionflow.streaming.tables import compact_measures

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COMPACT_MEASURES = [("total_win_amount", "sum"), ("total_wins", "sum")]
COMPACT_TOTALS = f"total_win_amount {PARTS_TYPE}, total_wins long"
FULL_TOTALS = f"win {PARTS_TYPE}, wager {PARTS_TYPE}, wins long, wagers long"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless the session chose a store.

    Changelog checkpointing uploads only each batch's changes instead of a full
    snapshot, which keeps per-batch commits short as state grows.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changelog, None) in (None, ""):
        spark.conf.set(changelog, "true")


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle partitions for the queries started inside.

    A streaming query takes over ``spark.sql.shuffle.partitions`` when it starts. Size it to
    the cluster's cores and one batch rather than to batch jobs' needs.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def compact_changes(flat: DataFrame, settings: SessionSettings, retention: bool) -> DataFrame:
    """Changelog of compact sessions from flattened transactions, as a stream for a sink of the caller's own.

    It keeps its state in Spark's state store and folds it in Python, key by key; the jobs below keep theirs
    in tables, which takes many more keys a batch. See :func:`prefer_rocksdb_state`.

    With ``retention``, wins that arrived more than ``retention_ms`` after their
    event time are dropped, and sessions are closed once no accepted row can
    reach them: the watermark trails the newest event by retention plus one gap,
    so an accepted row is never behind it. An event dated ahead of its arrival
    counts from its arrival, or it would push the watermark past rows still to come.
    """
    accepted = wins(flat)
    if retention:
        accepted = accepted.where(~late_arrivals(settings.retention_ms))
    events = with_event_millis(accepted).select(
        *KEY, "t", *([F.least("ts", "arrived_at").alias("event_ts")] if retention else []),
        F.col("amount").alias("total_win_amount"), F.lit(1).cast("long").alias("total_wins"),
    )
    close_after = watermark = None
    if retention:
        watermark = ("event_ts", f"{settings.retention_ms + settings.gap_ms} milliseconds")
        close_after = settings.gap_ms
    return sessionize_changes(
        events, KEY, "t", settings.gap_ms, COMPACT_MEASURES, exact=["total_win_amount"],
        close_after=close_after, watermark=watermark,
    )


def compact_changelog(work_dir: str, settings: SessionSettings, retention: bool = False, join_after: int = 1,
                      every_change: bool = False) -> SessionChangelog:
    """The changelog of compact sessions in ``work_dir``."""
    return SessionChangelog(f"{work_dir}/changelog", settings.gap_ms, compact_measures(), COMPACT_TOTALS,
                            settings.retention_ms if retention else None, join_after, every_change)


def _write_compact_changes(flat: DataFrame, settings: SessionSettings, changelog: SessionChangelog, work_dir: str) -> StreamingQuery:
    """Start the query that appends each micro-batch's wins to ``changelog``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        accepted = wins(batch)
        if changelog.retention is not None:
            accepted = accepted.where(~late_arrivals(settings.retention_ms))
        # An event dated ahead of its arrival counts from its arrival, or it would close sessions that still get rows.
        seen = event_millis(F.least("ts", "arrived_at")).alias("seen")
        changelog.append(with_event_millis(accepted).select(*KEY, "t", "amount", seen), batch_id)

    return start(flat, step, f"{work_dir}/checkpoint/sessions")


def _write_full_changes(ledger_rows: DataFrame, changelog: SessionChangelog, work_dir: str) -> StreamingQuery:
    """Start the query that appends each micro-batch's balance changes to ``changelog``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        events = ledger.usable(batch).select(
            F.col("session").alias("sid"), F.col("userId").cast("string").alias("userId"),
            F.col("gameId").cast("string").alias("gameId"), F.col("event_ns").alias("t"),
            balance_change(F.col("balanceBefore"), F.col("balanceAfter")).alias("change"),
        )
        changelog.append(events, batch_id)

    return start(ledger_rows, step, f"{work_dir}/checkpoint/sessions")


def start(rows: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available and stop; the checkpoint makes a later start continue with newer input."""
    return rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def write_late_rows(flat: DataFrame, settings: SessionSettings, late_dir: str, checkpoint: str) -> StreamingQuery:
    """Side output: the wins a retention-limited sessionization drops, with their lateness."""
    late = wins(flat).where(late_arrivals(settings.retention_ms))
    lateness = F.call_function("div", F.unix_micros("arrived_at") - F.unix_micros("ts"), F.lit(1000).cast("long"))
    rows = late.select("tx_id", *KEY, "amount", "ts", "arrived_at", lateness.alias("lateness_ms"))
    return (
        rows.writeStream.format("parquet").option("path", late_dir).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


def read_changelog(spark: SparkSession, changelog_dir: str, totals: str = COMPACT_TOTALS) -> DataFrame:
    """The changelog table, with ``seq`` as a long; empty before the first batch."""
    return read_changes(spark, changelog_dir, totals)


def compact_changelog_rows(changes: DataFrame) -> DataFrame:
    """Changelog rows in the published form: seq, op and the compact session columns."""
    return changes.select(
        "seq", "op", *KEY,
        millis_to_timestamp("start").alias("window_start"),
        millis_to_timestamp("end").alias("window_end"),
        F.when(F.col("op") != "delete", session_id()).alias("session_id"),
        F.when(F.col("op") != "delete", joined(F.col("total_win_amount")))
        .alias("total_win_amount"),
        F.when(F.col("op") != "delete", F.col("total_wins").cast("long")).alias("total_wins"),
    )


def final_compact_sessions(changes: DataFrame) -> DataFrame:
    """The session table a compact changelog describes once all of it is applied."""
    latest = latest_per_identity(changes, KEY)
    return latest.select(
        *KEY,
        millis_to_timestamp("start").alias("window_start"),
        millis_to_timestamp("end").alias("window_end"),
        session_id().alias("session_id"),
        joined(F.col("total_win_amount")).alias("total_win_amount"),
        F.col("total_wins").cast("long").alias("total_wins"),
    )


def closed_compact_sessions(changes: DataFrame) -> DataFrame:
    """Sessions the job closed (evicted) because no accepted event could still reach them."""
    closed = changes.where(F.col("op") == "close")
    return closed.select(
        *KEY,
        millis_to_timestamp("start").alias("window_start"),
        millis_to_timestamp("end").alias("window_end"),
        session_id().alias("session_id"),
        joined(F.col("total_win_amount")).alias("total_win_amount"),
        F.col("total_wins").cast("long").alias("total_wins"),
    )


def final_full_sessions(changes: DataFrame) -> DataFrame:
    """The full session table a full-session changelog describes; duration is the span."""
    latest = latest_per_identity(changes, KEY)
    typed = latest.select(
        *KEY, "start", "end",
        joined(F.col("win")).alias("win"), joined(F.col("wager")).alias("wager"), "wins", "wagers",
    )
    return ledger.finish_full(typed, duration=(F.col("end") - F.col("start")).cast("double") / 1e9)


def run_compact_session_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    settings: SessionSettings = SessionSettings(),
    retention: bool = True,
    files_per_batch: int | None = 1,
    partitions: int | None = None,
    late_output: bool = True,
    output: str | None = None,
    join_after: int = 1,
    every_change: bool = False,
) -> DataFrame:
    """Sessionize the transaction files under ``source_dir`` as a stream; returns the final sessions.

    The changelog goes to ``work_dir/changelog`` and, with ``retention`` and
    ``late_output``, the too-late rows to ``work_dir/late``. The final sessions are
    written to ``output`` when given. Calling it again with the same
    ``work_dir`` resumes from the checkpoint over files that arrived since.
    Every ``join_after`` micro-batches are joined with the stored sessions together, which is much faster. The
    changelog then tells what they changed together or, with ``every_change`` (not with ``retention``), what each did.
    """
    flat = flatten(read_stream_table(spark, source_dir, "game_transactions", files_per_batch))
    changelog = compact_changelog(work_dir, settings, retention, join_after, every_change)
    with state_partitions(spark, partitions):
        queries = [_write_compact_changes(flat, settings, changelog, work_dir)]
        if retention and late_output:
            # Stateless, so its batch size does not change its rows: take whatever has landed at once.
            landed = flatten(read_stream_table(spark, source_dir, "game_transactions"))
            queries.append(write_late_rows(landed, settings, f"{work_dir}/late", f"{work_dir}/checkpoint/late"))
    for q in queries:
        q.awaitTermination()
    changelog.finish(spark)
    sessions = final_compact_sessions(read_changelog(spark, f"{work_dir}/changelog"))
    return write_table(sessions, output) if output else sessions


def run_full_session_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    settings: SessionSettings = SessionSettings(),
    files_per_batch: int | None = 1,
    partitions: int | None = None,
    output: str | None = None,
    join_after: int = 1,
) -> DataFrame:
    """Build full sessions from ledger files under ``source_dir`` as a stream; returns the final sessions.

    Rows the job cannot use go to ``work_dir/rejects`` with their reason,
    and the final sessions to ``output`` when given. ``join_after`` is as in :func:`run_compact_session_stream`.
    """
    rows = read_stream_table(spark, source_dir, "ledger_transactions", files_per_batch)
    rejects = ledger.checked(rows).where(F.col("reason").isNotNull()).drop("event_ns")
    changelog = SessionChangelog(f"{work_dir}/changelog", settings.gap_ms * NANOS_PER_MILLI,
                                 ledger.change_measures(F.col("change")), FULL_TOTALS, join_after=join_after)
    with state_partitions(spark, partitions):
        sessions = _write_full_changes(rows, changelog, work_dir)
    queries = [
        sessions,
        rejects.writeStream.format("parquet").option("path", f"{work_dir}/rejects")
        .option("checkpointLocation", f"{work_dir}/checkpoint/rejects").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()
    changelog.finish(spark)
    sessions = final_full_sessions(read_changelog(spark, f"{work_dir}/changelog", FULL_TOTALS))
    return write_table(sessions, output) if output else sessions
