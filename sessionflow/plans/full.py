"""Batch jobs over ledger rows, partial sessions and session changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import SessionSettings, new_run_dir
from sessionflow.functions.money import joined
from sessionflow.operators import changelog, ledger, pieces
from sessionflow.sinks.files import write_table
from sessionflow.sinks.session_store import add_pieces, stored_sessions
from sessionflow.sources.tables import read_table


def ledger_sessions(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Full sessions of usable ledger rows, for jobs that build on them."""
    return ledger.full_sessions(ledger.usable(read_table(spark, data_dir, "ledger_transactions")), settings.gap_ms)


def game_sessions_full(
    spark: SparkSession,
    data_dir: str,
    settings: SessionSettings = SessionSettings(),
    output: str | None = None,
    rejects_output: str | None = None,
) -> DataFrame:
    """Full sessions of ledger rows: bounds, duration, and wins and wagers from balances.

    Rows with a missing key or balance, or a date that is not a zoneless local
    date-time, go to ``rejects_output`` and the sessions to ``output``, by default in
    a new folder under the shared checkpoint folder.
    """
    run = new_run_dir(spark, "full-sessions")
    checked = ledger.checked(read_table(spark, data_dir, "ledger_transactions"))
    write_table(checked.where(F.col("reason").isNotNull()).drop("event_ns"), rejects_output or f"{run}/rejects")
    return write_table(ledger_sessions(spark, data_dir, settings), output or f"{run}/sessions")


def ledger_validation(
    spark: SparkSession,
    data_dir: str,
    clean_output: str | None = None,
    quarantine_output: str | None = None,
) -> DataFrame:
    """Ledger rows the full-session job cannot use: ``tx_id``, the date as given, the reason.

    They are written to ``quarantine_output`` and all others to ``clean_output``, by
    default in a new folder under the shared checkpoint folder.
    """
    run = new_run_dir(spark, "ledger-validation")
    rows = read_table(spark, data_dir, "ledger_transactions")
    checked = ledger.checked(rows)
    write_table(checked.where(F.col("reason").isNull()).select(*rows.columns), clean_output or f"{run}/clean")
    quarantine = checked.where(F.col("reason").isNotNull()).select("tx_id", "date", "reason")
    return write_table(quarantine, quarantine_output or f"{run}/quarantine")


def ledger_date_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ledger dates as nanosecond instants, microsecond timestamps and canonical text."""
    return ledger.normalized_dates(read_table(spark, data_dir, "ledger_transactions"))


def game_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily money wagered, won and kept per game, from the ledger rows that full sessions count."""
    return ledger.daily_revenue(ledger.usable(read_table(spark, data_dir, "ledger_transactions")))


def merge_partial_sessions(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Compact sessions from partial sessions that overlap or lie within the gap."""
    return pieces.merge_compact(pieces.usable_pieces(read_table(spark, data_dir, "partial_sessions")), settings.gap_ms)


def merge_full_sessions(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Full sessions from partial sessions: earliest start, latest end, summed totals."""
    return pieces.merge_full(pieces.usable_pieces(read_table(spark, data_dir, "partial_sessions")), settings.gap_ms)


def current_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current session table from the changelog in ``session_updates``."""
    return changelog.current_sessions(read_table(spark, data_dir, "session_updates"))


def session_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every session in ``session_updates``, to see the session table as of any batch."""
    return changelog.session_versions(read_table(spark, data_dir, "session_updates"))


def incremental_session_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: SessionSettings = SessionSettings(),
) -> DataFrame:
    """Fold partial sessions into a stored session table one ``batch_id`` at a time.

    Calling it again with the same ``store_dir`` (by default a new folder under the
    shared checkpoint folder) adds only pieces that the store has not counted yet.
    Returns the store as full sessions, with the duration as the span.
    """
    store_dir = store_dir or new_run_dir(spark, "session-store")
    add_pieces(read_table(spark, data_dir, "partial_sessions"), store_dir, settings.gap_ms)
    stored = stored_sessions(spark, store_dir)
    return ledger.finish_full(
        stored.withColumns({"win": joined(F.col("win")), "wager": joined(F.col("wager"))})
        .withColumnsRenamed({"start_ns": "start", "end_ns": "end"}),
        duration=(F.col("end") - F.col("start")).cast("double") / 1e9,
    )
