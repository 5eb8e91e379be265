"""Batch jobs over landed compact-model transactions (``game_transactions``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import SessionSettings, new_run_dir
from sessionflow.functions.keys import KEY, key_from_transaction, session_id
from sessionflow.functions.money import PARTS_TYPE, joined_total, money_total, split, split_total
from sessionflow.functions.times import millis_to_timestamp, utc_date
from sessionflow.operators.compact import compact_sessions, finish_compact
from sessionflow.operators.play import peak_players, session_streaks
from sessionflow.operators.reports import (
    approx_players_per_game,
    daily_game_summary,
    duration_percentiles,
    gap_sweep,
    hot_keys,
    identity_collisions,
    player_summary,
    retention_cohorts,
)
from sessionflow.operators.sessionize import Measure, count, label_events, largest, merge_intervals, sessionize, total
from sessionflow.operators.transactions import (
    first_deliveries,
    flatten,
    late_arrivals,
    problem,
    usable,
    wins,
    with_event_millis,
)
from sessionflow.sinks.files import write_partitions, write_table
from sessionflow.sources.tables import read_table


def winning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countable wins with their event time in whole milliseconds."""
    return with_event_millis(wins(flatten(read_table(spark, data_dir, "game_transactions"))))


def sessions_of_wins(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Compact sessions of every landed transaction, for jobs that build on them."""
    return compact_sessions(winning_events(spark, data_dir), settings.gap_ms)


def game_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: SessionSettings = SessionSettings(),
    output: str | None = None,
) -> DataFrame:
    """Compact sessions of every landed transaction.

    Rows with an incomplete key, no event time, or an amount that is not a finite
    positive number are dropped before sessions form, so they neither extend nor
    join a session. The sessions are written as parquet to ``output``, by default a
    new folder under the shared checkpoint folder.
    """
    return write_table(sessions_of_wins(spark, data_dir, settings), output or new_run_dir(spark, "game-sessions"))


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(read_table(spark, data_dir, "game_transactions"))


def session_signed_totals(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Sessions over every usable transaction with the signed rule.

    Losses and zero amounts count, so they extend and join sessions.
    ``total_amount`` sums the magnitudes of all amounts; ``net_wins`` counts rows
    with a positive amount minus the others, and can be negative.
    """
    events = with_event_millis(usable(_flat(spark, data_dir)))
    amount = F.col("amount")
    sessions = sessionize(
        events, KEY, "t", settings.gap_ms,
        [
            money_total("total_amount", F.abs(amount)),
            total("net_wins", F.when(amount > 0, F.lit(1)).otherwise(F.lit(-1)).cast("long")),
        ],
    )
    return sessions.select(
        *KEY,
        millis_to_timestamp("start").alias("window_start"),
        millis_to_timestamp("end").alias("window_end"),
        session_id().alias("session_id"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("net_wins").cast("long").alias("net_wins"),
    )


def deduplicated_game_sessions(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Compact sessions in which a redelivered transaction counts once.

    Among rows sharing a ``tx_id``, the first to arrive is kept; then the
    game_sessions rules apply, so ``total_wins`` counts distinct transactions.
    """
    events = with_event_millis(wins(first_deliveries(_flat(spark, data_dir))))
    return compact_sessions(events, settings.gap_ms)


def transaction_validation(
    spark: SparkSession,
    data_dir: str,
    clean_output: str | None = None,
    quarantine_output: str | None = None,
) -> DataFrame:
    """Quarantined transactions with the first check they fail.

    Clean rows pass unchanged to ``clean_output``; the quarantine (``tx_id,
    arrived_at, sid, userId, gameId, reason``) goes to ``quarantine_output`` and is
    returned. By default both are written to a new folder under the shared
    checkpoint folder.
    """
    run = new_run_dir(spark, "transaction-validation")
    landed = read_table(spark, data_dir, "game_transactions")
    checked = landed.select("*", *key_from_transaction("TransactionKey"))
    checked = checked.withColumn("reason", problem())
    write_table(checked.where(F.col("reason").isNull()).select(*landed.columns), clean_output or f"{run}/clean")
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "tx_id", "arrived_at", *KEY, "reason"
    )
    return write_table(quarantine, quarantine_output or f"{run}/quarantine")


def session_identity_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed session ids that two or more different keys share."""
    return identity_collisions(sessions_of_wins(spark, data_dir))


def hot_transaction_keys(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten keys with the most rows and their share of the table."""
    return hot_keys(_flat(spark, data_dir), top)


def game_daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and UTC day of session start: sessions, players, win totals."""
    return daily_game_summary(sessions_of_wins(spark, data_dir))


def player_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: sessions, games, win totals, first start, last end, longest session."""
    return player_summary(sessions_of_wins(spark, data_dir))


def player_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many players of each first week come back in later weeks."""
    return retention_cohorts(sessions_of_wins(spark, data_dir))


def session_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length per game."""
    return duration_percentiles(sessions_of_wins(spark, data_dir))


def approx_distinct_players_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per game over all transactions with a full key."""
    return approx_players_per_game(_flat(spark, data_dir))


SWEEP_GAPS_MS = (60_000, 600_000, 3_600_000, 70_000_000, 700_000_000)


def session_gap_sweep(spark: SparkSession, data_dir: str, gaps: tuple[int, ...] = SWEEP_GAPS_MS) -> DataFrame:
    """Session counts under several inactivity gaps, to help choose the gap."""
    return gap_sweep(winning_events(spark, data_dir), gaps)


def custom_session_aggregate(
    spark: SparkSession,
    data_dir: str,
    measures: list[Measure] | None = None,
    settings: SessionSettings = SessionSettings(),
) -> DataFrame:
    """Sessions of wins with caller-supplied totals in place of the built-in ones.

    Each ``Measure`` gives a fold over a session's events and the merge that
    combines partial results. The default reports the largest win, the number of
    wins of 100 or more, and the sum of squared amounts.
    """
    amount = F.col("amount")
    measures = measures or [
        largest("largest_win", amount),
        count("big_wins", amount >= 100),
        money_total("sum_of_squares", amount * amount),
    ]
    sessions = sessionize(winning_events(spark, data_dir), KEY, "t", settings.gap_ms, measures)
    return sessions.select(
        *KEY,
        millis_to_timestamp("start").alias("window_start"),
        millis_to_timestamp("end").alias("window_end"),
        session_id().alias("session_id"),
        *[F.col(m.name) for m in measures],
    )


def sessionized_transactions(
    spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings()
) -> DataFrame:
    """Every winning transaction with the session it belongs to, to trace a session's totals to its events.

    One row per transaction that :func:`game_sessions` counts, repeated rows included; ``window_start``,
    ``window_end`` and ``session_id`` are those of its session.
    """
    labelled = label_events(winning_events(spark, data_dir), KEY, "t", settings.gap_ms)
    return labelled.select(
        "tx_id", *KEY, "amount", "ts", "arrived_at",
        millis_to_timestamp("start").alias("window_start"),
        millis_to_timestamp("end").alias("window_end"),
        session_id().alias("session_id"),
    )


def session_win_streaks(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """The longest run of wins and the longest run without a win in every session.

    Sessions are those of :func:`session_signed_totals`, so amounts of any sign extend them.
    """
    events = with_event_millis(usable(flatten(read_table(spark, data_dir, "game_transactions"))))
    streaks = session_streaks(events, KEY, "t", settings.gap_ms, ["ts", "tx_id", "amount"], F.col("amount") > 0)
    return streaks.select(
        *KEY,
        millis_to_timestamp("start").alias("window_start"),
        millis_to_timestamp("end").alias("window_end"),
        session_id().alias("session_id"),
        F.col("longest_streak").alias("longest_win_streak"),
        F.col("longest_other_streak").alias("longest_winless_streak"),
    )


def peak_concurrent_players(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Players a day and the most in play at the same moment, to size the platform."""
    return peak_players(sessionize(winning_events(spark, data_dir), KEY, "t", settings.gap_ms, []))


def late_transactions(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Wins that arrived more than the retention after their event time.

    A streaming sessionization drops these; ``lateness_ms`` is arrival minus event
    time in whole milliseconds, rounded down.
    """
    late = wins(_flat(spark, data_dir)).where(late_arrivals(settings.retention_ms))
    lateness = F.call_function(
        "div", F.unix_micros("arrived_at") - F.unix_micros("ts"), F.lit(1000).cast("long")
    )
    return late.select("tx_id", *KEY, "amount", "ts", "arrived_at", lateness.alias("lateness_ms"))


def _day_sessions(events: DataFrame, gap_ms: int) -> DataFrame:
    with_day = events.withColumn("day", utc_date(millis_to_timestamp("t")))
    return sessionize(
        with_day, [*KEY, "day"], "t", gap_ms,
        [split_total("total_win_amount", split(F.col("amount"))), count("total_wins")],
    )


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    day_table: str,
    days: list[str] | None = None,
    settings: SessionSettings = SessionSettings(),
) -> None:
    """Sessionize each UTC day of event time on its own into ``day_table``.

    With ``days`` (``yyyy-mm-dd``), only the rows of those days are read and only
    their partitions replaced, also where a day has no sessions any more.
    """
    events = winning_events(spark, data_dir)
    if days is not None:
        for day in days:
            start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
            rows = events.where((F.col("ts") >= start) & (F.col("ts") < start + dt.timedelta(days=1)))
            _day_sessions(rows, settings.gap_ms).drop("day").write.mode("overwrite").parquet(f"{day_table}/day={day}")
        return
    # Range-partitioned by day first, so each task writes into one or two day
    # folders instead of every task writing a small file into every day.
    day_sessions = _day_sessions(events, settings.gap_ms).repartitionByRange("day", *KEY)
    write_partitions(day_sessions, day_table, ["day"])


def stitch_days(day_sessions: DataFrame, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Join day sessions of a key whose silence across a day border is within the gap."""
    stitched = merge_intervals(
        day_sessions, KEY, "start", "end", settings.gap_ms,
        [joined_total("total_win_amount", F.col("total_win_amount")), total("total_wins", F.col("total_wins"))],
    )
    return finish_compact(stitched)


def sliced_backfill_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: SessionSettings = SessionSettings(),
) -> DataFrame:
    """Backfill compact sessions one UTC day at a time, then stitch across days.

    Day sessions are written to ``work_dir/day_sessions`` (by default a new folder
    under the shared checkpoint folder); the result equals game_sessions.
    """
    work_dir = work_dir or new_run_dir(spark, "sliced-backfill")
    day_table = f"{work_dir}/day_sessions"
    backfill_days(spark, data_dir, day_table, settings=settings)
    columns = "sid string, userId string, gameId string, start long, end long, total_wins long"
    days = spark.read.schema(f"{columns}, total_win_amount {PARTS_TYPE}").parquet(day_table)
    return stitch_days(days, settings)
