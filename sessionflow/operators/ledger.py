"""Full-model ledger rows: checks, exact times and full sessions from balance changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.money import PARTS, balance_change, is_finite, joined_total, split_total, total_of
from sessionflow.functions.times import (
    NANOS_PER_MILLI,
    local_date_time_nanos,
    nanos_to_timestamp,
    print_local_date_time,
)
from sessionflow.operators.sessionize import Measure, count, sessionize

LEDGER_KEY = ["session", "userId", "gameId"]

FULL_COLUMNS = [
    "sid", "userId", "gameId", "session_id", "started", "ended",
    "total_duration_in_seconds", "total_winning_amount", "total_wagering_amount",
    "total_wins", "total_wagers",
]


def problem(event_ns: str = "event_ns") -> Column:
    """Why a ledger row cannot be used, or null. Checks in order: key, date, date form, balances.

    ``event_ns`` names the column holding the parsed date (null when invalid).
    """
    key_missing = F.col("session").isNull() | F.col("userId").isNull() | F.col("gameId").isNull()
    return (
        F.when(key_missing, F.lit("missing_key"))
        .when(F.col("date").isNull(), F.lit("missing_date"))
        .when(F.col(event_ns).isNull(), F.lit("bad_date"))
        # A NaN or infinite balance has no exact decimal value, so it counts as missing.
        .when(~is_finite("balanceBefore") | ~is_finite("balanceAfter"), F.lit("missing_balance"))
    )


def checked(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``reason`` (null when usable) and ``event_ns``."""
    return ledger.withColumn("event_ns", local_date_time_nanos("date")).withColumn("reason", problem())


def usable(ledger: DataFrame) -> DataFrame:
    """Usable ledger rows with their event time in epoch nanoseconds (``event_ns``)."""
    return checked(ledger).where(F.col("reason").isNull()).drop("reason")


def normalized_dates(ledger: DataFrame) -> DataFrame:
    """Rows with a valid date: nanosecond instant, microsecond timestamp, canonical text."""
    ns = local_date_time_nanos("date")
    return ledger.select("tx_id", "date", ns.alias("event_ns")).where(F.col("event_ns").isNotNull()).select(
        "tx_id", "date", "event_ns",
        nanos_to_timestamp("event_ns").alias("event_time"),
        print_local_date_time("event_ns").alias("date_iso"),
    )


def full_sessions(rows: DataFrame, gap_ms: int) -> DataFrame:
    """Full sessions of usable ledger rows.

    A rise from ``balanceBefore`` to ``balanceAfter`` (exact in decimals) is a win
    and a fall a wager; an unchanged balance counts as neither but still extends
    the session. ``amount`` plays no part.
    """
    change = F.col("_change")
    rise, fall = change["sign"] > 0, change["sign"] < 0
    sessions = sessionize(
        rows.withColumn("_change", balance_change(F.col("balanceBefore"), F.col("balanceAfter"))), LEDGER_KEY, "event_ns", gap_ms * NANOS_PER_MILLI,
        [
            joined_total("win", F.when(rise, change)),
            joined_total("wager", F.when(fall, change)),
            count("wins", rise),
            count("wagers", fall),
        ],
    )
    return finish_full(
        sessions.withColumnRenamed("session", "sid"),
        duration=(F.col("end") - F.col("start")).cast("double") / 1e9,
    )


def change_measures(change: Column) -> list[Measure]:
    """The totals of full sessions from :func:`~sessionflow.functions.money.balance_change`, amounts kept split."""
    rise, fall = change["sign"] > 0, change["sign"] < 0
    return [
        split_total("win", F.when(rise, change)), split_total("wager", F.when(fall, change)),
        count("wins", rise), count("wagers", fall),
    ]


def finish_full(sessions: DataFrame, duration: Column) -> DataFrame:
    """Output columns of full sessions from ``start``/``end`` in epoch ns and raw totals."""
    return sessions.select(
        "sid",
        F.col("userId").cast("string").alias("userId"),
        F.col("gameId").cast("string").alias("gameId"),
        F.format_string("%s-%s-%s", "sid", F.col("userId").cast("string"), F.col("gameId").cast("string"))
        .alias("session_id"),
        print_local_date_time("start").alias("started"),
        print_local_date_time("end").alias("ended"),
        duration.cast("double").alias("total_duration_in_seconds"),
        F.coalesce(F.col("win"), F.lit(0)).cast("double").alias("total_winning_amount"),
        F.coalesce(F.col("wager"), F.lit(0)).cast("double").alias("total_wagering_amount"),
        F.coalesce(F.col("wins"), F.lit(0)).cast("long").alias("total_wins"),
        F.coalesce(F.col("wagers"), F.lit(0)).cast("long").alias("total_wagers"),
    )


def daily_revenue(rows: DataFrame) -> DataFrame:
    """Per game and calendar day of usable ledger rows: players, wagers, wins and what the house kept.

    The day is the date as written in the row. ``payout_ratio`` is null on days without a wager.
    """
    change = F.col("change")
    rise, fall = change["sign"] > 0, change["sign"] < 0
    kept = F.struct(*(F.when(fall, change[part]).otherwise(-change[part]).alias(part) for part in PARTS))
    nothing = F.lit(0.0)
    return (
        rows.select(
            F.col("gameId").cast("string").alias("gameId"), "userId",
            F.to_date(F.substring("date", 1, 10)).alias("day"),
            balance_change(F.col("balanceBefore"), F.col("balanceAfter")).alias("change"),
        )
        .groupBy("gameId", "day").agg(
            F.count_distinct("userId").alias("players"),
            F.coalesce(total_of(F.when(fall, change)), nothing).alias("total_wagering_amount"),
            F.coalesce(total_of(F.when(rise, change)), nothing).alias("total_winning_amount"),
            F.count_if(fall).alias("total_wagers"),
            F.count_if(rise).alias("total_wins"),
            F.coalesce(total_of(kept), nothing).alias("revenue"),
        )
        .withColumn("payout_ratio", F.try_divide("total_winning_amount", "total_wagering_amount"))
    )
