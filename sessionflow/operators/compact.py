"""Compact sessions: per key and gap, the summed wins and their count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.keys import KEY, session_id
from sessionflow.functions.money import money_total
from sessionflow.functions.times import millis_to_timestamp
from sessionflow.operators.sessionize import count, sessionize

COMPACT_COLUMNS = [
    "sid", "userId", "gameId", "window_start", "window_end",
    "session_id", "total_win_amount", "total_wins",
]


def compact_sessions(events: DataFrame, gap_ms: int, time: str = "t", amount: str = "amount") -> DataFrame:
    """Sessions of ``events`` (``sid, userId, gameId``, epoch-ms ``time``, ``amount``).

    One row per session: key, first and last event time, printed session id,
    the exact sum of amounts (as double) and the number of events.
    """
    sessions = sessionize(
        events, KEY, time, gap_ms,
        [money_total("total_win_amount", F.col(amount)), count("total_wins")],
    )
    return finish_compact(sessions)


def finish_compact(sessions: DataFrame) -> DataFrame:
    """Output columns of compact sessions from ``start``/``end`` in epoch ms."""
    return sessions.select(
        "sid", "userId", "gameId",
        millis_to_timestamp("start").alias("window_start"),
        millis_to_timestamp("end").alias("window_end"),
        session_id().alias("session_id"),
        F.col("total_win_amount").cast("double").alias("total_win_amount"),
        F.col("total_wins").cast("long").alias("total_wins"),
    )
