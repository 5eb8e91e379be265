"""Compact sessions from landed transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from sessionflow.operators.compact import compact_sessions
from sessionflow.operators.transactions import flatten, wins, with_event_millis
from sessionflow.plans.compact import game_sessions
from sessionflow.plans.compact_sql import GAME_SESSIONS_SQL
from tests.oracle import assert_same_rows

GAP_S = 10


def _tx(spark, rows):
    """Rows of (sid, user, game, amount, seconds) as landed transactions."""
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    data = [
        Row(tx_id=i, TransactionKey=None if k is None else Row(session_id=k[0], userId=k[1], gameId=k[2]),
            amount=a, ts=None if s is None else base + dt.timedelta(seconds=s), arrived_at=base)
        for i, (k, a, s) in enumerate(rows)
    ]
    schema = ("tx_id long, TransactionKey struct<session_id:string,userId:string,gameId:string>, "
              "amount double, ts timestamp, arrived_at timestamp")
    return spark.createDataFrame(data, schema)


def _sessions(spark, rows):
    events = with_event_millis(wins(flatten(_tx(spark, rows))))
    out = compact_sessions(events, GAP_S * 1000).orderBy("sid", "userId", "gameId", "window_start")
    return out.collect()


K = ("001", "45678", "003")


def test_one_transaction_gives_one_session(spark):
    [row] = _sessions(spark, [(K, 5.3, 0)])
    assert row.session_id == "001-45678-003"
    assert (row.userId, row.gameId, row.total_win_amount, row.total_wins) == ("45678", "003", 5.3, 1)


def test_silence_of_exactly_the_gap_stays_in_the_session(spark):
    assert len(_sessions(spark, [(K, 1.0, 0), (K, 1.0, 10)])) == 1


def test_silence_just_over_the_gap_splits(spark):
    assert len(_sessions(spark, [(K, 1.0, 0), (K, 1.0, 10.001)])) == 2


def test_amounts_add_up(spark):
    [row] = _sessions(spark, [(K, 2.0, 0), (K, 3.0, 5)])
    assert (row.total_win_amount, row.total_wins) == (5.0, 2)


def test_sum_is_exact(spark):
    [row] = _sessions(spark, [(K, 0.1, 0), (K, 0.2, 1), (K, 0.3, 2)])
    assert row.total_win_amount == 0.6


def test_filtered_row_does_not_bridge(spark):
    assert len(_sessions(spark, [(K, 1.0, 0), (K, 1.0, 20), (K, -1.0, 10)])) == 2


def test_non_wins_and_broken_rows_give_nothing(spark):
    rows = [(K, 0.0, 0), (K, -1.0, 1), (K, float("nan"), 2), (K, None, 3), (K, float("inf"), 4),
            (None, 1.0, 5), (("a", None, "b"), 1.0, 6), (K, 1.0, None)]
    assert _sessions(spark, rows) == []


def test_colliding_identifiers_stay_separate(spark):
    out = _sessions(spark, [(("a-b", "c", "d"), 1.0, 0), (("a", "b-c", "d"), 1.0, 0)])
    assert [r.session_id for r in out] == ["a-b-c-d", "a-b-c-d"]


def test_long_chain_across_many_slices_is_one_session(spark):
    rows = [(K, 1.0, 9 * i) for i in range(40)]
    [row] = _sessions(spark, rows)
    assert row.total_wins == 40


def test_game_sessions_matches_independent_sql(spark, medium_dir):
    assert_same_rows(game_sessions(spark, medium_dir), GAME_SESSIONS_SQL, medium_dir)
