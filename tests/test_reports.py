"""Reports on small made-up sessions: gap sweep and stream-versus-batch reconciliation."""

from __future__ import annotations

import datetime as dt

from sessionflow.operators.reports import gap_sweep, reconcile

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
SESSIONS = ("sid string, userId string, gameId string, window_start timestamp, window_end timestamp, "
            "session_id string, total_win_amount double, total_wins long")


def test_gap_sweep_counts_sessions_per_gap(spark):
    # times in ms: one key with silences of 5, 50 and 500 ms, another key alone
    events = spark.createDataFrame(
        [("a", "u", "g", t) for t in (0, 5, 55, 555)] + [("b", "u", "g", 0)],
        "sid string, userId string, gameId string, t long",
    )
    out = {r.gap_ms: (r.sessions, r.single_event_sessions, r.events) for r in gap_sweep(events, [5, 50, 500]).collect()}
    assert out == {5: (4, 3, 5), 50: (3, 2, 5), 500: (2, 1, 5)}


def test_reconcile_lists_rows_on_one_side_only(spark):
    def row(start_min, wins, amount=1.0):
        start = T0 + dt.timedelta(minutes=start_min)
        return ("s", "u", "g", start, start, "s-u-g", amount, wins)

    batch = spark.createDataFrame([row(0, 2), row(10, 1), row(20, 1, 3.0)], SESSIONS)
    stream = spark.createDataFrame([row(0, 2), row(10, 2), row(30, 1), row(20, 1, 3.0 + 1e-12)], SESSIONS)
    out = sorted((r.side, int((r.window_start.timestamp() - T0.timestamp()) // 60), r.total_wins)
                 for r in reconcile(batch, stream).collect())
    assert out == [("batch_only", 10, 1), ("stream_only", 10, 2), ("stream_only", 30, 1)]
