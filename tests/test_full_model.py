"""Full sessions: the ledger aggregation and merge cases, dates and printing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionflow.config import SessionSettings
from sessionflow.functions.times import local_date_time_nanos, print_local_date_time
from sessionflow.operators import ledger, pieces

LEDGER = ("tx_id long, session string, userId int, gameId int, date string, amount double, "
          "balanceBefore double, balanceAfter double")


def test_three_ledger_rows_give_two_full_sessions(spark):
    rows = [
        (1, "session1", 2, 10310, "2018-02-27T13:10:25.9964775", 1.5, 73.37, 73.27),
        (2, "session1", 2, 10310, "2018-02-27T13:12:25.9964775", 3.4, 73.27, 74.57),
        (3, "session2", 2, 10310, "2018-02-27T15:22:25.9964775", 3.4, 74.57, 34.57),
    ]
    df = spark.createDataFrame(rows, LEDGER)
    out = {r.session_id: r for r in ledger.full_sessions(ledger.usable(df), SessionSettings().gap_ms).collect()}
    first, second = out["session1-2-10310"], out["session2-2-10310"]
    assert (first.userId, first.gameId) == ("2", "10310")
    assert (first.started, first.ended) == ("2018-02-27T13:10:25.996477500", "2018-02-27T13:12:25.996477500")
    assert first.total_duration_in_seconds == 120.0
    assert (first.total_winning_amount, first.total_wagering_amount) == (1.3, 0.1)
    assert (first.total_wins, first.total_wagers) == (1, 1)
    assert (second.started, second.ended, second.total_duration_in_seconds) == (
        "2018-02-27T15:22:25.996477500", "2018-02-27T15:22:25.996477500", 0.0)
    assert (second.total_winning_amount, second.total_wagering_amount) == (0.0, 40.0)
    assert (second.total_wins, second.total_wagers) == (0, 1)


def test_unchanged_balance_extends_but_counts_neither(spark):
    rows = [(1, "s", 1, 1, "2025-03-01T10:00", 1.0, 5.0, 5.0), (2, "s", 1, 1, "2025-03-01T10:01", 1.0, 5.0, 6.0)]
    [row] = ledger.full_sessions(ledger.usable(spark.createDataFrame(rows, LEDGER)), 70_000_000).collect()
    assert (row.total_wins, row.total_wagers, row.total_duration_in_seconds) == (1, 0, 60.0)


def test_two_overlapping_full_sessions_merge(spark):
    schema = ("partial_id long, sid string, userId string, gameId string, session_id string, started string, "
              "ended string, total_duration_in_seconds double, total_winning_amount double, "
              "total_wagering_amount double, total_wins int, total_wagers int, batch_id int, worker string")
    rows = [
        (1, "key5", "3", "10310", "key5-3-10310", "2018-02-27T11:15:25.996477500", "2018-02-27T19:15:25.996477500",
         28800.0, 0.7, 0.30000000000000004, 7, 3, 0, "w"),
        (2, "key5", "3", "10310", "key5-3-10310", "2018-02-27T12:15:25.996477500", "2018-02-27T20:15:25.996477500",
         30800.0, 1.33, 0.454, 4, 100, 0, "w"),
    ]
    usable = pieces.usable_pieces(spark.createDataFrame(rows, schema))
    [row] = pieces.merge_full(usable, SessionSettings().gap_ms).collect()
    assert (row.started, row.ended) == ("2018-02-27T11:15:25.996477500", "2018-02-27T20:15:25.996477500")
    assert row.total_duration_in_seconds == 30800.0
    assert row.total_winning_amount == pytest.approx(2.03, abs=1e-9)
    assert row.total_wagering_amount == pytest.approx(0.754, abs=1e-9)
    assert (row.total_wins, row.total_wagers) == (11, 103)


def test_nested_and_touching_pieces(spark):
    schema = "sid string, userId string, gameId string, start_ns long, end_ns long, total_winning_amount double, total_wins int"
    s = 1_000_000_000
    rows = [("a", "b", "c", 0, 100 * s, 1.0, 1), ("a", "b", "c", 20 * s, 30 * s, None, 1),
            ("a", "b", "c", 105 * s, 110 * s, 2.0, 1), ("a", "b", "c", 121 * s, 122 * s, 3.0, 1)]
    out = pieces.merge_compact(spark.createDataFrame(rows, schema), 10_000).orderBy("window_start").collect()
    assert [(r.total_wins, r.total_win_amount) for r in out] == [(3, 3.0), (1, 3.0)]


@pytest.mark.parametrize("text,printed", [
    ("2025-03-04T10:11:12.3456789", "2025-03-04T10:11:12.345678900"),
    ("2025-03-04T10:11:00", "2025-03-04T10:11"),
    ("2025-03-04T10:11", "2025-03-04T10:11"),
    ("2025-03-04T10:11:00.5", "2025-03-04T10:11:00.500"),
    ("2025-03-04T10:11:12.123456", "2025-03-04T10:11:12.123456"),
    ("2024-02-29T23:59:59.000000001", "2024-02-29T23:59:59.000000001"),
    ("1969-12-31T23:59:59.9", "1969-12-31T23:59:59.900"),
    ("2025-02-30T10:00:00", None), ("2025-13-01T00:00:00", None), ("2025-03-04", None),
    (" 2025-03-04T10:11:12", None), ("2025-03-04T10:11:12Z", None), ("2025-03-04T10:11:12+02:00", None),
    ("2025-03-04T24:00:00", None), ("2025-03-04T10:11:60", None), ("2025-03-04T10:11:12.1234567890", None),
    ("2025-03-04T10:11.5", None), ("n/a", None), ("", None), (None, None),
])
def test_local_date_times_parse_and_print(spark, text, printed):
    df = spark.createDataFrame([(text,)], "d string")
    row = df.select(print_local_date_time(local_date_time_nanos("d")).alias("p")).first()
    assert row.p == printed


def test_date_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ns = spark.createDataFrame([("1970-01-01T00:00:01",)], "d string").select(
            local_date_time_nanos("d").alias("n"), print_local_date_time(F.lit(1_000_000_000)).alias("p")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (ns.n, ns.p) == (1_000_000_000, "1970-01-01T00:00:01")


def test_non_finite_balance_is_unusable_not_fatal(spark):
    rows = [(1, "s", 1, 1, "2025-03-01T10:00", 1.0, float("nan"), 5.0),
            (2, "s", 1, 1, "2025-03-01T10:01", 1.0, 5.0, 6.0)]
    df = spark.createDataFrame(rows, LEDGER)
    reasons = sorted((r.tx_id, r.reason) for r in ledger.checked(df).collect())
    assert reasons == [(1, "missing_balance"), (2, None)]
    [row] = ledger.full_sessions(ledger.usable(df), 70_000_000).collect()
    assert row.total_wins == 1
