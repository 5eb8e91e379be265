"""Compact-model batch jobs against their independent SQL, plus the approximate reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionflow.functions.money import exact_sum
from sessionflow.operators.sessionize import label_events
from sessionflow.plans import compact, compact_sql
from sessionflow.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows, duckdb_frame

EXACT = [
    (compact.session_signed_totals, compact_sql.SESSION_SIGNED_TOTALS_SQL),
    (compact.deduplicated_game_sessions, compact_sql.DEDUPLICATED_GAME_SESSIONS_SQL),
    (compact.transaction_validation, compact_sql.TRANSACTION_VALIDATION_SQL),
    (compact.session_identity_collisions, compact_sql.SESSION_IDENTITY_COLLISIONS_SQL),
    (compact.hot_transaction_keys, compact_sql.HOT_TRANSACTION_KEYS_SQL),
    (compact.game_daily_session_summary, compact_sql.GAME_DAILY_SESSION_SUMMARY_SQL),
    (compact.player_session_summary, compact_sql.PLAYER_SESSION_SUMMARY_SQL),
    (compact.player_retention_cohorts, compact_sql.PLAYER_RETENTION_COHORTS_SQL),
    (compact.session_gap_sweep, compact_sql.SESSION_GAP_SWEEP_SQL),
    (compact.late_transactions, compact_sql.LATE_TRANSACTIONS_SQL),
    (compact.sliced_backfill_sessions, compact_sql.GAME_SESSIONS_SQL),
    (compact.session_win_streaks, compact_sql.SESSION_WIN_STREAKS_SQL),
    (compact.peak_concurrent_players, compact_sql.PEAK_CONCURRENT_PLAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_job_matches_independent_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), sql, medium_dir)


def test_duration_percentiles_within_rank_error(spark, medium_dir):
    got = {r.gameId: r for r in compact.session_duration_percentiles(spark, medium_dir).collect()}
    durations = duckdb_frame(
        "SELECT gameId, epoch_ms(window_end) - epoch_ms(window_start) AS d FROM ("
        + compact_sql.GAME_SESSIONS_SQL + ")", medium_dir,
    )
    for game, group in durations.groupby("gameId"):
        values = sorted(group["d"].tolist())
        n = len(values)
        row = got[game]
        assert row.sessions == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            assert v in values
            # With tied durations the rank of v is an interval: below..at_or_below.
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n + 1
            assert at_or_below >= q * n - 0.01 * n - 1


def test_distinct_players_within_five_percent(spark, medium_dir):
    got = {r.gameId: r.players for r in compact.approx_distinct_players_per_game(spark, medium_dir).collect()}
    exact = duckdb_frame(
        "SELECT TransactionKey.gameId AS g, count(DISTINCT TransactionKey.userId) AS n FROM game_transactions "
        "WHERE TransactionKey.session_id IS NOT NULL AND TransactionKey.userId IS NOT NULL "
        "AND TransactionKey.gameId IS NOT NULL GROUP BY 1", medium_dir,
    )
    assert len(got) == len(exact)
    for g, n in zip(exact["g"], exact["n"]):
        assert abs(got[g] - n) <= 0.05 * n


def test_transactions_carry_their_session(spark, medium_dir):
    labelled = compact.sessionized_transactions(spark, medium_dir)
    identity = ["sid", "userId", "gameId", "window_start", "window_end", "session_id"]
    totals = labelled.groupBy(*identity).agg(exact_sum("amount").alias("total_win_amount"), F.count("tx_id").alias("total_wins"))
    sessions = compact.sessions_of_wins(spark, medium_dir)
    assert totals.exceptAll(sessions).count() == 0 and sessions.exceptAll(totals).count() == 0


def test_labelling_keeps_repeated_rows_and_a_hot_key_spreads(spark):
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", i * 7 % 5_000, i) for i in range(3_000)] + [("hot", 0, 0), (None, 5, -1)]
    events = spark.createDataFrame(rows, "key string, t long, start long").withColumnRenamed("start", "n")
    found = label_events(events, ["key"], "t", 10).collect()
    assert len(found) == 3_001
    times = {}
    for key, t, _ in rows:
        times.setdefault(key, set()).add(t)
    for row in found:
        inside = [t for t in times[row.key] if row.start <= t <= row.end]
        assert row.start <= row.t <= row.end and {row.start, row.end} <= set(inside)
        assert all(b - a <= 10 for a, b in zip(sorted(inside), sorted(inside)[1:]))
        assert not any(0 < row.start - t <= 10 or 0 < t - row.end <= 10 for t in times[row.key])


def test_backfill_without_countable_rows_is_empty(spark, tmp_path):
    path = tmp_path / "game_transactions.parquet"
    spark.createDataFrame([], SCHEMAS["game_transactions"]).write.parquet(str(path))
    assert compact.sliced_backfill_sessions(spark, str(tmp_path)).count() == 0


def test_custom_aggregate_folds_and_merges(spark, medium_dir):
    out = compact.custom_session_aggregate(spark, medium_dir)
    base = compact.game_sessions(spark, medium_dir)
    assert out.count() == base.count()
    assert out.where(F.col("largest_win").isNull()).count() == 0


def test_rerunning_one_day_changes_nothing(spark, small_dir, tmp_path):
    work = str(tmp_path / "backfill")
    first = compact.sliced_backfill_sessions(spark, small_dir, work_dir=work).collect()
    day = spark.read.parquet(f"{work}/day_sessions").select(F.min("day")).first()[0]
    compact.backfill_days(spark, small_dir, f"{work}/day_sessions", days=[str(day)])
    again = compact.stitch_days(spark.read.parquet(f"{work}/day_sessions")).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
