"""Ledger, partial-session and changelog jobs against their independent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import ledger
from sessionflow.plans import full, full_sql, ingest
from sessionflow.sinks.session_store import add_pieces
from sessionflow.sources.tables import read_table
from sessionflow.streaming.jobs import run_full_session_stream
from tests.oracle import assert_same_rows

EXACT = [
    (full.ledger_validation, full_sql.LEDGER_VALIDATION_SQL),
    (full.ledger_date_normalization, full_sql.LEDGER_DATE_NORMALIZATION_SQL),
    (full.game_sessions_full, full_sql.GAME_SESSIONS_FULL_SQL),
    (full.game_revenue_daily, full_sql.GAME_REVENUE_DAILY_SQL),
    (full.merge_partial_sessions, full_sql.MERGE_PARTIAL_SESSIONS_SQL),
    (full.merge_full_sessions, full_sql.MERGE_FULL_SESSIONS_SQL),
    (full.current_sessions, full_sql.CURRENT_SESSIONS_SQL),
    (full.session_version_history, full_sql.SESSION_VERSION_HISTORY_SQL),
    (full.incremental_session_upsert, full_sql.INCREMENTAL_SESSION_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_job_matches_independent_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), sql, medium_dir)


def test_store_adds_only_new_pieces_and_rewrites_only_their_buckets(spark, small_dir, tmp_path):
    pieces = read_table(spark, small_dir, "partial_sessions")
    middle = pieces.select(F.percentile_approx("batch_id", 0.5)).first()[0]
    # The second delivery repeats the first one in full.
    pieces.where(F.col("batch_id") <= middle).write.parquet(str(tmp_path / "part" / "partial_sessions.parquet"))
    store = tmp_path / "store"
    full.incremental_session_upsert(spark, str(tmp_path / "part"), str(store))
    before = len(list((store / "sessions").iterdir()))
    resumed = full.incremental_session_upsert(spark, small_dir, str(store))
    assert_same_rows(resumed, full_sql.INCREMENTAL_SESSION_UPSERT_SQL, small_dir)
    after = len(list((store / "sessions").iterdir()))
    assert 0 < before < after
    assert_same_rows(full.incremental_session_upsert(spark, small_dir, str(store)),
                     full_sql.INCREMENTAL_SESSION_UPSERT_SQL, small_dir)
    assert len(list((store / "sessions").iterdir())) == after

    extra = pieces.where("sid is not null and started is not null and ended is not null").limit(1)
    add_pieces(extra.withColumn("partial_id", F.lit(-1).cast(extra.schema["partial_id"].dataType)), str(store), 1000)
    newest = max((store / "sessions").iterdir(), key=lambda path: int(path.name.split("=")[1]))
    assert len(list(newest.glob("bucket=*"))) == 1


def test_validation_splits_all_ledger_rows(spark, small_dir, tmp_path):
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    full.ledger_validation(spark, small_dir, clean, quarantine)
    split = spark.read.parquet(clean).count() + spark.read.parquet(quarantine).count()
    assert split == read_table(spark, small_dir, "ledger_transactions").count()


@pytest.mark.parametrize("job", [ingest.avro_topic_ingest, ingest.json_transaction_ingest])
def test_ingest_splits_all_records(spark, small_dir, tmp_path, job):
    rows = job(spark, small_dir, str(tmp_path / "accepted"), str(tmp_path / "rejects"))
    accepted, rejects = (spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "rejects"))
    assert accepted.count() == rows.where("reject_reason is null").count() > 0
    assert rejects.count() == rows.where("reject_reason is not null").count() > 0
    assert "value" in rejects.columns and "value" not in accepted.columns


def test_balances_beyond_the_money_decimal(spark, tmp_path):
    rows = [("s", 1, 1, "2025-03-04T10:11", 0.0, 1e20), ("s", 1, 1, "2025-03-04T10:12", 0.3, 0.1), ("t", 1, 1, "2025-03-04T10:12", 0.1, 0.3)]
    columns = "session string, userId int, gameId int, date string, balanceBefore double, balanceAfter double"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "in"))
    table = spark.read.parquet(str(tmp_path / "in"))
    found = {r.sid: r for r in ledger.full_sessions(ledger.usable(table), 70_000_000).collect()}
    assert (found["s"].total_winning_amount, found["s"].total_wagering_amount) == (1e20, 0.2)
    assert (found["t"].total_winning_amount, found["t"].total_wins, found["t"].total_wagers) == (0.2, 1, 0)
    streamed = run_full_session_stream(spark, str(tmp_path / "in"), str(tmp_path / "job"), partitions=2)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, found.values()))
