"""Streaming sessions as a changelog: bridging, restart, retention and the full model."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sessionflow.config import SessionSettings
from sessionflow.streaming import changes, ingest, jobs

SCHEMA = ("tx_id long, TransactionKey struct<session_id:string,userId:string,gameId:string>, "
          "amount double, ts timestamp, arrived_at timestamp")
BASE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
SMALL = SessionSettings(gap_ms=10_000, retention_ms=30_000)


def _land(spark, folder, batch, key=("s", "007", "g"), late_by=0):
    """Append one file of wins at the given seconds; each file becomes one micro-batch."""
    rows = [Row(tx_id=int(s * 1000), TransactionKey=Row(session_id=key[0], userId=key[1], gameId=key[2]),
                amount=1.0, ts=BASE + dt.timedelta(seconds=s),
                arrived_at=BASE + dt.timedelta(seconds=s + late_by)) for s in batch]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def _changes(spark, work):
    rows = jobs.compact_changelog_rows(jobs.read_changelog(spark, f"{work}/changelog")).collect()
    return sorted((r.seq, r.op, int(r.window_start.timestamp() - BASE.timestamp())) for r in rows)


def test_late_event_bridges_two_sessions(spark, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "job")
    for batch in ([100], [120], [110]):
        _land(spark, src, batch)
    final = jobs.run_compact_session_stream(spark, src, work, SMALL, retention=False).collect()
    assert [(r.total_wins, r.total_win_amount) for r in final] == [(3, 3.0)]
    assert _changes(spark, work) == [(0, "upsert", 100), (1, "upsert", 120), (2, "delete", 120), (2, "upsert", 100)]


def test_restart_carries_totals_across(spark, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "job")
    for batch in ([100], [120], [110]):
        _land(spark, src, batch)
    jobs.run_compact_session_stream(spark, src, work, SMALL, retention=False)
    _land(spark, src, [130])
    [row] = jobs.run_compact_session_stream(spark, src, work, SMALL, retention=False).collect()
    assert row.total_wins == 4
    assert (row.window_end - row.window_start).total_seconds() == 30


def test_micro_batches_join_stored_sessions_together(spark, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "job")
    for batch in ([100], [120], [110]):
        _land(spark, src, batch)
    [row] = jobs.run_compact_session_stream(spark, src, work, SMALL, join_after=2).collect()
    assert row.total_wins == 3
    assert _changes(spark, work) == [(1, "upsert", 100), (1, "upsert", 120), (2, "delete", 120), (2, "upsert", 100)]
    _land(spark, src, [90, 1000])
    rows = jobs.run_compact_session_stream(spark, src, work, SMALL, join_after=2).collect()
    assert sorted(r.total_wins for r in rows) == [1, 4]


def test_micro_batches_store_events_until_they_are_joined(spark, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "job")
    _land(spark, src, [100, 101, 102])
    [row] = jobs.run_compact_session_stream(spark, src, work, SMALL, join_after=2).collect()
    assert row.total_wins == 3
    assert spark.read.parquet(f"{work}/changelog-events/batch=0").count() == 3


def test_events_are_not_read_back_to_learn_their_times(spark, tmp_path):
    batches = [[(100, 100), (105, 106), (105, 106)], [], [(90, 119), (300, 290)], [(400, 401)]]

    def append(changelog, batch_id):
        rows = [("s", "007", "g", t * 1000, 1.0, seen * 1000) for t, seen in batches[batch_id]]
        changelog.append(spark.createDataFrame(rows, "sid string, userId string, gameId string, t long, amount double, seen long"), batch_id)

    def written(work):
        clocks = spark.read.parquet(f"{work}/changelog-clocks").select("newest", "closed_before").collect()
        changed = jobs.read_changelog(spark, f"{work}/changelog").select("seq", "op", "start").collect()
        return sorted(changed), clocks

    once, again = str(tmp_path / "once"), str(tmp_path / "again")
    changelog = jobs.compact_changelog(once, SMALL, retention=True, join_after=8)
    for batch_id in range(4):
        append(changelog, batch_id)
    assert changelog.spans == {0: (100_000, 106_000), 1: (None, None), 2: (90_000, 290_000), 3: (400_000, 401_000)}
    changelog.finish(spark)
    assert changelog.spans == {}
    # A run that was stopped before it joined its micro-batches leaves them to the next one.
    for batch_id in range(4):
        append(changelog := jobs.compact_changelog(again, SMALL, retention=True, join_after=8), batch_id)
    changelog.finish(spark)
    assert written(again) == written(once) == (
        [(3, "close", 90_000), (3, "upsert", 90_000), (3, "upsert", 300_000), (3, "upsert", 400_000)], [(401_000, 240_000)])


def test_joined_micro_batches_keep_their_own_changes(spark, tmp_path):
    src = str(tmp_path / "in")
    batches = ([100, 150], [120], [110, 300], [90, 160], [140, 130])
    for batch in batches:
        _land(spark, src, batch)
    found = []
    for join_after in (1, 2, 16):
        work = str(tmp_path / f"job{join_after}")
        final = jobs.run_compact_session_stream(spark, src, work, SMALL, retention=False, join_after=join_after, every_change=join_after > 1)
        totals = jobs.compact_changelog_rows(jobs.read_changelog(spark, f"{work}/changelog")).collect()
        found.append((sorted(map(str, totals)), sorted(map(str, final.collect()))))
    assert found[1:] == found[:1] * 2
    assert (2, "delete", 120) in _changes(spark, work) and (4, "delete", 150) in _changes(spark, work)


@pytest.mark.parametrize("late_parts", [0, 1_000])
def test_sessions_of_many_keys_need_no_state_store(spark, tmp_path, monkeypatch, late_parts):
    monkeypatch.setattr(changes, "LATE_PARTS", late_parts)
    src, work = str(tmp_path / "in"), str(tmp_path / "job")
    for i, batch in enumerate(([0, 100], [200, 300], [108, *range(400, 600)])):
        _land(spark, src, batch)
        _land(spark, src, batch, key=("other", str(i), "g"))
    final = jobs.run_compact_session_stream(spark, src, work, SMALL, retention=False).where("sid = 's'").collect()
    found = sorted((int(r.window_start.timestamp() - BASE.timestamp()), r.total_wins) for r in final)
    assert found == [(0, 1), (100, 2), (200, 1), (300, 1), (400, 200)]
    assert not (tmp_path / "job" / "checkpoint" / "sessions" / "state").exists()


def test_too_late_rows_are_dropped_and_listed(spark, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "job")
    _land(spark, src, [0, 5])
    _land(spark, src, [8], late_by=31)
    _land(spark, src, [200])
    final = jobs.run_compact_session_stream(spark, src, work, SMALL, retention=True).collect()
    assert sorted(r.total_wins for r in final) == [1, 2]
    late = spark.read.parquet(f"{work}/late").collect()
    assert [(r.tx_id, r.lateness_ms) for r in late] == [(8000, 31000)]


def test_closed_sessions_are_evicted_and_reported(spark, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "job")
    _land(spark, src, [0])
    _land(spark, src, [1000])
    _land(spark, src, [2000])
    jobs.run_compact_session_stream(spark, src, work, SMALL, retention=True)
    closed = jobs.closed_compact_sessions(jobs.read_changelog(spark, f"{work}/changelog")).collect()
    assert [int(r.window_start.timestamp() - BASE.timestamp()) for r in closed] == [0]


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_full_stream_equals_batch(spark, tmp_path, files_per_batch):
    from sessionflow.operators import ledger

    rows = [
        ("session1", 2, 10310, "2018-02-27T13:10:25.9964775", 1.5, 73.37, 73.27),
        ("session1", 2, 10310, "2018-02-27T13:12:25.9964775", 3.4, 73.27, 74.57),
        ("session2", 2, 10310, "2018-02-27T15:22:25.9964775", 3.4, 74.57, 34.57),
        ("session2", 2, 10310, "2018-02-27T15:22:25Z", 3.4, 74.57, 34.57),
        (None, 2, 10310, "2018-02-27T15:22:25", 3.4, 74.57, 34.57),
    ]
    schema = ("tx_id long, session string, userId int, gameId int, date string, amount double, "
              "balanceBefore double, balanceAfter double")
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    src, work = str(tmp_path / "in"), str(tmp_path / "job")
    for i in range(len(rows)):
        df.where(F.col("tx_id") == i).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
    streamed = jobs.run_full_session_stream(spark, src, work, SessionSettings(), files_per_batch)
    batch = ledger.full_sessions(ledger.usable(df), SessionSettings().gap_ms)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert spark.read.parquet(f"{work}/rejects").count() == 2


def test_streams_without_files_give_empty_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    src, nothing = str(tmp_path / "in"), "schema_id int, subject string, version int, schema string"
    registry = spark.createDataFrame([], nothing)
    assert jobs.run_compact_session_stream(spark, src, str(tmp_path / "a"), SMALL).count() == 0
    assert jobs.run_full_session_stream(spark, src, str(tmp_path / "b"), SMALL).count() == 0
    assert ingest.run_topic_landing(spark, src, registry, str(tmp_path / "c")).count() == 0
    assert ingest.run_json_landing(spark, src, str(tmp_path / "d")).count() == 0
