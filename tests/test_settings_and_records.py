"""Settings checks and topic record delivery to files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sessionflow.config import SessionSettings
from sessionflow.sinks.topic import compact_records, write_records

KEY = json.dumps({"type": "record", "name": "K", "fields": [
    {"name": "session_id", "type": "string"}, {"name": "userId", "type": "string"},
    {"name": "gameId", "type": "string"}]})
VALUE = json.dumps({"type": "record", "name": "S", "fields": [
    {"name": "session_id", "type": "string"}, {"name": "userId", "type": "string"},
    {"name": "gameId", "type": "string"}, {"name": "total_win_amount", "type": "double"},
    {"name": "total_wins", "type": "int"}]})


@pytest.mark.parametrize("gap,retention", [(0, 10), (-1, 10), (11, 10)])
def test_gap_must_be_positive_and_within_retention(gap, retention):
    with pytest.raises(ValueError):
        SessionSettings(gap_ms=gap, retention_ms=retention)


def test_defaults_are_the_service_settings():
    s = SessionSettings()
    assert (s.gap_ms, s.retention_ms) == (70_000_000, 700_000_000)


def test_records_are_keyed_by_key_and_window_start(spark, tmp_path):
    sessions = spark.createDataFrame(
        [("001", "45678", "003", 0, "001-45678-003", 5.3, 1), ("001", "45678", "003", 1, "001-45678-003", 1.0, 2)],
        "sid string, userId string, gameId string, ms long, session_id string, total_win_amount double, "
        "total_wins long",
    ).withColumn("window_start", F.timestamp_millis("ms"))
    records = compact_records(sessions, (3, KEY), (11, VALUE))
    out = str(tmp_path / "topic")
    write_records(records, out)
    rows = sorted(spark.read.parquet(out).collect(), key=lambda r: bytes(r.key))
    assert [bytes(r.key).hex() for r in rows] == [
        "0000000003063030310a343536373806303033" + "0000000000000000",
        "0000000003063030310a343536373806303033" + "0000000000000001",
    ]
    assert bytes(rows[0].value).hex() == "000000000b1a3030312d34353637382d3030330a343536373806303033333333333333154002"
    assert {r.topic for r in rows} == {"game-sessions"}
    with pytest.raises(Exception):
        write_records(records, out)
