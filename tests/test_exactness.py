"""Values at the edge of what dates, amounts, records and database columns can hold."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sessionflow.config import SessionSettings
from sessionflow.functions.money import balance_change, exact_sum, joined
from sessionflow.functions.times import local_date_time_nanos
from sessionflow.operators.compact import compact_sessions
from sessionflow.operators.ledger import full_sessions, usable
from sessionflow.operators.transactions import wins
from sessionflow.sources.json_lines import parse_line
from sessionflow.streaming.jobs import compact_changes, run_full_session_stream

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_date_times_end_where_the_text_ends(spark):
    texts = ["2025-03-04T10:11:12", "2025-03-04T10:11:12\n", "9999-12-31T23:59:59", "0001-01-01T00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(local_date_time_nanos("t").alias("ns")).collect()
    assert [r.ns is not None for r in rows] == [True, False, False, False]


@pytest.mark.parametrize(("amounts", "expected"), [
    ([0.1] * 10, 1.0), ([1e-19, 1e-19], 2e-19), ([1e20, 5.0], 1e20), ([1e300], 1e300), ([None], None),
    ([1.5e9 + 0.1, 0.2, 0.1], 1500000000.4), ([2.0**53, 1.0, 1.0], 2.0**53 + 2), ([4e21] * 3 + [0.5], 1.2e22),
])
def test_sums_are_exact_and_take_any_finite_amount(spark, amounts, expected):
    events = spark.createDataFrame([("s", "u", "g", 1, a) for a in amounts], "sid string, userId string, gameId string, t long, amount double")
    assert events.select(exact_sum("amount")).first()[0] == expected
    assert compact_sessions(events, 10).first().total_win_amount == expected


def test_changes_of_large_balances_are_exact(spark, tmp_path):
    balances = [(1_500_000_000.1, 1_500_000_000.3), (1_500_000_000.3, 1_500_000_000.1), (0.1, 0.3), (5e9, 0.25), (1e300, 3e300)]
    rows = spark.createDataFrame(balances, "a double, b double").select(balance_change(F.col("a"), F.col("b")).alias("c"))
    changes = [(r.sign, r.amount) for r in rows.select("c.sign", joined(F.col("c")).alias("amount")).collect()]
    assert changes == [(1, 0.2), (-1, 0.2), (1, 0.2), (-1, 4999999999.75), (1, 2e300)]
    ledger = [(i, "s", 1, 2, "2025-03-04T10:11:12", 1.0, a, b) for i, (a, b) in enumerate(balances[:3])]
    schema = ("tx_id long, session string, userId int, gameId int, date string, amount double, "
              "balanceBefore double, balanceAfter double")
    frame = spark.createDataFrame(ledger, schema)
    batch = full_sessions(usable(frame), SessionSettings().gap_ms).first()
    frame.write.parquet(str(tmp_path / "in"))
    streamed = run_full_session_stream(spark, str(tmp_path / "in"), str(tmp_path / "job")).first()
    assert (batch.total_winning_amount, batch.total_wagering_amount) == (0.4, 0.2)
    assert streamed == batch


def test_odd_json_lines_get_a_reason():
    # Made up for the test: nesting and digits far beyond any real line.
    assert parse_line("[" * 100_000)[0] == "malformed"
    key = '"TransactionKey":{"session_id":"s","userId":7,"gameId":"g"}'
    assert parse_line('{%s,"amount":%s,"ts":"2025-03-04T10:11:12Z"}' % (key, "9" * 5000))[0] == "bad_amount"
    assert parse_line('{%s,"amount":5,"ts":"2025-03-04T10:11:12Z"}' % key)[:5] == (None, "s", "7", "g", 5.0)


def test_future_dated_event_does_not_drop_later_rows(spark, tmp_path):
    """An event dated a month ahead of its arrival leaves rows that arrive on time in the result."""
    hour = dt.timedelta(hours=1)
    schema = "tx_id long, sid string, userId string, gameId string, amount double, ts timestamp, arrived_at timestamp"
    batches = [
        [(1, "a", "u", "g", 1.0, T0 + 720 * hour, T0)],
        [(2, "b", "u", "g", 1.0, T0 + hour, T0 + hour)],
        [(3, "c", "u", "g", 1.0, T0 + 2 * hour, T0 + 2 * hour)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"day={i}"))
    assert wins(spark.read.schema(schema).parquet(str(tmp_path / "in" / "day=0"))).count() == 1
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in" / "*"))
    seen = []
    query = (
        compact_changes(stream, SessionSettings(), retention=True).writeStream
        .foreachBatch(lambda batch, _: seen.extend(r.sid for r in batch.filter("op = 'upsert'").collect()))
        .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sorted(seen) == ["a", "b", "c"]
