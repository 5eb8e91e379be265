"""The command-line entry point."""

from __future__ import annotations

from sessionflow.__main__ import JOBS, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert "game_sessions" in capsys.readouterr().out.split()


def test_runs_a_job_with_a_custom_gap(spark, small_dir, tmp_path):
    out = str(tmp_path / "sessions")
    assert main(["game_sessions", small_dir, out, "--gap-ms", "60000", "--retention-ms", "600000"]) == 0
    short_gap = spark.read.parquet(out).count()
    assert short_gap > JOBS["game_sessions"](spark, small_dir).count()


def test_unknown_job_is_a_usage_error():
    assert main(["no_such_job", "/nowhere", "/nowhere"]) == 2


def test_stream_job_resumes_in_its_work_folder(spark, tmp_path, capsys):
    import datetime as dt

    from pyspark.sql import Row

    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    src, work = str(tmp_path / "in"), str(tmp_path / "job")
    schema = ("tx_id long, TransactionKey struct<session_id:string,userId:string,gameId:string>, "
              "amount double, ts timestamp, arrived_at timestamp")
    rows = [Row(tx_id=i, TransactionKey=Row(session_id="s", userId="u", gameId="g"), amount=1.0,
                ts=base + dt.timedelta(hours=30 * i), arrived_at=base + dt.timedelta(hours=30 * i)) for i in range(3)]
    spark.createDataFrame(rows, schema).write.parquet(src)
    assert main(["stream_sessions", src, work, "--partitions", "2"]) == 0
    assert main(["stream_sessions", src, work]) == 0
    assert capsys.readouterr().out.splitlines()[-1].startswith("3 sessions")
