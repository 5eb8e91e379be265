"""Run a batch job from the command line and write its result as parquet.

    python -m sessionflow game_sessions /data/tables /data/out/sessions
    spark-submit --py-files sessionflow.zip sessionflow/__main__.py game_sessions /data/tables /data/out
    python -m sessionflow stream_sessions /landing/transactions /jobs/sessions --partitions 400
    python -m sessionflow --list

For batch jobs the output folder must not exist yet; jobs never replace data
they were given. Streaming jobs (``stream_*``) read a folder of landed files and
keep their changelog and checkpoint in the work folder; running them again
resumes where they stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sessionflow.config import SessionSettings
from sessionflow.plans import compact, full, ingest, publish
from sessionflow.streaming import jobs

JOBS = {
    "game_sessions": compact.game_sessions,
    "session_signed_totals": compact.session_signed_totals,
    "deduplicated_game_sessions": compact.deduplicated_game_sessions,
    "transaction_validation": compact.transaction_validation,
    "session_identity_collisions": compact.session_identity_collisions,
    "hot_transaction_keys": compact.hot_transaction_keys,
    "game_daily_session_summary": compact.game_daily_session_summary,
    "player_session_summary": compact.player_session_summary,
    "session_duration_percentiles": compact.session_duration_percentiles,
    "approx_distinct_players_per_game": compact.approx_distinct_players_per_game,
    "session_gap_sweep": compact.session_gap_sweep,
    "player_retention_cohorts": compact.player_retention_cohorts,
    "sliced_backfill_sessions": compact.sliced_backfill_sessions,
    "late_transactions": compact.late_transactions,
    "sessionized_transactions": compact.sessionized_transactions,
    "game_sessions_full": full.game_sessions_full,
    "game_revenue_daily": full.game_revenue_daily,
    "ledger_validation": full.ledger_validation,
    "ledger_date_normalization": full.ledger_date_normalization,
    "merge_partial_sessions": full.merge_partial_sessions,
    "merge_full_sessions": full.merge_full_sessions,
    "current_sessions": full.current_sessions,
    "incremental_session_upsert": full.incremental_session_upsert,
    "avro_topic_ingest": ingest.avro_topic_ingest,
    "json_transaction_ingest": ingest.json_transaction_ingest,
    "avro_topic_sessions": ingest.avro_topic_sessions,
    "json_lines_sessions": ingest.json_lines_sessions,
    "session_topic_publish": publish.session_topic_publish,
    "full_session_topic_publish": publish.full_session_topic_publish,
}

STREAM_JOBS = {
    "stream_sessions": jobs.run_compact_session_stream,
    "stream_full_sessions": jobs.run_full_session_stream,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sessionflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding one parquet file per input table")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--gap-ms", type=int, default=SessionSettings().gap_ms)
    parser.add_argument("--retention-ms", type=int, default=SessionSettings().retention_ms)
    parser.add_argument("--partitions", type=int, default=None,
                        help="shuffle partitions of a streaming job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted([*JOBS, *STREAM_JOBS])))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in {**JOBS, **STREAM_JOBS}:
        parser.print_usage(sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"sessionflow-{args.job}").getOrCreate()
    settings = SessionSettings(args.gap_ms, args.retention_ms)
    if args.job in STREAM_JOBS:
        sessions = STREAM_JOBS[args.job](spark, args.data_dir, args.output, settings, partitions=args.partitions)
        print(f"{sessions.count()} sessions; changelog in {args.output}/changelog")
        return 0
    job = JOBS[args.job]
    offered = {"settings": settings, "output": args.output}
    taken = {name: value for name, value in offered.items() if name in inspect.signature(job).parameters}
    result = job(spark, args.data_dir, **taken)
    if "output" not in taken:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
