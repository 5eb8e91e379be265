"""Sessions encoded as framed Avro topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.config import SessionSettings, new_run_dir
from sessionflow.plans.compact import sessions_of_wins
from sessionflow.plans.full import ledger_sessions
from sessionflow.sinks.topic import compact_records, full_records, latest_schema, write_records
from sessionflow.sources.tables import read_table

KEY_SUBJECT = "game-transactions-key"
COMPACT_SUBJECT = "game-sessions-value"
FULL_SUBJECT = "game-sessions-full-value"


def _delivered(records: DataFrame, output: str | None, kafka_options: dict[str, str] | None) -> DataFrame:
    """Send the records to a broker, or else write them to ``output`` or a new folder under the shared one."""
    if kafka_options:
        write_records(records, kafka_options=kafka_options)
        return records
    path = output or new_run_dir(records.sparkSession, "session-records")
    write_records(records, path)
    return records.sparkSession.read.parquet(path)


def session_topic_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kafka_options: dict[str, str] | None = None,
    settings: SessionSettings = SessionSettings(),
) -> DataFrame:
    """Compact sessions as topic records: key = framed key + window start, value = framed session."""
    registry = read_table(spark, data_dir, "schema_registry")
    records = compact_records(
        sessions_of_wins(spark, data_dir, settings),
        latest_schema(registry, KEY_SUBJECT), latest_schema(registry, COMPACT_SUBJECT),
    )
    return _delivered(records, output, kafka_options)


def full_session_topic_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kafka_options: dict[str, str] | None = None,
    settings: SessionSettings = SessionSettings(),
) -> DataFrame:
    """Full sessions as topic records under the full-session schema, keyed by key and start."""
    registry = read_table(spark, data_dir, "schema_registry")
    records = full_records(
        ledger_sessions(spark, data_dir, settings),
        latest_schema(registry, KEY_SUBJECT), latest_schema(registry, FULL_SUBJECT),
    )
    return _delivered(records, output, kafka_options)
