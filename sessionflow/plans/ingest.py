"""Batch ingest of topic records and JSON lines, and sessions straight from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import SessionSettings, new_run_dir
from sessionflow.operators.compact import compact_sessions
from sessionflow.operators.transactions import with_event_millis
from sessionflow.sinks.files import write_table
from sessionflow.sources import json_lines, topic
from sessionflow.sources.tables import read_table


def _landed(rows: DataFrame, columns: list[str], label: str, accepted_output: str | None,
            rejects_output: str | None) -> DataFrame:
    """Write accepted rows and rejects, these with their raw ``value``; returns all rows.

    Rows are decoded once, into a table that both others are taken from. Outputs
    that are not given go to a new folder under the shared checkpoint folder.
    """
    run = new_run_dir(rows.sparkSession, label)
    rejected = F.col("reject_reason").isNotNull()
    decoded = write_table(rows.select(*columns, F.when(rejected, F.col("value")).alias("value")), f"{run}/decoded")
    accepted = decoded.where(~rejected).drop("reject_reason", "value")
    write_table(accepted, accepted_output or f"{run}/accepted")
    write_table(decoded.where(rejected), rejects_output or f"{run}/rejects")
    return decoded.select(*columns)


def avro_topic_ingest(
    spark: SparkSession,
    data_dir: str,
    accepted_output: str | None = None,
    rejects_output: str | None = None,
) -> DataFrame:
    """Every topic record decoded, with ``reject_reason`` null for usable ones.

    Accepted transactions go to ``accepted_output`` and rejects, with the reason
    and raw bytes, to ``rejects_output``.
    """
    decoded = topic.decode_topic(
        read_table(spark, data_dir, "transaction_messages"), read_table(spark, data_dir, "schema_registry")
    )
    return _landed(decoded, topic.INGEST_COLUMNS, "topic-ingest", accepted_output, rejects_output)


def json_transaction_ingest(
    spark: SparkSession,
    data_dir: str,
    accepted_output: str | None = None,
    rejects_output: str | None = None,
) -> DataFrame:
    """Every JSON line parsed, with ``reject_reason`` null for usable ones."""
    parsed = json_lines.parse_lines(read_table(spark, data_dir, "transaction_json_lines"))
    return _landed(parsed, json_lines.INGEST_COLUMNS, "json-ingest", accepted_output, rejects_output)


def _sessions(rows: DataFrame, settings: SessionSettings, output: str | None) -> DataFrame:
    events = with_event_millis(rows.where(F.col("reject_reason").isNull() & (F.col("amount") > 0)))
    sessions = compact_sessions(events, settings.gap_ms)
    return write_table(sessions, output or new_run_dir(rows.sparkSession, "ingested-sessions"))


def avro_topic_sessions(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings(),
                        output: str | None = None, rejects_output: str | None = None) -> DataFrame:
    """Compact sessions from accepted topic records; the record timestamp is the event time."""
    return _sessions(avro_topic_ingest(spark, data_dir, rejects_output=rejects_output), settings, output)


def json_lines_sessions(spark: SparkSession, data_dir: str, settings: SessionSettings = SessionSettings(),
                        output: str | None = None, rejects_output: str | None = None) -> DataFrame:
    """Compact sessions from accepted JSON lines."""
    return _sessions(json_transaction_ingest(spark, data_dir, rejects_output=rejects_output), settings, output)
