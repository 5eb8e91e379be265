"""Topic records (``key, value, topic``) for compact and full sessions, and their writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.avro import big_endian, encode_record, frame
from sessionflow.functions.times import NANOS_PER_MILLI, local_date_time_nanos

# A registry is a handful of schema versions; refuse to read an unbounded one.
MAX_REGISTRY_ROWS = 10_000


def latest_schema(registry: DataFrame, subject: str) -> tuple[int, str]:
    """Id and text of the newest schema version registered under ``subject``."""
    rows = (
        registry.where(F.col("subject") == subject)
        .orderBy(F.col("version").desc())
        .select("schema_id", "schema")
        .limit(1)
        .collect()
    )
    if not rows:
        raise ValueError(f"no schema registered under {subject}")
    return int(rows[0].schema_id), rows[0].schema


def session_key(key_schema: tuple[int, str], start_millis: Column) -> Column:
    """Framed transaction key followed by the window start as 8 big-endian bytes of epoch ms."""
    schema_id, text = key_schema
    body = encode_record(text, {"session_id": F.col("sid"), "userId": F.col("userId"), "gameId": F.col("gameId")})
    return F.concat(frame(schema_id, body), big_endian(start_millis, 8))


def compact_records(sessions: DataFrame, key_schema: tuple[int, str], value_schema: tuple[int, str],
                    topic: str = "game-sessions") -> DataFrame:
    """One record per compact session; equal sessions give equal bytes."""
    value_id, value_text = value_schema
    values = {c: F.col(c) for c in ["session_id", "userId", "gameId", "total_win_amount", "total_wins"]}
    return sessions.select(
        session_key(key_schema, F.unix_millis("window_start")).alias("key"),
        frame(value_id, encode_record(value_text, values)).alias("value"),
        F.lit(topic).alias("topic"),
    )


def full_records(sessions: DataFrame, key_schema: tuple[int, str], value_schema: tuple[int, str],
                 topic: str = "game-sessions-full") -> DataFrame:
    """One record per full session, keyed by the key and the start in whole ms."""
    value_id, value_text = value_schema
    names = ["session_id", "userId", "gameId", "started", "ended", "total_duration_in_seconds",
             "total_winning_amount", "total_wagering_amount", "total_wins", "total_wagers"]
    start_ms = F.call_function("div", local_date_time_nanos("started"), F.lit(NANOS_PER_MILLI).cast("long"))
    return sessions.select(
        session_key(key_schema, start_ms).alias("key"),
        frame(value_id, encode_record(value_text, {c: F.col(c) for c in names})).alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_records(records: DataFrame, path: str | None = None, kafka_options: dict[str, str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Deliver records to a Kafka topic when ``kafka_options`` are given, else as parquet files.

    The files carry the columns a Kafka sink takes (``key, value, topic``), so a
    later job can forward them to a broker.
    """
    if kafka_options:
        records.write.format("kafka").options(**kafka_options).save()
    elif path:
        records.write.mode(mode).parquet(path)
    else:
        raise ValueError("give a path or Kafka options")
