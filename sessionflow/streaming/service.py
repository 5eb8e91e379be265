"""The service end to end: transaction topic in, session changes out on the sessions topic.

Records are decoded, wins are sessionized by key into a changelog, and each change is
published keyed by the transaction key and window start: an upsert carries the framed compact session, a retraction a null value.
Compacting the output topic by key leaves exactly the current sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import SessionSettings
from sessionflow.functions.avro import encode_record, frame
from sessionflow.functions.keys import KEY
from sessionflow.operators.transactions import with_event_millis
from sessionflow.sinks.files import read_written
from sessionflow.sinks.topic import session_key
from sessionflow.sources import topic
from sessionflow.sources.tables import read_stream_table
from sessionflow.streaming.ingest import TOPIC_ACCEPTED, TOPIC_SCHEMA, split_writer
from sessionflow.streaming.jobs import compact_changelog, compact_changelog_rows, read_changelog, start, state_partitions


def change_records(changes: DataFrame, key_schema: tuple[int, str], value_schema: tuple[int, str],
                   topic_name: str = "game-sessions") -> DataFrame:
    """Topic records of changelog rows (with ``seq``): framed value for upserts, null for deletes."""
    rows = compact_changelog_rows(changes.where(F.col("op") != "close"))
    value_id, value_text = value_schema
    value = frame(value_id, encode_record(value_text, {c: F.col(c) for c in
                                                       ["session_id", "userId", "gameId", "total_win_amount",
                                                        "total_wins"]}))
    return rows.select(
        session_key(key_schema, F.unix_millis("window_start")).alias("key"),
        F.when(F.col("op") == "delete", F.lit(None).cast("binary")).otherwise(value).alias("value"),
        F.lit(topic_name).alias("topic"),
        "seq",
    )


def _step(registry: DataFrame, key_schema: tuple[int, str], value_schema: tuple[int, str], work_dir: str,
          settings: SessionSettings):
    """Lands a micro-batch's records, sessionizes the accepted wins by record time, and publishes what changed.

    With a broker, the same records would go to ``format("kafka")``; Kafka's
    log compaction then keeps the latest value per key.
    """
    land = split_writer(TOPIC_ACCEPTED, f"{work_dir}/decoded", f"{work_dir}/rejects")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        land(topic.decode_topic(batch, registry), batch_id)
        accepted = spark.read.schema(TOPIC_SCHEMA).parquet(f"{work_dir}/decoded/batch={batch_id}")
        events = with_event_millis(accepted.where(F.col("amount") > 0)).select(*KEY, "t", "amount")
        compact_changelog(work_dir, settings).append(events, batch_id)
        changes = read_changelog(spark, f"{work_dir}/changelog").where(F.col("seq") == batch_id)
        change_records(changes, key_schema, value_schema).drop("seq").write.mode("overwrite").parquet(
            f"{work_dir}/published/seq={batch_id}")

    return step


def compacted(records: DataFrame) -> DataFrame:
    """A topic compacted by key: each key's last record by ``seq``; keys whose last value is null dropped."""
    last = F.max_by(F.struct("seq", "value", "topic"), "seq")
    return (
        records.groupBy("key").agg(last.alias("_l"))
        .select("key", F.col("_l.value").alias("value"), F.col("_l.topic").alias("topic"))
        .where(F.col("value").isNotNull())
    )


def run_service(
    spark: SparkSession,
    source_dir: str,
    registry: DataFrame,
    key_schema: tuple[int, str],
    value_schema: tuple[int, str],
    work_dir: str,
    settings: SessionSettings = SessionSettings(),
    files_per_batch: int | None = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Consume the topic files under ``source_dir``, publish session changes; returns the compacted output.

    Undecodable records go to ``work_dir/rejects``. Calling it again with the
    same ``work_dir`` resumes from the checkpoints.
    """
    messages = read_stream_table(spark, source_dir, "transaction_messages", files_per_batch)
    with state_partitions(spark, partitions):
        query = start(messages, _step(registry, key_schema, value_schema, work_dir, settings), f"{work_dir}/checkpoint/service")
    query.awaitTermination()
    records = read_written(spark, f"{work_dir}/published", "key binary, value binary, topic string, seq long")
    return compacted(records)
