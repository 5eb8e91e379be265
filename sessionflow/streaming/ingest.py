"""Continuous landing of the transaction topic and of JSON transaction files.

Each micro-batch is decoded once, cached, and split into an accepted table and a
rejects table; both are written to the batch's own partition
(``batch=<id>``) with overwrite, so a retried batch lands the same rows once.
The checkpoint records which input was read, so a restart neither loses nor
repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.sinks.files import read_written
from sessionflow.sources import json_lines, topic
from sessionflow.sources.tables import read_stream_table

TOPIC_SCHEMA = ("topic string, partition int, offset long, ts timestamp, schema_id int, sid string, userId string, "
                "gameId string, amount double")
JSON_SCHEMA = "file_name string, line_no long, sid string, userId string, gameId string, amount double, ts timestamp"
TOPIC_ACCEPTED = ["topic", "partition", "offset", "ts", "schema_id", "sid", "userId", "gameId", "amount"]
JSON_ACCEPTED = ["file_name", "line_no", "sid", "userId", "gameId", "amount", "ts"]


def split_writer(accepted_cols: list[str], accepted_dir: str, rejects_dir: str):
    """A micro-batch step that writes decoded rows to the accepted or the rejects table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ok = batch.where(F.col("reject_reason").isNull()).select(*accepted_cols)
            ok.write.mode("overwrite").parquet(f"{accepted_dir}/batch={batch_id}")
            bad = batch.where(F.col("reject_reason").isNotNull())
            bad.write.mode("overwrite").parquet(f"{rejects_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def land_topic(messages: DataFrame, registry: DataFrame, accepted_dir: str, rejects_dir: str,
               checkpoint: str, subject: str = "game-transactions-value") -> StreamingQuery:
    """Decode a stream of topic records into accepted transactions and rejects with reason and raw bytes.

    ``messages`` has the Kafka source's columns: a Kafka stream started with
    ``startingOffsets=earliest``, or files of records read as a stream.
    """
    decoded = topic.decode_topic(messages, registry, subject)
    return (
        decoded.writeStream.foreachBatch(split_writer(TOPIC_ACCEPTED, accepted_dir, rejects_dir))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def land_json_lines(lines: DataFrame, accepted_dir: str, rejects_dir: str, checkpoint: str) -> StreamingQuery:
    """Parse a stream of ``file_name, line_no, value`` into accepted transactions and rejects."""
    parsed = json_lines.parse_lines(lines)
    return (
        parsed.writeStream.foreachBatch(split_writer(JSON_ACCEPTED, accepted_dir, rejects_dir))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def json_files_as_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``file_name, line_no, value`` from JSON-lines text files arriving under ``path``.

    Each file is read whole, so line numbers are exact; files are expected to be
    of modest size, as landed batches are.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(path).select(F.input_file_name().alias("file_name"), "value")
    body = F.regexp_replace(F.col("value"), "\n$", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n")).alias("pos", "value")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "value"
    )


def read_landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A landed table, without the batch partition column; empty before the first batch."""
    return read_written(spark, path, schema).drop("batch")


def run_topic_landing(spark: SparkSession, source_dir: str, registry: DataFrame, work_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Land the topic records under ``source_dir`` (files with Kafka's columns) and return the accepted table.

    Run it again with the same ``work_dir`` after more files arrive: the
    checkpoint makes it continue where it stopped.
    """
    messages = read_stream_table(spark, source_dir, "transaction_messages", files_per_batch)
    land_topic(messages, registry, f"{work_dir}/accepted", f"{work_dir}/rejects",
               f"{work_dir}/checkpoint").awaitTermination()
    return read_landed(spark, f"{work_dir}/accepted", TOPIC_SCHEMA)


def run_json_landing(spark: SparkSession, source_dir: str, work_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Land line files (``file_name, line_no, value`` parquet) under ``source_dir``; returns accepted lines."""
    lines = read_stream_table(spark, source_dir, "transaction_json_lines", files_per_batch)
    land_json_lines(lines, f"{work_dir}/accepted", f"{work_dir}/rejects", f"{work_dir}/checkpoint").awaitTermination()
    return read_landed(spark, f"{work_dir}/accepted", JSON_SCHEMA)
