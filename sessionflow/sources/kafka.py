"""Kafka topics as DataFrames with the Kafka source's columns.

Needs the ``spark-sql-kafka`` package on the session's classpath. The topic
jobs take any DataFrame with these columns, so files of records read with
``sources.tables.read_stream_table(..., "transaction_messages")`` stand in for a
broker where there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """A topic read as a stream, from the earliest offsets of every partition by default."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**(options or {}))
        .load()
    )


def topic_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                options: dict[str, str] | None = None) -> DataFrame:
    """Everything currently on a topic, as a batch DataFrame."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .options(**(options or {}))
        .load()
    )
