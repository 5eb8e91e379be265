"""Declared schemas of the input tables, and readers that apply them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_KEY = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("gameId", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # Compact-model transactions as landed: the nested key, a win amount and times.
    "game_transactions": T.StructType([
        T.StructField("tx_id", T.LongType()),
        T.StructField("TransactionKey", _KEY),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]),
    # Full-model ledger rows; the date is zoneless text.
    "ledger_transactions": T.StructType([
        T.StructField("tx_id", T.LongType()),
        T.StructField("session", T.StringType()),
        T.StructField("userId", T.IntegerType()),
        T.StructField("gameId", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("balanceBefore", T.DoubleType()),
        T.StructField("balanceAfter", T.DoubleType()),
    ]),
    # Topic records with the columns a Kafka source returns.
    "transaction_messages": T.StructType([
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]),
    "transaction_json_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "partial_sessions": T.StructType([
        T.StructField("partial_id", T.LongType()),
        T.StructField("sid", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("gameId", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("started", T.StringType()),
        T.StructField("ended", T.StringType()),
        T.StructField("total_duration_in_seconds", T.DoubleType()),
        T.StructField("total_winning_amount", T.DoubleType()),
        T.StructField("total_wagering_amount", T.DoubleType()),
        T.StructField("total_wins", T.IntegerType()),
        T.StructField("total_wagers", T.IntegerType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("worker", T.StringType()),
    ]),
    "session_updates": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("sid", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("gameId", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("total_win_amount", T.DoubleType()),
        T.StructField("total_wins", T.IntegerType()),
    ]),
    "schema_registry": T.StructType([
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of table ``name`` as a stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
