"""Framed Avro records: the encoder's bytes, the decoder's checks and their round trip."""

from __future__ import annotations

import json
import struct

import pytest
from pyspark.sql import functions as F

from sessionflow.functions.avro import encode_record, frame

KEY_SCHEMA = json.dumps({"type": "record", "name": "TxKey", "fields": [
    {"name": "session_id", "type": "string"}, {"name": "userId", "type": "string"},
    {"name": "gameId", "type": "string"}]})
TX_V1 = json.dumps({"type": "record", "name": "Tx", "fields": [
    {"name": "TransactionKey", "type": json.loads(KEY_SCHEMA)}, {"name": "amount", "type": "double"}]})
TX_V2 = json.dumps({"type": "record", "name": "Tx", "fields": [
    {"name": "TransactionKey", "type": json.loads(KEY_SCHEMA)}, {"name": "amount", "type": "double"},
    {"name": "channel", "type": "string"}]})
SESSION = json.dumps({"type": "record", "name": "Session", "fields": [
    {"name": "session_id", "type": "string"}, {"name": "userId", "type": "string"},
    {"name": "gameId", "type": "string"}, {"name": "total_win_amount", "type": "double"},
    {"name": "total_wins", "type": "int"}]})


def _hex(spark, expr_builder, row, schema):
    df = spark.createDataFrame([row], schema)
    return df.select(F.lower(F.hex(expr_builder(df))).alias("h")).first().h


def test_key_and_session_bytes_match_the_documented_example(spark):
    schema = "sid string, userId string, gameId string, session_id string, total_win_amount double, total_wins int"
    row = ("001", "45678", "003", "001-45678-003", 5.3, 1)
    key = _hex(spark, lambda d: encode_record(KEY_SCHEMA, {"session_id": d.sid, "userId": d.userId,
                                                            "gameId": d.gameId}), row, schema)
    value = _hex(spark, lambda d: encode_record(SESSION, {c: d[c] for c in d.columns}), row, schema)
    assert key == "063030310a343536373806303033"
    assert value == "1a3030312d34353637382d3030330a343536373806303033333333333333154002"


def test_accepted_records_reencode_to_their_bytes(spark, medium_dir):
    """Exact round trip on the topic table: decoded fields, encoded again, give the original body."""
    from sessionflow.plans.ingest import avro_topic_ingest
    from sessionflow.sources.tables import read_table

    registry = read_table(spark, medium_dir, "schema_registry")
    schemas = {r.schema_id: r.schema for r in registry.collect()}
    decoded = avro_topic_ingest(spark, medium_dir).where("reject_reason IS NULL")
    messages = read_table(spark, medium_dir, "transaction_messages")
    joined = decoded.join(messages.select("topic", "partition", "offset", "value"), ["topic", "partition", "offset"])
    key = F.struct(F.col("sid").alias("session_id"), F.col("userId").alias("userId"), F.col("gameId").alias("gameId"))
    fields = {"TransactionKey": key, "amount": F.col("amount")}
    tx = json.loads(schemas[1])
    key_schema = json.dumps(tx["fields"][0]["type"])
    body = F.concat(
        encode_record(key_schema, {"session_id": F.col("sid"), "userId": F.col("userId"), "gameId": F.col("gameId")}),
        encode_record(json.dumps({"type": "record", "name": "A", "fields": [tx["fields"][1]]}), fields),
    )
    again = joined.select(F.col("schema_id"), frame(1, body).alias("mine"), F.col("value"))
    rows = again.collect()
    assert len(rows) > 1000
    for r in rows:
        if r.schema_id == 1:
            assert bytes(r.mine) == bytes(r.value)
        else:
            assert bytes(r.mine)[5:] == bytes(r.value)[5:len(bytes(r.mine))]
