"""JSON transaction lines to typed transactions, with a reason for each reject.

A good line is one JSON object with a ``TransactionKey`` object holding
``session_id``, ``userId`` and ``gameId``, a numeric finite ``amount`` and a
``ts`` of the form ``YYYY-MM-DDTHH:MM:SS[.f{1,6}]Z``. Extra fields and field
order do not matter.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED = T.StructType([
    T.StructField("reject_reason", T.StringType()),
    T.StructField("sid", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("gameId", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts_micros", T.LongType()),
])

INGEST_COLUMNS = ["file_name", "line_no", "sid", "userId", "gameId", "amount", "ts", "reject_reason"]

_TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?Z")
_EPOCH = dt.datetime(1970, 1, 1)
_BLANK = " \t\r\n\f\v"
_REJECT = (None, None, None, None, None)


def _micros(text: str) -> int | None:
    m = _TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    try:
        when = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    frac = int((m.group(7) or "").ljust(6, "0") or 0)
    delta = when - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + frac


def _integer(text: str) -> int | float:
    """Python refuses to read integers of thousands of digits; as amounts they are infinite."""
    return int(text) if len(text) <= 1000 else float(text)


def parse_line(line: str | None) -> tuple:
    """``(reject_reason, sid, userId, gameId, amount, ts_micros)`` of one line."""
    text = (line or "").strip(_BLANK)
    if not text:
        return ("blank", *_REJECT)
    try:
        obj = json.loads(text, parse_int=_integer)
    except (ValueError, RecursionError):
        return ("malformed", *_REJECT)
    if not isinstance(obj, dict):
        return ("malformed", *_REJECT)
    key = obj.get("TransactionKey")
    if not isinstance(key, dict):
        return ("missing_field", *_REJECT)
    parts = [key.get(f) for f in ("session_id", "userId", "gameId")]
    amount, ts = obj.get("amount"), obj.get("ts")
    if any(p is None for p in parts) or amount is None or ts is None:
        return ("missing_field", *_REJECT)
    if isinstance(amount, bool) or not isinstance(amount, (int, float)):
        return ("bad_amount", *_REJECT)
    try:
        value = float(amount)
    except OverflowError:
        return ("bad_amount", *_REJECT)
    if not math.isfinite(value):
        return ("bad_amount", *_REJECT)
    micros = _micros(ts) if isinstance(ts, str) else None
    if micros is None:
        return ("bad_time", *_REJECT)
    sid, user, game = (p if isinstance(p, str) else json.dumps(p) for p in parts)
    try:
        for text_value in (sid, user, game):
            text_value.encode("utf-8")
    except UnicodeEncodeError:
        # A lone surrogate escape is valid JSON syntax but not text.
        return ("malformed", *_REJECT)
    return (None, sid, user, game, value, micros)


def _parse_series(values: pd.Series) -> pd.DataFrame:
    rows = [parse_line(v) for v in values]
    return pd.DataFrame(rows, columns=PARSED.fieldNames()).astype({"amount": "float64", "ts_micros": "Int64"})


# Not deterministic for Spark, or a filter on the result would parse every line once more.
_parse = F.pandas_udf(_parse_series, PARSED).asNondeterministic()


def parse_transaction(value: Column) -> Column:
    """A struct of ``reject_reason, sid, userId, gameId, amount, ts_micros`` per line.

    Checks in order, first failure wins: ``blank``, ``malformed`` (not one JSON
    object), ``missing_field``, ``bad_amount`` (not a finite JSON number; a bare
    NaN token counts as a non-finite number), ``bad_time``.
    """
    return _parse(value)


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per line: position, typed fields (null when rejected), reason; keeps ``value``."""
    parsed = lines.select("file_name", "line_no", "value", parse_transaction(F.col("value")).alias("_p"))
    return parsed.select(
        "file_name", "line_no",
        *[F.col("_p").getField(c).alias(c) for c in ["sid", "userId", "gameId", "amount"]],
        F.timestamp_micros(F.col("_p").getField("ts_micros")).alias("ts"),
        F.col("_p").getField("reject_reason").alias("reject_reason"),
        "value",
    )
