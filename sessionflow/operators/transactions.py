"""Compact-model transactions: flattening, checks, win filtering and redelivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.keys import key_from_transaction, key_is_complete
from sessionflow.functions.money import is_finite
from sessionflow.functions.times import event_millis


def flatten(transactions: DataFrame) -> DataFrame:
    """``tx_id, sid, userId, gameId, amount, ts, arrived_at`` from the landed table."""
    return transactions.select(
        "tx_id", *key_from_transaction("TransactionKey"), "amount", "ts", "arrived_at"
    )


def problem() -> Column:
    """Why a flattened transaction cannot be used, or null when it can.

    Checks in order: a key field missing, no event time, no amount, an amount
    that is NaN or infinite. Zero and negative amounts are valid.
    """
    return (
        F.when(~key_is_complete("sid", "userId", "gameId"), F.lit("missing_key"))
        .when(F.col("ts").isNull(), F.lit("missing_time"))
        .when(F.col("amount").isNull(), F.lit("missing_amount"))
        .when(~is_finite("amount"), F.lit("non_finite_amount"))
    )


def usable(flat: DataFrame) -> DataFrame:
    """Transactions with a complete key, an event time and a finite amount."""
    return flat.where(
        key_is_complete("sid", "userId", "gameId") & F.col("ts").isNotNull() & is_finite("amount")
    )


def wins(flat: DataFrame) -> DataFrame:
    """Usable transactions with a positive amount. Others never touch a session."""
    return usable(flat).where(F.col("amount") > 0)


def with_event_millis(flat: DataFrame, ts: str = "ts", out: str = "t") -> DataFrame:
    """Adds the event time in whole epoch milliseconds, the unit sessions use."""
    return flat.withColumn(out, event_millis(ts))


def first_deliveries(flat: DataFrame) -> DataFrame:
    """One row per ``tx_id``: the delivery that arrived first.

    Copies that arrived at the same moment should be identical; when they are
    not, the most complete one wins (event time, amount and key present), then
    the smallest values, so the choice does not depend on row order.
    ``min_by`` combines map-side, so a redelivery storm of one id is reduced
    before the shuffle on ``tx_id``.
    """
    cols = [c for c in flat.columns if c != "tx_id"]
    key_missing = F.col("sid").isNull() | F.col("userId").isNull() | F.col("gameId").isNull()
    preference = F.struct(
        "arrived_at", F.col("ts").isNull(), F.col("amount").isNull(), key_missing,
        "ts", "amount", "sid", "userId", "gameId",
    )
    return (
        flat.groupBy("tx_id")
        .agg(F.min_by(F.struct(*cols), preference).alias("_first"))
        .select("tx_id", *[F.col("_first").getField(c).alias(c) for c in cols])
    )


def late_arrivals(retention_ms: int) -> Column:
    """True when a row arrived more than ``retention_ms`` after its event time."""
    return (F.unix_micros("arrived_at") - F.unix_micros("ts")) > F.lit(retention_ms * 1000)
