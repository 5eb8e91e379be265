"""Partial sessions from separate workers: checks and merging into whole sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.keys import KEY, session_id
from sessionflow.functions.money import money_total
from sessionflow.functions.times import NANOS_PER_MILLI, local_date_time_nanos, nanos_to_timestamp
from sessionflow.operators.compact import COMPACT_COLUMNS
from sessionflow.operators.ledger import finish_full
from sessionflow.operators.sessionize import largest, merge_intervals, total


def usable_pieces(pieces: DataFrame, keep: str = "any") -> DataFrame:
    """Pieces with a full key and parseable bounds, once per ``partial_id``.

    Adds ``start_ns`` and ``end_ns``. A resent piece repeats its ``partial_id``;
    with ``keep="first_batch"`` the copy from the lowest ``batch_id`` is kept.
    """
    timed = pieces.withColumn("start_ns", local_date_time_nanos("started")).withColumn(
        "end_ns", local_date_time_nanos("ended")
    )
    ok = timed.where(
        F.col("sid").isNotNull() & F.col("userId").isNotNull() & F.col("gameId").isNotNull()
        & F.col("start_ns").isNotNull() & F.col("end_ns").isNotNull()
    )
    if keep == "first_batch":
        cols = [c for c in ok.columns if c != "partial_id"]
        first = F.min_by(F.struct(*cols), "batch_id")
        return ok.groupBy("partial_id").agg(first.alias("_p")).select(
            "partial_id", *[F.col("_p").getField(c).alias(c) for c in cols])
    return ok.dropDuplicates(["partial_id"])


def winning_amount() -> Column:
    """A piece's winning amount, a missing one as zero."""
    return F.coalesce("total_winning_amount", F.lit(0.0))


def merge_compact(pieces: DataFrame, gap_ms: int) -> DataFrame:
    """Compact sessions from usable pieces that overlap or lie within the gap."""
    merged = merge_intervals(
        pieces, KEY, "start_ns", "end_ns", gap_ms * NANOS_PER_MILLI,
        [
            money_total("total_win_amount", winning_amount()),
            total("total_wins", F.col("total_wins").cast("long")),
        ],
    )
    return merged.select(
        *KEY,
        nanos_to_timestamp("start_ns").alias("window_start"),
        nanos_to_timestamp("end_ns").alias("window_end"),
        session_id().alias("session_id"),
        F.col("total_win_amount").cast("double").alias("total_win_amount"),
        F.col("total_wins").cast("long").alias("total_wins"),
    ).select(*COMPACT_COLUMNS)


def merge_full(pieces: DataFrame, gap_ms: int) -> DataFrame:
    """Full sessions from usable pieces; the duration is the largest reported one."""
    merged = merge_intervals(
        pieces, KEY, "start_ns", "end_ns", gap_ms * NANOS_PER_MILLI,
        [
            largest("duration", F.col("total_duration_in_seconds")),
            money_total("win", winning_amount()),
            money_total("wager", F.col("total_wagering_amount")),
            total("wins", F.col("total_wins").cast("long")),
            total("wagers", F.col("total_wagers").cast("long")),
        ],
    )
    return finish_full(merged.withColumnRenamed("start_ns", "start").withColumnRenamed("end_ns", "end"),
                       duration=F.col("duration"))
