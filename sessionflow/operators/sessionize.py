"""Gap-based sessionization that stays balanced when one key holds much of the data.

A key's events (or partial sessions, which are intervals) form one session while
each starts at most ``gap`` after the latest end seen so far; a longer silence
starts a new session.

The plan avoids sending all rows of a key to one task:

1. Rows are pre-aggregated per (key, slice), where a slice is ``gap`` wide in time.
   Two starts in the same slice are less than ``gap`` apart, so a slice never
   splits a session. This aggregation combines map-side, and a hot key spreads
   over as many tasks as it has slices.
2. A window per key, ordered by slice, marks each slice that opens a session.
   A key has at most one row per non-empty slice, so this step is bounded by the
   time span divided by the gap, whatever the number of rows.
3. Slices are folded into sessions. The data is already clustered by key, so
   this adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """One session total.

    ``fold`` is an aggregate over the rows of one key and slice; ``merge`` turns
    the column of slice results into the aggregate for the whole session.
    """

    name: str
    fold: Column
    merge: Callable[[Column], Column]


def total(name: str, value: Column) -> Measure:
    """Sum of ``value``; nulls are skipped and an all-null session gives null."""
    return Measure(name, F.sum(value), F.sum)


def count(name: str, condition: Column | None = None) -> Measure:
    """Number of rows, or of rows where ``condition`` holds."""
    fold = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return Measure(name, fold, F.sum)


def smallest(name: str, value: Column) -> Measure:
    return Measure(name, F.min(value), F.min)


def largest(name: str, value: Column) -> Measure:
    return Measure(name, F.max(value), F.max)


def _slice(col: Column, width: int) -> Column:
    w = F.lit(width).cast("long")
    return F.call_function("div", col - F.pmod(col, w), w)


def fold_slices(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: int,
    measures: Sequence[Measure],
) -> DataFrame:
    """Fold the intervals of each key that start in one slice of time into a single part.

    Returns ``keys``, ``start`` (earliest start), ``end`` (latest end) and the folded measures.
    """
    if gap <= 0:
        raise ValueError("gap must be positive")
    names = [m.name for m in measures]
    if len(set(names)) != len(names) or {start, end} & set(names):
        raise ValueError("measure names must be unique and differ from the time columns")
    return (
        rows.where(F.col(start).isNotNull() & F.col(end).isNotNull())
        .groupBy(*[F.col(k) for k in keys], _slice(F.col(start).cast("long"), gap).alias("_slice"))
        .agg(
            F.min(start).alias("_first"),
            F.max(end).alias("_reach"),
            *[m.fold.alias(m.name) for m in measures],
        )
        .select(*keys, F.col("_first").alias(start), F.col("_reach").alias(end), *names)
    )


def number_sessions(parts: DataFrame, keys: Sequence[str], start: str, end: str, gap: int) -> DataFrame:
    """Adds ``_session``, which tells a key's sessions apart: the start of the one that each part belongs to."""
    by_key = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(start)
    reach_before = F.max(end).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("_reach_before")
    opened = F.when(before.isNull() | (F.col(start) - before > F.lit(gap)), F.col(start))
    return parts.withColumn("_reach_before", reach_before).withColumn("_opened", opened).withColumn(
        "_session", F.max("_opened").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_reach_before", "_opened")


def join_parts(
    parts: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: int,
    measures: Sequence[Measure],
) -> DataFrame:
    """Join a key's parts into sessions where their silence is at most ``gap``, merging their measures.

    Parts are folded slices, earlier sessions, or both.
    """
    return number_sessions(parts, keys, start, end, gap).groupBy(*[F.col(k) for k in keys], "_session").agg(
        F.min(start).alias("_first"),
        F.max(end).alias("_reach"),
        *[m.merge(F.col(m.name)).alias(m.name) for m in measures],
    ).select(*keys, F.col("_first").alias(start), F.col("_reach").alias(end), *[m.name for m in measures])


def merge_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: int,
    measures: Sequence[Measure],
) -> DataFrame:
    """Group intervals ``[start, end]`` of each key into sessions.

    Intervals are taken in order of ``start``; one joins the current session when
    its start is at most ``gap`` after the latest end so far, else it opens a new
    session. ``start``, ``end`` and ``gap`` are longs in one unit (ms or ns).

    Returns ``keys``, ``start`` (earliest start), ``end`` (latest end) and one
    column per measure.
    """
    return join_parts(fold_slices(rows, keys, start, end, gap, measures), keys, start, end, gap, measures)


def label_events(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: int,
    start: str = "start",
    end: str = "end",
) -> DataFrame:
    """Every event with the ``start`` and ``end`` of the session it belongs to.

    All events of a key in one slice of time share a session. So the events are joined, on key and
    slice, with a table of one row per key and non-empty slice: a key that holds much of the data
    spreads over as many tasks as it has slices, and its events are never sorted in one place.
    Events without a key or time belong to no session and are left out.
    """
    sliced = events.withColumn("_slice", _slice(F.col(time).cast("long"), gap))
    slices = sliced.groupBy(*[F.col(k) for k in keys], "_slice").agg(F.min(time).alias("_first"), F.max(time).alias("_reach"))
    session = Window.partitionBy(*[F.col(k) for k in keys], "_session")
    bounds = number_sessions(slices.where(F.col("_slice").isNotNull()), keys, "_first", "_reach", gap).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_slice").alias("_own_slice"),
        F.min("_first").over(session).alias(start), F.max("_reach").over(session).alias(end),
    )
    same = [F.col(k) == F.col(f"_{k}") for k in keys] + [F.col("_slice") == F.col("_own_slice")]
    return sliced.join(bounds, same).select(*events.columns, start, end)


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: int,
    measures: Sequence[Measure],
    start: str = "start",
    end: str = "end",
) -> DataFrame:
    """Split each key's events into sessions at silences longer than ``gap``.

    ``time`` is a long (epoch ms or ns) and ``gap`` is in the same unit; a silence
    of exactly ``gap`` keeps the session going. Rows with a null time are ignored.
    Returns ``keys``, ``start`` and ``end`` (first and last event time) and the
    measures.
    """
    spans = events.withColumn(start, F.col(time).cast("long")).withColumn(end, F.col(time).cast("long"))
    return merge_intervals(spans, keys, start, end, gap, measures)
