"""How players play: runs of wins inside sessions, and how many play at the same time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.times import millis_to_timestamp
from sessionflow.operators.sessionize import merge_intervals, number_sessions

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
#: Events are dealt to tasks of about so many, so that what a task sorts doesn't grow with the table.
TASK_ROWS = 500_000


def _whole(value: Column, unit: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(unit).cast("long")), F.lit(unit).cast("long"))


def session_streaks(events: DataFrame, keys: Sequence[str], time: str, gap: int, order: Sequence[str], won: Column) -> DataFrame:
    """The longest runs of events with and without ``won`` in every session of ``keys``.

    ``time`` is in epoch ms and ``order`` puts the events of a key in order. Events are only sorted within
    one hour of a key. What leaves an hour is one row with its first and last run and its longest ones, so few rows
    are shuffled again, and a key that holds much of the data has few in the step that joins runs across hours.

    Returns ``keys``, ``start``, ``end``, ``longest_streak`` and ``longest_other_streak`` (0 if there is none).
    """
    columns = dict.fromkeys([*keys, time, *order, "_won", "_hour"])
    events = events.withColumns({"_won": won, "_hour": _whole(F.col(time), min(gap, HOUR_MS))}).select(*columns)
    tasks = max(events.count() // TASK_ROWS + 1, events.sparkSession.sparkContext.defaultParallelism)
    hour = Window.partitionBy(*keys, "_hour").orderBy(*order)
    changed = F.coalesce(F.col("_won") != F.lag("_won").over(hour), F.lit(False))
    runs = (
        events.repartition(tasks, *keys, "_hour")
        .withColumn("_changed", changed.cast("int"))
        .withColumn("_run", F.sum("_changed").over(hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_hour", "_run")
        .agg(F.first("_won").alias("_won"), F.count("*").alias("_length"), F.min(time).alias("start"), F.max(time).alias("end"))
    )
    run = F.struct("_run", "_won", "_length")
    hours = runs.groupBy(*keys, "_hour").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min(run).alias("_first"), F.max(run).alias("_last"),
        F.max(F.when(F.col("_won"), F.col("_length"))).alias("_best"),
        F.max(F.when(~F.col("_won"), F.col("_length"))).alias("_best_other"),
    )
    # A run can only go on from the last run of one hour to the first of the next.
    outer = F.array_distinct(F.array("_first", "_last"))
    session = Window.partitionBy(*keys, "_session").orderBy("_hour", "_piece._run")
    opens = (F.col("_piece._run") > 0) | (F.col("_piece._won") != F.lag("_piece._won").over(session))
    joined = (
        number_sessions(hours.repartition(tasks, *keys), keys, "start", "end", gap).withColumn("_piece", F.explode(outer))
        .withColumn("_opens", F.coalesce(opens, F.lit(False)).cast("int"))
        .withColumn("_streak", F.sum("_opens").over(session.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_session", "_streak").agg(
            F.min("start").alias("_start"), F.max("end").alias("_end"), F.first("_piece._won").alias("_won"),
            F.sum("_piece._length").alias("_length"), F.max("_best").alias("_best"), F.max("_best_other").alias("_best_other"),
        )
    )
    longest = lambda inner, kind: F.coalesce(F.greatest(F.max(inner), F.max(F.when(kind, F.col("_length")))), F.lit(0))
    return joined.groupBy(*keys, "_session").agg(
        F.min("_start").alias("start"), F.max("_end").alias("end"),
        longest("_best", F.col("_won")).alias("longest_streak"),
        longest("_best_other", ~F.col("_won")).alias("longest_other_streak"),
    ).drop("_session")


def peak_players(sessions: DataFrame) -> DataFrame:
    """Players a UTC day, the most in play at one moment, and the first moment with that many.

    ``sessions`` has ``userId``, ``start`` and ``end`` (epoch ms, both included). A day's changes in the number
    of players are summed by minute first, so that no task has to sort a whole day.
    """
    day = F.explode(F.sequence(_whole(F.col("start"), DAY_MS), _whole(F.col("end"), DAY_MS)))
    # Sessions of one player that overlap, or leave no millisecond between them, are one time in play.
    playing = merge_intervals(sessions, ["userId"], "start", "end", 1, []).select("userId", "start", "end", day.alias("day"))
    players = playing.groupBy("day", "userId").agg(F.lit(1).alias("one")).groupBy("day").agg(F.count("*").alias("players"))

    comes = F.struct(F.greatest("start", F.col("day") * DAY_MS).alias("at"), F.lit(1).alias("change"))
    goes = F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = (
        playing.select("day", F.explode(F.array(comes, goes)).alias("x")).select("day", "x.*")
        .where(F.col("at") < (F.col("day") + 1) * DAY_MS)
        .groupBy("day", "at").agg(F.sum("change").alias("change")).withColumn("minute", _whole(F.col("at"), MINUTE_MS))
    )
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = changes.groupBy("day", "minute").agg(F.sum("change").alias("change")).select(
        "day", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    level = (F.col("before") + F.col("inside")).alias("level")
    peaks = (
        changes.withColumn("inside", F.sum("change").over(inside)).join(before, ["day", "minute"])
        .groupBy("day").agg(F.max(F.struct(level, (-F.col("at")).alias("back"))).alias("peak"))
    )
    return players.join(peaks, "day").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "players",
        F.col("peak.level").alias("peak_players"), millis_to_timestamp(-F.col("peak.back")).alias("peak_time"),
    )
