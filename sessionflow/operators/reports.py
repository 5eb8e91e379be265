"""Reports over transactions and compact sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.keys import KEY
from sessionflow.functions.money import exact_sum
from sessionflow.functions.times import utc_date
from sessionflow.operators.sessionize import count, sessionize


def _duration_ms():
    return F.unix_millis("window_end") - F.unix_millis("window_start")


def hot_keys(flat: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys with the most rows and their share of all rows.

    Counts combine map-side, so even a key holding a third of the table costs one
    row per task in the shuffle. The share divides by a scalar subquery over the
    whole table, rows with a missing key included.
    """
    all_rows = flat.select(F.count(F.lit(1))).scalar()
    counts = (
        flat.where(F.col("sid").isNotNull() & F.col("userId").isNotNull() & F.col("gameId").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = [F.col("rows").desc(), F.col("sid").asc(), F.col("userId").asc(), F.col("gameId").asc()]
    ranked = counts.orderBy(*order).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *KEY, "rows", (F.col("rows") / all_rows).cast("double").alias("share"),
    )


def identity_collisions(sessions: DataFrame) -> DataFrame:
    """Printed session ids shared by two or more different keys."""
    return (
        sessions.groupBy("session_id")
        .agg(
            F.count_distinct(F.struct(*KEY)).alias("keys"),
            F.count(F.lit(1)).alias("sessions"),
        )
        .where(F.col("keys") >= 2)
    )


def daily_game_summary(sessions: DataFrame) -> DataFrame:
    """Per game and UTC start day: sessions, distinct players and win totals."""
    return sessions.groupBy("gameId", utc_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("userId").alias("players"),
        exact_sum("total_win_amount").alias("total_win_amount"),
        F.sum("total_wins").cast("long").alias("total_wins"),
    )


def player_summary(sessions: DataFrame) -> DataFrame:
    """Per player: sessions, games, win totals, activity span and longest session."""
    return sessions.groupBy("userId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("gameId").alias("games"),
        exact_sum("total_win_amount").alias("total_win_amount"),
        F.sum("total_wins").cast("long").alias("total_wins"),
        F.min("window_start").alias("first_start"),
        F.max("window_end").alias("last_end"),
        F.max(_duration_ms()).alias("longest_session_ms"),
    )


def retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Players by the week of their first session, and how many of them start one in each later week.

    Weeks begin on Mondays, UTC. A player's weeks are gathered as a set, which stays small for any player.
    """
    week = F.trunc(utc_date("window_start"), "week")
    players = sessions.groupBy("userId").agg(F.collect_set(week).alias("weeks"))
    active = (
        players.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
        .agg(F.count("*").alias("active_players"))
    )
    # All of a cohort are active in its own week, and never more later.
    cohort = F.max("active_players").over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_players", cohort).select(
        "cohort_week", "weeks_after", "cohort_players", "active_players",
        (F.col("active_players") / F.col("cohort_players")).alias("retention"),
    )


def duration_percentiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of session length per game.

    ``percentile_approx`` keeps a bounded sketch per game and task, so it needs
    no sort of all durations; its rank error is at most 1/accuracy.
    """
    q = F.percentile_approx(_duration_ms(), [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy("gameId").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    ).select(
        "gameId", "sessions",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p90_ms"),
        F.col("_q")[2].cast("long").alias("p99_ms"),
    )


def approx_players_per_game(flat: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per game over rows with a full key."""
    return (
        flat.where(F.col("sid").isNotNull() & F.col("userId").isNotNull() & F.col("gameId").isNotNull())
        .groupBy("gameId")
        .agg(F.approx_count_distinct("userId", relative_sd).cast("double").alias("players"))
    )


def gap_sweep(events: DataFrame, gaps: Sequence[int], time: str = "t") -> DataFrame:
    """Session counts for several gaps from one pass over the events.

    Sessions are built once for the smallest gap. A larger gap only joins whole
    sessions of the smallest one, so each gap's sessions follow from the silence
    before and after every small session: a small session opens a session of gap
    ``g`` when the silence before it exceeds ``g``.
    """
    gaps = sorted(set(int(g) for g in gaps))
    if not gaps or gaps[0] <= 0:
        raise ValueError("gaps must be positive")
    base = sessionize(events, KEY, time, gaps[0], [count("events")])
    by_key = Window.partitionBy(*KEY).orderBy("start")
    with_silence = base.select(
        "events",
        (F.col("start") - F.lag("end").over(by_key)).alias("before"),
        (F.lead("start").over(by_key) - F.col("end")).alias("after"),
    )
    aggs = [F.sum("events").alias("events")]
    for g in gaps:
        opens = F.col("before").isNull() | (F.col("before") > g)
        closes = F.col("after").isNull() | (F.col("after") > g)
        aggs.append(F.count_if(opens).alias(f"s_{g}"))
        aggs.append(F.count_if(opens & closes & (F.col("events") == 1)).alias(f"x_{g}"))
    totals = with_silence.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(g).cast("long").alias("gap_ms"), F.col(f"s_{g}").alias("sessions"),
                 F.col(f"x_{g}").alias("single_event_sessions"))
        for g in gaps
    ]))
    return totals.select(stacked.alias("_g"), "events").select(
        "_g.gap_ms", "_g.sessions", "_g.single_event_sessions",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
    )


def reconcile(batch: DataFrame, stream: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Sessions present in only one of two compact session tables, marked by side.

    Rows match when every column is equal, ``total_win_amount`` within
    ``rel_tol`` relative. A full outer join on the session identity finds them;
    a row whose partner differs appears once on each side.
    """
    identity = [*KEY, "window_start"]
    values = ["window_end", "session_id", "total_win_amount", "total_wins"]
    b = batch.select(*identity, *[F.col(c).alias(f"b_{c}") for c in values], F.lit(True).alias("_b"))
    s = stream.select(*identity, *[F.col(c).alias(f"s_{c}") for c in values], F.lit(True).alias("_s"))
    joined = b.join(s, identity, "full_outer")
    amount_close = F.abs(F.col("b_total_win_amount") - F.col("s_total_win_amount")) <= F.lit(rel_tol) * F.greatest(
        F.abs("b_total_win_amount"), F.abs("s_total_win_amount"))
    same = (
        F.col("_b").isNotNull() & F.col("_s").isNotNull()
        & F.col("b_window_end").eqNullSafe(F.col("s_window_end"))
        & F.col("b_session_id").eqNullSafe(F.col("s_session_id"))
        & F.col("b_total_wins").eqNullSafe(F.col("s_total_wins"))
        & amount_close
    )
    differing = joined.where(~same)
    sides = []
    for side, prefix, flag in (("batch_only", "b_", "_b"), ("stream_only", "s_", "_s")):
        sides.append(differing.where(F.col(flag).isNotNull()).select(
            F.lit(side).alias("side"), *identity, *[F.col(prefix + c).alias(c) for c in values]
        ))
    return sides[0].unionByName(sides[1]).select("side", *KEY, "window_start", *values)
