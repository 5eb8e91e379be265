"""Streaks and concurrent players against brute force, on made-up events of few keys."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from sessionflow.operators import play
from sessionflow.operators.play import DAY_MS, peak_players, session_streaks
from sessionflow.operators.sessionize import number_sessions


def test_streaks_go_on_across_slices_but_not_sessions(spark):
    draw = random.Random(1)
    gap, rows = 200_000, []
    for key in ("hot", "a", "b"):
        t = 0
        for _ in range(1_500 if key == "hot" else 60):
            t += draw.choice([0, 5, 20_000, 70_000, 200_000] + [200_001] * (draw.random() < 0.2))
            rows.append((key, t, len(rows), draw.random() < 0.7))
    events = spark.createDataFrame(rows, "key string, t long, n long, won boolean").repartition(7)
    found = {(r.key, r.start): (r.end, r.longest_streak, r.longest_other_streak)
             for r in session_streaks(events, ["key"], "t", gap, ["t", "n"], F.col("won")).collect()}
    expected, session = {}, []
    for row, following in zip(rows, [*rows[1:], (None, 0, 0, None)]):
        session.append(row)
        if following[0] != row[0] or following[1] - row[1] > gap:
            runs = [(won, len(list(run))) for won, run in groupby(r[3] for r in session)]
            best = [max((length for won, length in runs if won == kind), default=0) for kind in (True, False)]
            expected[row[0], session[0][1]] = (row[1], *best)
            session = []
    assert found == expected and len(expected) > 10


def test_streaks_are_joined_from_one_row_per_key_and_hour(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(play, "number_sessions", lambda parts, *args: joined.append(parts.count()) or number_sessions(parts, *args))
    # Two events a minute for five hours, of a key and without one: 70 minutes of wins, then 30 without, and so on.
    minutes = spark.range(300).selectExpr("explode(array('a', null)) key", "id * 60000 t", "id % 100 < 70 won")
    streaks = session_streaks(minutes.unionAll(minutes), ["key"], "t", 70_000_000, ["t"], F.col("won"))
    assert sorted(map(tuple, streaks.collect()), key=str) == [("a", 0, 299 * 60_000, 140, 60), (None, 0, 299 * 60_000, 140, 60)]
    assert joined == [2 * 5]


def test_tasks_of_streaks_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(play, "TASK_ROWS", 50)
    events = spark.range(5_000).selectExpr("cast(id % 500 as string) key", "id * 1000 t", "id % 3 = 0 won")
    streaks = session_streaks(events, ["key"], "t", 10_000_000, ["t"], F.col("won"))
    assert streaks.count() == 500
    assert streaks.rdd.getNumPartitions() == 101


def test_players_in_play_at_day_borders(spark):
    rows = [("a", 10, 50), ("a", 50, 60), ("b", 60, 60), ("c", 61, DAY_MS + 5), ("a", DAY_MS - 1, DAY_MS), ("d", DAY_MS + 6, DAY_MS + 6)]
    found = peak_players(spark.createDataFrame(rows, "userId string, start long, end long")).orderBy("day")
    assert [(r.players, r.peak_players, r.at) for r in found.select("*", F.unix_millis("peak_time").alias("at")).collect()] == [
        (3, 2, 60), (3, 2, DAY_MS),
    ]
