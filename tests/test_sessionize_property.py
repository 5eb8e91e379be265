"""The slice-based operator against a brute-force sweep over random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionflow.operators.sessionize import count, merge_intervals, sessionize, total

GAP = 10


def brute_force(rows, gap):
    """Per key, sort by start; a piece joins while its start is within gap of the latest end."""
    out = []
    by_key = {}
    for key, start, end, value in rows:
        by_key.setdefault(key, []).append((start, end, value))
    for key, pieces in by_key.items():
        pieces.sort()
        group = None
        for start, end, value in pieces:
            if group is not None and start <= group[1] + gap:
                group = [group[0], max(group[1], end), group[2] + 1, group[3] + value]
            else:
                if group is not None:
                    out.append((key, *group))
                group = [start, end, 1, value]
        out.append((key, *group))
    return sorted(out)


pieces = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(-60, 200), st.integers(0, 35), st.integers(1, 9)),
    min_size=1, max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pieces)
def test_intervals_match_brute_force(spark, data):
    rows = [(k, s, s + length, v) for k, s, length, v in data]
    df = spark.createDataFrame(rows, "k string, s long, e long, v long")
    got = merge_intervals(df, ["k"], "s", "e", GAP, [count("n"), total("v", F.col("v"))])
    assert sorted(tuple(r) for r in got.select("k", "s", "e", "n", "v").collect()) == brute_force(rows, GAP)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "hot"]), st.integers(-100, 300)), min_size=1, max_size=80))
def test_points_match_brute_force(spark, data):
    rows = [(k, t, t, 1) for k, t in data]
    df = spark.createDataFrame([(k, t) for k, t in data], "k string, t long")
    got = sessionize(df, ["k"], "t", GAP, [count("n")])
    expected = [(k, s, e, n) for k, s, e, n, _ in brute_force(rows, GAP)]
    assert sorted(tuple(r) for r in got.select("k", "start", "end", "n").collect()) == expected
