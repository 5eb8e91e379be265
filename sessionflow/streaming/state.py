"""Stateful sessionization of a stream, emitting a changelog of sessions.

Spark's ``session_window`` only emits a session once it is final. This
operator (``applyInPandasWithState``) instead keeps, per key, the summaries of
its open sessions (bounds and totals, never raw events) and after every
micro-batch emits:

- ``upsert`` for each session that is new or changed,
- ``delete`` for each session start that a merge retracted (an out-of-order
  event that extends a session backwards or bridges two of them),
- ``close`` for sessions evicted once no accepted event can reach them again,
  either when the key's timeout fires or when a busy key gets new events.

The output of one batch is applied as a unit by the sink; replaying a batch
from the checkpoint yields the same rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DataType, StructType

_REDUCERS = {"sum": np.add, "min": np.minimum, "max": np.maximum}


def _to_json(value):
    return str(value) if isinstance(value, Decimal) else value


def _from_json(value, exact: bool):
    return Decimal(value) if exact and value is not None else value


def _slice_partials(keys: Sequence[str], time: str, gap: int, measures: Sequence[tuple[str, str]],
                    exact: set[str], carry: Sequence[str]):
    """mapInPandas step: one row per (key, gap-wide time slice) of each Arrow batch.

    Events in one slice are less than a gap apart, so they always share a
    session and can be folded before the shuffle. ``carry`` columns keep their
    largest value (the event time the watermark reads).
    """
    names = [n for n, _ in measures]
    agg = {"start": (time, "min"), "end": (time, "max")}
    for n, kind in measures:
        agg[n] = (n, kind)
    for c in carry:
        agg[c] = (c, "max")

    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            for n in names:
                if n in exact:
                    frame[n] = [v if v is None or isinstance(v, Decimal) else Decimal(str(v)) for v in frame[n]]
            frame["_slice"] = frame[time] // gap
            out = frame.groupby([*keys, "_slice"], sort=False, dropna=False).agg(**agg).reset_index()
            for n in names:
                out[n] = [None if v is None else str(v) for v in out[n]]
            yield out[[*keys, "start", "end", *names, *carry]]

    return fold


def sessionize_changes(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: int,
    measures: Sequence[tuple[str, str]],
    exact: Sequence[str] = (),
    close_after: int | None = None,
    watermark: tuple[str, str] | None = None,
) -> DataFrame:
    """Changelog of the sessions of a streaming (or batch) DataFrame of events.

    ``time`` is a long in the unit of ``gap``; each measure ``(name, kind)`` with
    ``kind`` in sum/min/max folds the input column ``name``. Before the shuffle,
    each input partition folds its events per key and gap-wide slice, so a hot
    key sends one row per slice and partition rather than all of its events.
    Columns listed in ``exact`` (doubles, decimals or their text) are folded as decimals.

    With ``close_after`` (same unit as ``time``, which must then be epoch ms), a
    key's sessions are closed and evicted once the watermark passes their end
    plus ``close_after``; ``watermark`` = (timestamp column, delay) then defines
    it, on the latest event time of each pre-aggregated slice.

    Output: keys, ``op``, ``start``, ``end`` and each measure as text, to be
    cast by the caller.
    """
    names = [n for n, _ in measures]
    kinds = dict(measures)
    exact = set(exact)
    out_schema = ", ".join(
        [f"{k} string" for k in keys] + ["op string", "start long", "end long"] + [f"{n} string" for n in names]
    )

    def emit(key: tuple, rows: list[tuple]) -> pd.DataFrame:
        n = len(rows)
        data = {k: np.full(n, key[i], dtype=object) for i, k in enumerate(keys)}
        data["op"] = np.array([r[0] for r in rows], dtype=object)
        data["start"] = np.array([r[1] for r in rows], dtype=np.int64)
        data["end"] = np.array([r[2] for r in rows], dtype=np.int64)
        for i, name in enumerate(names):
            data[name] = np.array([None if r[3 + i] is None else str(r[3 + i]) for r in rows], dtype=object)
        return pd.DataFrame(data, copy=False)

    def load(state: GroupState) -> list[tuple]:
        if not state.exists:
            return []
        stored = json.loads(state.get[0])
        return [(s[0], s[1], *[_from_json(v, n in exact) for n, v in zip(names, s[2:])]) for s in stored]

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            old = load(state)
            state.remove()
            if old:
                yield emit(key, [("close", *s) for s in old])
            return
        old = load(state)
        frames = list(batches)
        events = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        starts = np.concatenate([np.array([s[0] for s in old], dtype=np.int64), events["start"].to_numpy(np.int64)])
        ends = np.concatenate([np.array([s[1] for s in old], dtype=np.int64), events["end"].to_numpy(np.int64)])
        cols = {}
        for i, n in enumerate(names):
            stored = [s[2 + i] for s in old]
            fresh = [None if v is None else (Decimal(v) if n in exact else int(v)) for v in events[n].tolist()]
            cols[n] = np.array(stored + fresh, dtype=object)
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        reach = np.maximum.accumulate(ends)
        opens = np.ones(len(starts), dtype=bool)
        opens[1:] = starts[1:] > reach[:-1] + gap
        bounds = np.flatnonzero(opens)
        new = []
        folded = {n: _REDUCERS[kinds[n]].reduceat(cols[n][order], bounds) for n in names}
        for j, b in enumerate(bounds):
            last = bounds[j + 1] if j + 1 < len(bounds) else len(starts)
            new.append((int(starts[b]), int(reach[last - 1]), *[folded[n][j] for n in names]))
        before = {s[0]: s for s in old}
        changes = [("upsert", *s) for s in new if before.get(s[0]) != s]
        kept = {s[0] for s in new}
        changes += [("delete", *s) for start, s in before.items() if start not in kept]
        if close_after is not None:
            # A busy key never times out, so its finished sessions are closed here.
            watermark = state.getCurrentWatermarkMs()
            done = [s for s in new if s[1] + close_after < watermark]
            changes += [("close", *s) for s in done]
            new = [s for s in new if s[1] + close_after >= watermark]
        if new:
            state.update((json.dumps([[_to_json(v) for v in s] for s in new]),))
            if close_after is not None:
                state.setTimeoutTimestamp(int(max(s[1] for s in new)) + int(close_after))
        else:
            state.remove()
        if changes:
            yield emit(key, changes)

    timeout = GroupStateTimeout.EventTimeTimeout if close_after is not None else GroupStateTimeout.NoTimeout
    carry = [c for c in events.columns if c not in (*keys, time, *names)]
    slice_schema = ", ".join(
        [f"{k} string" for k in keys] + ["start long", "end long"] + [f"{n} string" for n in names]
        + [f"{c} {events.schema[c].dataType.simpleString()}" for c in carry]
    )
    partials = events.mapInPandas(_slice_partials(keys, time, gap, measures, exact, carry), slice_schema)
    if watermark is not None:
        partials = partials.withWatermark(*watermark)
    return partials.groupBy(*keys).applyInPandasWithState(
        step, out_schema, "sessions string", "append", timeout
    )


def latest_per_identity(changes: DataFrame, keys: Sequence[str], start: str = "start") -> DataFrame:
    """Compacts a changelog with ``seq``: the newest change per (keys, start), deletes dropped.

    ``close`` rows only mark eviction and never change a session, so they are
    left out before compacting.
    """
    live = changes.where(F.col("op") != "close")

    def last(column: Column, kind: DataType) -> Column:
        # Numbers one by one, or Spark would sort the changes to aggregate them.
        if isinstance(kind, StructType):
            return F.struct(*[last(column[field.name], field.dataType).alias(field.name) for field in kind])
        return F.max_by(column, "seq")

    values = [field for field in changes.schema if field.name not in (*keys, start, "seq", "op")]
    return (
        live.groupBy(*keys, start)
        .agg(
            F.max("seq").alias("seq"), F.max_by(F.col("op") == "delete", "seq").alias("_deleted"),
            *[last(F.col(field.name), field.dataType).alias(field.name) for field in values],
        )
        .where(~F.col("_deleted")).drop("_deleted")
    )
