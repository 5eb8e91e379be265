"""A changelog of sessions that a stream writes, and that is also the stream's state.

Each micro-batch appends its events, without a shuffle. Every so many micro-batches, the new events are folded
into parts and joined with the stored sessions they can touch, and what changed goes to ``seq=<last batch id>`` of
the changelog:

- ``upsert`` for each session that got events,
- ``delete`` for each session start that a merge retracted (an out-of-order event that extends a session
  backwards or bridges two of them),
- ``close`` for sessions that no event on time can reach again.

Joining less often saves reading the stored sessions again and again. With ``every_change``, the changelog still
has a ``seq`` for each micro-batch, with what it would have changed had it been joined alone.

It runs as DataFrame plans, without Python per key. A retried batch reads only earlier batches and
overwrites its own folders, so the table is exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.keys import KEY
from sessionflow.operators.sessionize import Measure, number_sessions
from sessionflow.sinks.files import read_written, write_partitions, write_table, written_batches
from sessionflow.streaming.state import latest_per_identity
from sessionflow.streaming.tables import parts_of

CLOCKS = "newest long, closed_before long"
#: The sessions that ended since a batch's earliest events are read whole. The few events that came much later
#: than the rest don't count for that: at most this share of the batch, and about so many events.
LATE_SHARES = (0.01, 0.001, 0.0001)
LATE_PARTS = 100_000
#: Stands for the time before the first new micro-batch.
STORED = -1


def read_changes(spark: SparkSession, changelog_dir: str, totals: str) -> DataFrame:
    """The changelog with ``seq``, ``op``, key, ``start``, ``end`` and ``totals`` (names and types)."""
    keys = ", ".join(f"{name} string" for name in KEY)
    return read_written(spark, changelog_dir, f"op string, {keys}, start long, end long, {totals}, seq long")


def _touched(before: DataFrame, events: DataFrame, gap: int) -> DataFrame:
    """The stored sessions that ``events`` can extend or join, and others that ended lately."""
    shares = F.percentile_approx("t", [0.0, *sorted(LATE_SHARES)], 100_000)
    found = events.agg(F.count("*").alias("n"), shares.alias("times")).first()
    if not found.n:
        return latest_per_identity(before.limit(0), KEY)
    late_allowed = [share for share in sorted(LATE_SHARES) if share * found.n <= LATE_PARTS]
    since = found.times[len(late_allowed)]
    # A session's end never moves back, so the newest of its changes passes these filters if any does.
    recent = latest_per_identity(before.where(F.col("end") >= since - gap), KEY)
    late = events.where(F.col("t") < since).groupBy(*KEY).agg((F.min("t") - gap).alias("_from"))
    older = before.join(F.broadcast(late), KEY).where(F.col("end") >= F.col("_from")).drop("_from")
    return recent.unionByName(latest_per_identity(older, KEY).where(F.col("end") < since - gap))


def _changes(parts: DataFrame, stored: DataFrame, gap: int, measures: Sequence[Measure], closed: Column) -> DataFrame:
    """The changelog rows of ``parts`` joined with ``stored`` sessions."""
    names = [m.name for m in measures]
    columns = [*KEY, "start", "end", *names]
    together = parts.select(*columns, F.lit(True).alias("fresh")).unionByName(stored.select(*columns, F.lit(False).alias("fresh")))
    placed = number_sessions(together, KEY, "start", "end", gap)
    part = F.struct(F.col("_session").alias("start"), "end", "fresh", F.lit(False).alias("gone"), *names)
    nothing = [F.lit(None).cast(together.schema[name].dataType).alias(name) for name in names]
    gone = F.struct("start", "end", F.lit(False).alias("fresh"), F.lit(True).alias("gone"), *nothing)
    # No part of another session has the start of a stored session that is now inside a longer one.
    inside = ~F.col("fresh") & (F.col("start") != F.col("_session"))
    rows = placed.select(*KEY, F.explode(F.when(inside, F.array(part, gone)).otherwise(F.array(part))).alias("_row"))
    sessions = rows.select(*KEY, "_row.*").groupBy(*KEY, "start").agg(
        F.max("end").alias("end"), F.max("fresh").alias("fresh"), F.max("gone").alias("gone"),
        *[m.merge(F.col(m.name)).alias(m.name) for m in measures],
    )
    ops = F.when(F.col("gone"), F.array(F.lit("delete"))).otherwise(
        F.array_compact(F.array(F.when(F.col("fresh"), "upsert"), F.when(closed, "close"))))
    totals = [F.when(~F.col("gone"), F.col(name)).alias(name) for name in names]
    return sessions.select(F.explode(ops).alias("op"), *KEY, "start", "end", *totals)


def _changes_of_each(parts: DataFrame, stored: DataFrame, gap: int, measures: Sequence[Measure]) -> DataFrame:
    """The changelog rows of each ``batch`` of ``parts``, with the ``seq`` of that batch.

    A key's sessions are joined once for each batch that has parts of it, from the parts up to that batch.
    """
    names = [m.name for m in measures]
    columns = [*KEY, "start", "end", *names]
    together = parts.select(*columns, "batch").unionByName(stored.select(*columns, F.lit(STORED).alias("batch")))
    batches = parts.groupBy(*KEY).agg(F.array_sort(F.collect_set("batch")).alias("batches"))
    own = F.filter(F.concat(F.array(F.lit(STORED)), "batches"), lambda batch: batch >= F.col("batch"))
    known = together.join(batches, KEY).select(*columns, "batch", "batches", F.explode(own).alias("seq"))
    sessions = number_sessions(known, [*KEY, "seq"], "start", "end", gap).groupBy(*KEY, "seq", F.col("_session").alias("start")).agg(
        F.max("end").alias("end"), F.max("batch").alias("batch"), F.first("batches").alias("batches"),
        *[m.merge(F.col(m.name)).alias(m.name) for m in measures],
    )
    # A start that a merge retracted never comes back.
    newest = F.lead("seq").over(Window.partitionBy(*KEY, "start").orderBy("seq")).isNull()
    following = F.get(F.filter("batches", lambda batch: batch > F.col("seq")), F.lit(0))
    upsert = F.struct(F.lit("upsert").alias("op"), "seq", *names)
    nothing = [F.lit(None).cast(sessions.schema[name].dataType).alias(name) for name in names]
    delete = F.struct(F.lit("delete").alias("op"), F.col("_following").alias("seq"), *nothing)
    fresh = (F.col("seq") != STORED) & (F.col("batch") == F.col("seq"))
    rows = F.array_compact(F.array(F.when(fresh, upsert), F.when(F.col("_newest") & F.col("_following").isNotNull(), delete)))
    changes = sessions.withColumns({"_newest": newest, "_following": following}).select(*KEY, "start", "end", F.explode(rows).alias("_row"))
    return changes.select("_row.op", *KEY, "start", "end", *[f"_row.{name}" for name in names], "_row.seq")


@dataclass(frozen=True)
class SessionChangelog:
    """The changelog at ``path`` of sessions that events less than ``gap`` apart form.

    ``totals`` gives the names and types of the ``measures``. With ``retention`` (in the unit of ``gap``), events
    also have ``seen``, the event time that moves the clock. A session closes once the newest event before the
    last batch lies more than retention and two gaps after its end. ``join_after`` is the number of
    micro-batches that are joined with the stored sessions at a time.
    """

    path: str
    gap: int
    measures: Sequence[Measure]
    totals: str
    retention: int | None = None
    join_after: int = 1
    every_change: bool = False
    #: Earliest ``t`` and largest ``seen`` of the micro-batches appended here and not joined yet.
    spans: dict[int, tuple[int | None, int | None]] = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if self.every_change and self.retention is not None:
            raise ValueError("sessions that close are only known for the micro-batches joined together")

    def append(self, events: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's ``events``: the key fields, ``t`` (a long in the unit of ``gap``) and what is measured."""
        folder = f"{self.path}-events/batch={batch_id}"
        if self.retention is None:
            events.write.mode("overwrite").parquet(folder)
        else:
            span = Observation()
            events.observe(span, F.min("t").alias("start"), F.max("seen").alias("newest")).write.mode("overwrite").parquet(folder)
            self.spans[batch_id] = span.get["start"], span.get["newest"]
        if (batch_id + 1) % self.join_after == 0:
            self._join(events.sparkSession, batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Join the micro-batches that have not been joined yet. Later ones can follow."""
        last = max(written_batches(spark, f"{self.path}-events"), default=-1)
        if last > max(self._joined(spark), default=-1):
            self._join(spark, last)

    def _joined(self, spark: SparkSession) -> list[int]:
        """The last batches of those joined together."""
        return written_batches(spark, f"{self.path}-joined" if self.every_change else self.path, "seq")

    def _take_spans(self, events: DataFrame, batches: Sequence[int]) -> dict[int, tuple[int | None, int | None]]:
        """The spans of ``batches``. Only for those that an earlier run appended, ``events`` are read."""
        spans = {batch: self.spans.pop(batch) for batch in batches if batch in self.spans}
        if others := [batch for batch in batches if batch not in spans]:
            found = events.where(F.col("batch").isin(others)).groupBy("batch").agg(F.min("t"), F.max("seen"))
            spans |= {batch: (start, newest) for batch, start, newest in found.collect()}
        return spans

    def _join(self, spark: SparkSession, last: int) -> None:
        joined = max((seq for seq in self._joined(spark) if seq < last), default=-1)
        batches = [batch for batch in written_batches(spark, f"{self.path}-events") if joined < batch <= last]
        folders = [f"{self.path}-events/batch={batch}" for batch in batches]
        events = spark.read.option("basePath", f"{self.path}-events").parquet(*folders)
        parts = parts_of(events, self.gap, self.measures)
        before = read_changes(spark, self.path, self.totals).where((F.col("seq") <= joined) & (F.col("op") != "close"))
        if self.retention is None:
            stored = parts.limit(0) if joined < 0 else _touched(before, events, self.gap)
            if self.every_change:
                parts = write_table(parts_of(events, self.gap, self.measures, [*KEY, "batch"]), f"{self.path}-parts/seq={last}", mode="overwrite")
                write_partitions(_changes_of_each(parts, stored, self.gap, self.measures), self.path, ["seq"])
                spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.path}-joined/seq={last}")
            else:
                changes = _changes(parts, stored, self.gap, self.measures, F.lit(False))
                changes.write.mode("overwrite").parquet(f"{self.path}/seq={last}")
            return

        clock = spark.read.schema(CLOCKS).parquet(f"{self.path}-clocks/seq={joined}").first() if joined >= 0 else None
        spans = self._take_spans(events, batches)
        first = min((start for start, _ in spans.values() if start is not None), default=None)
        newest = _largest(*(seen for _, seen in spans.values()), clock and clock.newest)
        earlier = _largest(*(seen for batch, (_, seen) in spans.items() if batch < last), clock and clock.newest)
        line = None if earlier is None else earlier - self.retention - 2 * self.gap
        closed_before = clock and clock.closed_before
        if closed_before is not None:
            # Sessions closed before are read only if events came out of the order of arrival and can touch them.
            since = closed_before if first is None else min(closed_before, first - self.gap)
            before = before.where(F.col("end") >= since)
        closed = F.lit(False) if line is None else F.col("end") < line
        if closed_before is not None:
            closed &= F.col("fresh") | (F.col("end") >= closed_before)
        stored = parts.limit(0) if joined < 0 else latest_per_identity(before, KEY)
        changes = _changes(parts, stored, self.gap, self.measures, closed)
        spark.range(1).coalesce(1).select(
            F.lit(newest).cast("long").alias("newest"),
            F.lit(_largest(line, closed_before)).cast("long").alias("closed_before"),
        ).write.mode("overwrite").parquet(f"{self.path}-clocks/seq={last}")
        changes.write.mode("overwrite").parquet(f"{self.path}/seq={last}")


def _largest(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)
