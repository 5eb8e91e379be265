"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual finish time is the
source's running token count divided by the source's target, so all sources move at the speed of
their weights; sorting by finish time interleaves them, and the mix ends where its budget is used up.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import WORD, chunks, cut, documents

WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Add `target` to one row per source (`queue`, `source_size`).

    The sources share `share` times all sizes by weight. None gets more than `repeats` times its own
    size; what it leaves is shared among the others. The level that does this in one step is the
    highest that any number of filled sources gives.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy("queue")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(repeats))
    budget = F.sum("source_size").over(everything) * F.lit(share)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "queue")
    filled = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumns({"weight": weight, "cap": cap, "budget": budget})
        .withColumn("level", (F.col("budget") - filled) / open_weight)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("queue", "source_size", "target")
    )


def _queue(source: str) -> Column:
    """The source as text that is never null and sorts as the sources do, null last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def mix_sources(docs: DataFrame, *, size: str, source: str, key: str,
                weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS,
                seed: int = 0, chunk_rows: int = 2_000) -> DataFrame:
    """One row per document: `key`, `size`, `queue` (its source), `source_size`, `target`, `copies`, `finish`.

    `copies` is how often the mix takes the document (0 to `repeats`), `finish` the virtual finish
    time of its first copy. Sources are ordered by code point with null last, and weigh `weights`
    in turn. Documents of size 0 are taken with their neighbours in the queue. The result depends on the
    rows and `seed` alone; rows that share a key and a size are interchangeable.
    """
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        _queue(source).alias("queue"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(source)).alias("place"),
    )
    rows = cut(rows)
    parts = chunks(rows.count(), chunk_rows)
    rows = rows.withColumn("chunk", F.shiftrightunsigned("place", 32) % parts)

    # Running tokens of each queue: sums of its chunks first, then inside every chunk.
    sums = rows.groupBy("queue", "chunk").agg(F.sum("size").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(
        sums.groupBy("queue").agg(F.sum("tokens").alias("source_size")), weights, share, repeats
    )
    starts = sums.select(
        "queue", "chunk", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start")
    ).join(targets, "queue")
    inside = Window.partitionBy("queue", "chunk").orderBy("place", "key", "size").rowsBetween(
        Window.unboundedPreceding, 0
    )
    rows = (
        rows.withColumn("running", F.sum("size").over(inside))
        .join(starts, ["queue", "chunk"])
        .withColumn("running", F.col("running") + F.col("start"))
        .select("key", "size", "queue", "place", "running", "source_size", "target")
    )
    rows = cut(rows)

    last = _last_within(rows, share, parts, repeats)
    spots = [_spot(epoch) for epoch in range(repeats)]
    copies = sum((F.when(spot <= last, 1).otherwise(0) for spot in spots), F.lit(0)) if last is not None else F.lit(0)
    return rows.select(
        F.col("key").alias(key), "size", "queue", "source_size", "target",
        copies.alias("copies"), _finish(0).alias("finish"),
    )


def _finish(epoch: int) -> Column:
    """Virtual finish time of the document's copy number `epoch`; 0 in a source without tokens."""
    done = F.col("running") + F.col("source_size") * F.lit(epoch)
    return F.when(F.col("target") > 0, done / F.when(F.col("target") > 0, F.col("target"))).otherwise(F.lit(0.0))


def _spot(epoch: int) -> Column:
    return F.struct(_finish(epoch).alias("finish"), F.col("place").alias("place"))


def _last_within(rows: DataFrame, share: float, parts: int, repeats: int) -> Column | None:
    """Finish time and place of the last copy within the budget; None if no document has tokens.

    Copies are dealt into ranges of finish time. The range in which the budget ends follows from the
    sums of the ranges, and only that range is sorted row by row.
    """
    queued = rows.filter("size > 0").select(
        "size", F.explode(F.array(*map(_spot, range(repeats)))).alias("spot")
    ).withColumn("range", F.floor(F.least("spot.finish", F.lit(2.0)) * parts))
    budget = F.sum("tokens").over(Window.partitionBy()) * F.lit(share / repeats)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    end = (
        queued.groupBy("range").agg(F.sum("size").alias("tokens"), F.min("spot").alias("first"))
        .select("range", "first", budget.alias("budget"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
        .filter("before <= budget").orderBy(F.desc("range")).first()
    )
    if end is None:
        return None
    inside = Window.partitionBy("range").orderBy("spot").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        queued.filter(F.col("range") == end["range"])
        .withColumn("running", F.sum("size").over(inside) + end["before"])
        .filter(F.col("running") <= end["budget"])
        .agg(F.max("spot").alias("last")).first()["last"]
    )
    # If even the first copy of the range is too long, everything before it is taken.
    finish, place = last or (end["first"]["finish"], end["first"]["place"] - 1)
    return F.struct(F.lit(finish).alias("finish"), F.lit(place).alias("place"))


def written_place(docs: DataFrame) -> Column:
    """A value that rises in the order in which the rows of `docs` were written as Parquet.

    Reading a table deals its files to tasks by size, so that their order is only kept in their names. For
    rows that don't come straight from files it is the order in which they are computed.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        part, piece, row = F.lit("0"), F.lit("0"), F.monotonically_increasing_id()
    else:
        part, piece = (F.regexp_extract("_metadata.file_name", name, 1) for name in (r"^part-(\d+)", r"-c(\d+)\."))
        row = F.col("_metadata.row_index")
    number = lambda digits: F.coalesce(digits.try_cast("long"), F.lit(0))
    return F.struct(number(part).alias("part"), number(piece).alias("piece"), row.alias("row"))


def mixed_documents(docs: DataFrame, *, text: str = "text", source: str = "source", key: str = "doc_id",
                    **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, all sources interleaved by finish time.

    Returns the columns of `docs`. A document's size is its number of words; a null text has none.
    Rows that share key, source and size are taken equally often.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), _queue(source).alias("queue"), size.alias("size"))
    # A document's next copy finishes after the whole source has passed once more.
    lap = F.coalesce(F.try_divide("source_size", "target"), F.lit(0.0))
    mix = (
        mix_sources(sized.select("key", "size", F.col(f"row.{source}").alias("source")),
                    size="size", source="source", key="key", **options)
        .groupBy("key", "queue", "size")
        .agg(F.max("copies").alias("copies"), F.min("finish").alias("finish"), F.max(lap).alias("lap"))
        .filter("copies > 0")
        .select(F.col("key").alias("mix_key"), F.col("queue").alias("mix_queue"), F.col("size").alias("mix_size"), "copies", "finish", "lap")
    )
    same = F.col("key").eqNullSafe(F.col("mix_key")) & (F.col("queue") == F.col("mix_queue")) & (F.col("size") == F.col("mix_size"))
    return (
        sized.join(mix, same)
        .select("row", "key", "queue", "finish", "lap", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"))
        .orderBy(F.col("finish") + F.col("epoch") * F.col("lap"), "queue", F.xxhash64("key", f"row.{text}"), "epoch")
        .select("row.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = documents(spark, data_dir).select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"))
    mix = mix_sources(docs, size="size", source="source", key="doc_id")
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
