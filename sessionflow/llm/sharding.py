"""Jump consistent hashing: a key's shard follows from the key and the number of shards alone.

The key draws an increasing sequence of shard numbers; its shard is the last one below the shard
count. With one more shard, only the keys whose next draw is the new number move, all of them into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import chunks, cut, documents

FIRST_STEPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to `shards` - 1 of each key. Null is a key like any other."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def walk(start: Column, first: int, last: int) -> Column:
        def step(state: Column, i: Column) -> Column:
            draw = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + 1) / F.lit(float(1 << 53))
            jump = F.least(F.floor((state["ahead"] + 1) / draw), F.lit(shards)).cast("long")
            return F.when(state["ahead"] < shards, _state(state["ahead"], jump)).otherwise(state)

        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), start, step)

    # Draws rise by one at least, so `shards` steps always end; far fewer nearly always do.
    state = walk(_state(F.lit(-1).cast("long"), F.lit(0).cast("long")), 1, min(shards, FIRST_STEPS))
    if shards <= FIRST_STEPS:
        return state["shard"].cast("int")
    rest = walk(state, FIRST_STEPS + 1, shards)
    return F.when(state["ahead"] >= shards, state["shard"]).otherwise(rest["shard"]).cast("int")


def _state(shard: Column, ahead: Column) -> Column:
    return F.struct(shard.alias("shard"), ahead.alias("ahead"))


def number_slots(rows: DataFrame, key: str, chunk_rows: int = 2_000) -> DataFrame:
    """Add `slot`: each row's place in its `shard`, from 0 without gaps.

    Rows are numbered inside hash chunks of a shard; a running sum of the chunk counts gives each
    chunk its first slot, so no task needs a whole shard. Rows that share a key follow each other in
    the order of their other columns. An existing column `slot` is replaced. The rows are written to
    the checkpoint folder once, so leave wide columns out and join them later.
    """
    rows = rows.drop("slot")
    chunk = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(chunks(rows.count(), chunk_rows)))
    rows = cut(rows.withColumn("_chunk", chunk))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        rows.groupBy("shard", "_chunk").count()
        .select("shard", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    )
    others = [c for c in rows.columns if c not in (key, "shard", "_chunk")]
    inside = Window.partitionBy("shard", "_chunk").orderBy(key, *others)
    return (
        rows.withColumn("_place", F.row_number().over(inside) - 1)
        .join(firsts, ["shard", "_chunk"])
        .withColumn("slot", F.col("_first") + F.col("_place"))
        .drop("_chunk", "_first", "_place")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and the shard it would have with one shard more.

    `size` is the text's bytes plus 1 and `text_crc32` its checksum; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_slots(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
