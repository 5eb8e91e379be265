"""A stored table of full sessions that batches of partial sessions are added to.

Sessions lie in buckets by key, and adding a batch rewrites only the buckets it has pieces for:

- ``sessions/version=V/bucket=B`` holds the sessions of a bucket that version V changed; the newest
  version of each bucket counts.
- ``applied/version=V`` holds the ids of the pieces that version V added. It is written last: a version
  that was interrupted before that does not count, and its pieces are added again.

One job at a time may add to a store.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import new_run_dir
from sessionflow.functions.keys import KEY
from sessionflow.functions.money import PARTS_TYPE, split, split_total
from sessionflow.functions.times import NANOS_PER_MILLI
from sessionflow.operators.pieces import usable_pieces, winning_amount
from sessionflow.operators.sessionize import merge_intervals, total
from sessionflow.sinks.files import write_table

#: All versions of a store use the same number.
BUCKETS = 16

_MONEY = PARTS_TYPE
_SCHEMA = (
    f"sid string, userId string, gameId string, start_ns long, end_ns long, win {_MONEY}, wager {_MONEY}, "
    "wins long, wagers long"
)


def _listed(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [str(status.getPath()) for status in found or []]


def _version(path: str) -> int:
    return int(re.search(r"/version=(\d+)", path)[1])


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS)).cast("int")


def stored_sessions(spark: SparkSession, store_dir: str, buckets: set[int] | None = None) -> DataFrame:
    """The stored sessions, or those of some buckets; money totals are in split parts."""
    complete = {_version(path) for path in _listed(spark, f"{store_dir}/applied/version=*/_SUCCESS")}
    newest = {}
    for path in sorted(_listed(spark, f"{store_dir}/sessions/version=*/bucket=*"), key=_version):
        bucket = int(path.rsplit("=", 1)[1])
        if _version(path) in complete and (buckets is None or bucket in buckets):
            newest[bucket] = path
    return spark.read.schema(_SCHEMA).parquet(*newest.values()) if newest else spark.createDataFrame([], _SCHEMA)


def _applied(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ids of all pieces that the store has counted."""
    paths = [path.rsplit("/", 1)[0] for path in _listed(spark, f"{store_dir}/applied/version=*/_SUCCESS")]
    return spark.read.schema("partial_id string").parquet(*paths) if paths else spark.createDataFrame([], "partial_id string")


def add_pieces(pieces: DataFrame, store_dir: str, gap_ms: int) -> None:
    """Add the pieces that the store has not counted yet, one version for each ``batch_id``.

    A piece resent in a later batch belongs to the first one.
    """
    spark = pieces.sparkSession
    usable = usable_pieces(pieces, keep="first_batch").withColumn("partial_id", F.col("partial_id").cast("string"))
    applied = _applied(spark, store_dir)
    fresh = usable.join(applied, usable["partial_id"].eqNullSafe(applied["partial_id"]), "left_anti").select(
        "partial_id", "batch_id", _bucket().alias("bucket"), *KEY, "start_ns", "end_ns",
        split(winning_amount()).alias("win"), split(F.col("total_wagering_amount")).alias("wager"),
        F.col("total_wins").cast("long").alias("wins"), F.col("total_wagers").cast("long").alias("wagers"),
    )
    staged = write_table(fresh.hint("rebalance", "batch_id"), new_run_dir(spark, "pieces"), partition_by=["batch_id"])
    touched = staged.groupBy("batch_id").agg(F.collect_set("bucket").alias("buckets")).orderBy("batch_id").collect()
    for row in touched:
        batch = staged.where(F.col("batch_id").eqNullSafe(F.lit(row.batch_id)))
        _add_version(batch, store_dir, set(row.buckets), gap_ms)


def _add_version(batch: DataFrame, store_dir: str, buckets: set[int], gap_ms: int) -> None:
    """Merge one batch into its buckets; a piece may join two stored sessions, which one then replaces."""
    spark = batch.sparkSession
    stored = stored_sessions(spark, store_dir, buckets)
    merged = merge_intervals(
        stored.unionByName(batch.select(stored.columns)), KEY, "start_ns", "end_ns", gap_ms * NANOS_PER_MILLI,
        [*(split_total(name, F.col(name)) for name in ("win", "wager")), *(total(name, F.col(name)) for name in ("wins", "wagers"))],
    )
    version = 1 + max(map(_version, _listed(spark, f"{store_dir}/*/version=*")), default=0)
    write_table(
        merged.withColumn("bucket", _bucket()).hint("rebalance", "bucket"),
        f"{store_dir}/sessions/version={version}", partition_by=["bucket"],
    )
    write_table(batch.select("partial_id"), f"{store_dir}/applied/version={version}")
