"""Connected components of a graph of any size: union-find by large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (`component`) that each `node` of the links `a`, `b` can reach.

    Every step hangs neighbours on the smallest node around them, until all components are stars. The
    number of steps grows with the logarithm of the longest chain. Links of a node to itself and
    links with a null end are ignored.
    """
    links = cut(
        edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    )
    before = None
    while (state := _state(links)) != before:
        before = state
        around = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = around.groupBy("node").agg(F.min("to").alias("least"))
        large = (
            around.filter("to > node").join(least, "node")
            .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct()
        )
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        links = cut(
            large.join(least, "node")
            .select(F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"),
                    F.col("least").alias("to"))
            .distinct()
        )
    centres = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.withColumnRenamed("to", "component").unionByName(centres)


def _state(links: DataFrame) -> tuple:
    """A checksum of the links that does not depend on their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
