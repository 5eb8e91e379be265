"""Hard negatives: for each anchor and positive, the best-scoring rows of other labels whose score
lies between two shares of the positive's.

All anchors are compared with all rows, tile by tile: a block of anchors meets a block of rows in one
task. An anchor's positives have upper limits that cut the scores into disjoint slots: a row belongs
to the slot of the lowest limit that still admits it. Each tile keeps the best few rows of a slot, and
so does the merge over tiles. What a positive's window holds is then the best of its own slot and all
lower ones, so the overlapping windows are answered without being searched one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import chunks, cut, embeddings
from sessionflow.llm.vectors import is_complete, matrix, whole_numbers

ROWS_A_BLOCK = 8_192
ANCHORS_A_BLOCK = 4_096
ANCHORS_AT_ONCE = 256

FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])


def inner_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, one line per anchor.

    Floating point adds whole numbers exactly below 2**53, and is much faster than integers.
    """
    largest = [float(np.abs(side).max(initial=0)) for side in (rows, anchors)]
    if largest[0] * largest[1] * rows.shape[1] < 2.0**53:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors @ rows.T


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the `count` highest scores, highest first; of equal ones the first."""
    kept = np.arange(len(scores))
    if len(scores) > count:
        kept = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return kept[np.argsort(-scores[kept], kind="stable")[:count]]


def _searched(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int, search) -> DataFrame:
    """What `search` finds for every anchor in every block of rows: anchor_id, slot, id, score.

    `search(anchor, others, scores)` gets the positions of the other rows and yields (slot, positions).
    """

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("id")
        ids, labels = left["id"].to_numpy(), left["label"].to_numpy()
        width = max((len(v) for side in (left, right) for v in side["vector"]), default=0)
        vectors, queries = matrix(left["vector"], width), matrix(right["vector"], width)
        found = []
        for start in range(0, right.num_rows if len(ids) else 0, ANCHORS_AT_ONCE):
            some = right.slice(start, ANCHORS_AT_ONCE).drop_columns("vector").to_pylist()
            for anchor, scores in zip(some, inner_products(vectors, queries[start : start + ANCHORS_AT_ONCE])):
                for slot, at in search(anchor, ids, labels, scores):
                    found.append((np.full(len(at), anchor["id"]), np.full(len(at), slot), ids[at], scores[at]))
        columns = [np.concatenate(parts) for parts in zip(*found)] if found else [[]] * len(FOUND)
        return pa.table([pa.array(c, field.type) for c, field in zip(columns, FOUND)], schema=FOUND)

    def block(key: str, count: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    tiles = ["row_block", "anchor_block"]
    anchors = anchors.toDF(*anchors.columns)
    left = rows.withColumn("row_block", block("id", row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    right = anchors.withColumn("anchor_block", block("id", anchor_blocks)).withColumn("row_block", every(row_blocks))
    return left.groupBy(*tiles).cogroup(right.groupBy(*tiles)).applyInArrow(
        lambda a, b: tile(a.drop_columns(tiles), b.drop_columns(tiles)), "anchor_id long, slot int, id long, score long"
    )


def _top(found: DataFrame, count: int) -> DataFrame:
    """The best `count` rows of each anchor and slot. Spark cuts every task's rows to them before the shuffle."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= count).drop("_rank")


def hard_negatives(rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10,
                   lower_percent: int = 30, upper_percent: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `rows` has `id` (long), `label` (int) and `vector` (array of long); other columns are ignored, and so
    are rows with a null in any of the three. Scores are inner products, and must fit into 64 bits.
    An anchor's positives are its `positives` best-scoring other rows of the same label, and their
    negatives the `negatives` best of other labels that score between `lower_percent` and
    `upper_percent` of the positive. Ties go to the smaller id. A shorter vector counts as filled up
    with zeros. A repeated row is found as often as it is there; of rows that share an id and are
    anchors, the one with the smallest label and vector asks. Without rows or anchors the result is empty.
    """
    rows = rows.select("id", "label", "vector").dropna()
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_first")).select("id", "_first.*")
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    blocks = chunks(total, ROWS_A_BLOCK), chunks(asking, ANCHORS_A_BLOCK)

    def same_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray):
        others = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        yield 0, others[best(scores[others], positives)]

    def by_slot(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray):
        limits = np.array(anchor["limits"], dtype=np.int64)
        upper, lower = limits * upper_percent // 100, -(-limits * lower_percent // 100)
        slots = np.searchsorted(-upper, -scores, side="right") - 1
        others = np.flatnonzero((labels != anchor["label"]) & (slots >= 0) & (scores >= lower[slots]))
        for slot in np.unique(slots[others]):
            inside = others[slots[others] == slot]
            yield slot, inside[best(scores[inside], negatives)]

    near = _top(_searched(rows, anchors, *blocks, same_label), positives)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id")))
    # Read from a table, so that neither search is repeated.
    near = cut(near.groupBy("anchor_id").agg(ordered.alias("near")))
    limits = near.select("anchor_id", F.transform("near", lambda p: -p["below"]).alias("limits"))
    asked = anchors.join(limits, F.col("id") == F.col("anchor_id")).select(*anchors.columns, "limits")
    far = _top(_searched(rows, asked, *blocks, by_slot), negatives)
    far = far.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id", "slot"))).alias("far"))

    pairs = near.join(far, "anchor_id").select("anchor_id", "far", F.posexplode("near").alias("slot", "positive"))
    admitted = F.slice(F.filter("far", lambda n: n["slot"] >= F.col("slot")), 1, negatives)
    scored_enough = F.filter(admitted, lambda n: -n["below"] * 100 >= -F.col("positive.below") * lower_percent)
    return pairs.select("anchor_id", "positive", F.posexplode(scored_enough).alias("at", "negative")).select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("negative.id").alias("negative_id"),
        (-F.col("positive.below")).alias("positive_score"),
        (-F.col("negative.below")).alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh row takes the next label, so that labels do not simply follow the clusters.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = embeddings(spark, data_dir).where(is_complete("embedding")).select(
        F.col("vec_id").alias("id"), label.alias("label"), whole_numbers("embedding", 256).alias("vector")
    )
    return hard_negatives(rows, F.col("id") % 100 == 0)
