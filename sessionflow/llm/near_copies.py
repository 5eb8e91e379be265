"""Near-duplicate documents by MinHash with tensored banding.

A document's table keys are all pairs of one entry from each of two small collections of minhashes.
That gives `HALVES` squared tables for the work of twice `HALVES` band halves: documents meet unless
all entries of a collection differ. Every link is confirmed on the full sets of shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.common import cut, documents
from sessionflow.llm.components import connected_components
from sessionflow.llm.shingles import mixed, shingle_set

SIMILAR_PERCENT = 75
#: Entries of each collection, and minhashes in an entry. At the least similarity to be found, a pair
#: shares an entry with probability 0.5625, so both collections have one with 0.9999.
HALVES = 12
ROWS = 2
BLOCK = 4096
SUMMARY_LONGS = 16
SKETCH = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("halves", T.ArrayType(T.LongType())),
])

_random = np.random.default_rng(75)
_FLIPS = _random.integers(0, 1 << 63, 2 * HALVES * ROWS, dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 62, 2 * HALVES * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _halves(shingles: np.ndarray) -> np.ndarray:
    """Both collections, one after the other: each entry combines `ROWS` minhashes."""
    least = np.full(len(_FLIPS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), BLOCK):
        block = (shingles[start : start + BLOCK, None] ^ _FLIPS) * _FACTORS
        np.minimum(least, block.min(axis=0), out=least)
    rows = least.reshape(-1, ROWS)
    return mixed(rows[:, 0] * np.uint64(3) + mixed(rows[:, 1]))


@F.arrow_udf(SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """Number of shingles, a 128-bit hash of their set, and the entries of both collections."""
    counts, contents, halves = [], [], []
    for text in texts:
        shingles = shingle_set(text.as_py())
        counts.append(len(shingles))
        spread = mixed(shingles + np.uint64(1))
        contents.append(shingles.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(spread, initial=0).astype(np.uint64).tobytes())
        halves.append(_halves(shingles).view(np.int64) if len(shingles) else [])
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(contents, pa.binary()), pa.array(halves, pa.list_(pa.int64()))],
        ["n_shingles", "content", "halves"],
    )


@F.arrow_udf(T.BooleanType())
def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts are similar enough."""
    found = []
    for a, b in zip(left, right, strict=True):
        a, b = shingle_set(a.as_py()), shingle_set(b.as_py())
        common = len(np.intersect1d(a, b, assume_unique=True))
        found.append(100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common) > 0)
    return pa.array(found, pa.bool_())


@F.arrow_udf(T.StructType([T.StructField(f"bits{i}", T.LongType()) for i in range(SUMMARY_LONGS)]))
def summary(texts: pa.Array) -> pa.Array:
    """Which of `64 * SUMMARY_LONGS` cells hold an odd number of the text's shingles.

    A shingle that only one of two sets has changes one cell, so summaries never differ in more cells
    than their sets do in shingles.
    """
    cells = 64 * SUMMARY_LONGS
    odd = [np.bincount(shingle_set(text.as_py()) % np.uint64(cells), minlength=cells) % 2 for text in texts]
    packed = np.packbits(np.array(odd, np.uint8).reshape(-1, cells), axis=1).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(x) for x in packed.T], [f"bits{i}" for i in range(SUMMARY_LONGS)])


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_hashes(texts: pa.Array) -> pa.Array:
    return pa.array([shingle_set(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64()))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `n_shingles`, `component_id` and `kept` of every document.

    `component_id` is the smallest key that links of similar documents lead to, the document's own
    included; `kept` marks the document that has it. Documents without words link with nothing. A
    document without a key is in no component and is kept. Rows that share a key are one document in
    the graph, and rows with the component's key are all kept.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = cut(docs.withColumn("sketch", sketch("text")).select("id", "sketch.*"))
    # One document stands for all with the same set.
    sets = sketches.filter("n_shingles > 0").groupBy("content").agg(F.min("id").alias("id"))
    members = _shared_buckets(sketches.join(sets, ["content", "id"]).dropDuplicates(["id"]))
    texts = cut(docs.join(members.select("id").distinct(), "id").dropDuplicates(["id"]))

    likely = (
        members.filter("id != first").groupBy("id", "first").count()
        .groupBy("id").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("first"))
    )
    links = cut(_confirmed(likely.select(F.col("id").alias("a"), F.col("first").alias("b")), texts))
    groups = connected_components(links)
    links = links.unionByName(_confirmed(_rest(members, groups, texts), texts))
    groups = connected_components(links).withColumnRenamed("node", "id")

    classes = sets.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return (
        sketches.join(classes, "content", "left")
        .select("id", "n_shingles", component.alias("component_id"))
        .select(F.col("id").alias(key), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Documents that meet others: `id`, `n_shingles`, `bucket` and `first`, the bucket's smallest id.

    Only entries that two documents share can be part of a shared table key, so the others are left
    out before keys are formed.
    """
    entries = sketches.select("id", "n_shingles", F.posexplode("halves").alias("place", "entry"))
    shared = entries.groupBy("place", "entry").count().filter("count > 1")
    halves = entries.join(shared, ["place", "entry"], "left_semi").groupBy("id", "n_shingles").agg(
        F.collect_list(F.struct("place", "entry")).alias("entries")
    )
    first, second = (F.filter("entries", test) for test in (lambda x: x["place"] < HALVES, lambda x: x["place"] >= HALVES))
    keys = (
        halves.select("id", "n_shingles", F.explode(first).alias("one"), second.alias("second"))
        .select("id", "n_shingles", "one", F.explode("second").alias("two"))
        .select("id", "n_shingles", F.xxhash64("one", "two").alias("bucket"))
    )
    firsts = keys.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("members")).filter("members > 1")
    return cut(keys.join(firsts, "bucket").drop("members"))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs `a`, `b` whose texts are similar."""
    a, b = (texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").filter(similar("text_a", "text_b")).select("a", "b")


def _rest(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs between documents of shared buckets that are not connected yet, none left out.

    Buckets are not paired up, as some are large. Of two similar sets, each has a shingle of the other
    among the rarest quarter of its own, so documents are joined on those alone.
    """
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "n_shingles", "bucket", F.coalesce("component", "id").alias("component")
    )
    mixed_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    open_docs = placed.join(mixed_buckets, "bucket", "left_semi").select("id", "n_shingles", "component").distinct()
    rows = cut(
        texts.join(open_docs, "id")
        .select("id", "n_shingles", "component", F.explode(shingle_hashes("text")).alias("shingle"))
    )
    spread = rows.groupBy("shingle").agg(
        F.count("*").alias("documents"), (F.min("component") != F.max("component")).alias("across")
    ).filter("documents > 1")
    order = Window.partitionBy("id").orderBy("documents", "shingle")
    # Shingles of one document only come first and match nothing: they only use up places.
    alone = F.col("n_shingles") - F.count("*").over(Window.partitionBy("id"))
    rare = (
        rows.join(spread, "shingle").withColumn("place", alone + F.row_number().over(order))
        .filter(F.col("place") <= F.floor(F.col("n_shingles") * (100 - SIMILAR_PERCENT) / 100) + 1)
        .filter("across")
    )
    summaries = texts.join(open_docs, "id", "left_semi").select("id", summary("text").alias("summary"))
    columns = ["id", "n_shingles", "component", "place"]
    rare = cut(rare.join(summaries, "id").select("shingle", *columns, "summary.*"))
    other = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in rare.columns if c != "shingle"))
    # What both sets can have in common, and what must differ between them: pairs that can't be
    # similar go at once, all others are confirmed.
    both = F.col("n_shingles") + F.col("other_n_shingles")
    common = 1 + F.least(*(F.col(f"{x}n_shingles") - F.col(f"{x}place") for x in ("", "other_")))
    differ = sum((F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"other_bits{i}"))) for i in range(SUMMARY_LONGS)), F.lit(0))
    possible = ((100 + SIMILAR_PERCENT) * common >= SIMILAR_PERCENT * both) & (
        (100 + SIMILAR_PERCENT) * differ <= (100 - SIMILAR_PERCENT) * both
    )
    return (
        rare.join(other, "shingle").filter((F.col("component") < F.col("other_component")) & possible)
        .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()
    )


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies. Of rows that share a key one stays; rows without a key all do."""
    kept = near_copies(docs, key, text).filter("kept").select(key).distinct()
    keyed = docs.filter(F.col(key).isNotNull())
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns).unionByName(
        docs.filter(F.col(key).isNull())
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document, and whether the document stays."""
    return near_copies(documents(spark, data_dir))
