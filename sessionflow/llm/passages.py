"""Repeated passages by a sparse suffix array over the words of all texts.

Only suffixes that start at minimisers are kept: places that the words behind them decide, hence the same
ones in every copy of a passage. Sorting them brings copies together, so that comparing neighbours tells
how many words each suffix shares with any other. From there a match extends over the words before it for
as long as the minimisers there match too. Neighbours alone can't tell which texts share the words on both
sides of a minimiser, so the windows of `MIN_WORDS` words inside the matches are then grouped by hash: that
finds every copy of a passage, however many there are and whatever stands around them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.common import cut, documents
from sessionflow.llm.shingles import mixed, word_hashes

MIN_WORDS = 50
#: A minimiser is the place with the least hash of GRAM words among WINDOW neighbouring ones.
GRAM = 8
WINDOW = 24
#: A suffix is sorted by its first MIN_WORDS words, four bits of hash for each.
SUFFIX_BYTES = MIN_WORDS // 2
_FACTOR = np.uint64(0xD1342543DE82EF95)
_PLACE = np.uint64((1 << 31) - 1)

SUFFIXES = T.ArrayType(T.StructType([T.StructField("at", T.LongType()), T.StructField("words", T.BinaryType())]))
WINDOWS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("window", T.LongType()), T.StructField("again", T.BooleanType()),
]))
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _over(join: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """`join` over every `size` neighbouring values; it may meet a value more than once."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = join(values[:-step], values[step:])
        width += step
    return values


def _chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * _FACTOR + right)


def minimisers(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, of the `GRAM` words at each place, and the minimiser of every `WINDOW` places.

    All are empty for texts of fewer than `MIN_WORDS` words. Letters A-Z count in lower case.
    """
    words = word_hashes((text or "").encode().lower())
    if len(words) < MIN_WORDS:
        return words[:0], words[:0], np.zeros(0, np.int64)
    grams = _over(_chained, words, GRAM)
    # The place fills the low bits, so that the least value names it, and the first of equal ones.
    ranked = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    return words, grams, (_over(np.minimum, ranked, WINDOW) & _PLACE).astype(np.int64)


def _column(parts: list[np.ndarray], kind: T.DataType) -> pa.Array:
    """One column of all parts; the rows of a binary one are rows of bytes."""
    if isinstance(kind, T.BinaryType):
        rows = np.concatenate([np.zeros((0, SUFFIX_BYTES), np.uint8), *parts])
        ends = np.arange(len(rows) + 1, dtype=np.int32) * SUFFIX_BYTES
        return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])
    return pa.array(np.concatenate([np.zeros(0, bool if isinstance(kind, T.BooleanType) else np.int64), *parts]))


def _lists(kind: T.ArrayType, found: list[tuple[np.ndarray, ...]]) -> pa.Array:
    """One list of structs for each tuple of columns."""
    fields = kind.elementType.fields
    columns = [_column([row[place] for row in found], field.dataType) for place, field in enumerate(fields)]
    sizes = np.cumsum([0, *(len(row[0]) for row in found)])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(columns, [f.name for f in fields]))


@F.arrow_udf(SUFFIXES)
def suffixes_of(texts: pa.Array) -> pa.Array:
    """The suffixes of each text that start at its minimisers."""
    found = []
    for text in texts:
        words, _, least = minimisers(text.as_py())
        places = np.unique(least)
        codes = np.pad((words >> np.uint64(60)).astype(np.uint8), (0, MIN_WORDS))
        pairs = codes[:-1] << np.uint8(4) | codes[1:]
        found.append((places, np.lib.stride_tricks.sliding_window_view(pairs, MIN_WORDS - 1)[places, ::2]))
    return _lists(SUFFIXES, found)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words each of the sorted suffixes shares with another, at most `MIN_WORDS`.

    The number may be too high, never too low: words are compared in pairs, by few bits, and the first
    and the last suffix of a task count as repeated, as their other neighbour is in another task.
    """
    def rows(of: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, of), pa.array(shared.astype(np.int64))], ["id", "print", "at", "shared"])

    keys, codes = np.zeros((3, 0), np.int64), np.zeros((0, SUFFIX_BYTES), np.uint8)
    before = MIN_WORDS
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.hstack([keys, [batch[name].to_numpy() for name in ("id", "print", "at")]])
        new = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint8).reshape(-1, SUFFIX_BYTES)
        codes = np.concatenate([codes, new])
        differ = codes[1:] != codes[:-1]
        equal = np.where(differ.any(axis=1), 2 * differ.argmax(axis=1) + 1, MIN_WORDS)
        left = np.r_[before, equal]
        yield rows(keys[:, :-1], np.maximum(left[:-1], equal))
        keys, codes, before = keys[:, -1:], codes[-1:], left[-1]
    yield rows(keys, np.full(keys.shape[1], MIN_WORDS))


@F.arrow_udf(WINDOWS)
def windows_of(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """The windows of each text that lie within its matches; `again` if the text had the same one before."""
    found = []
    for text, known in zip(texts, matches, strict=True):
        _, grams, least = minimisers(text.as_py())
        ends = np.zeros(len(grams), np.int64)
        at, shared = (known.values.field(name).to_numpy() for name in ("at", "shared"))
        ends[at] = at + shared
        # The minimisers that a window's own words decide must all match up to its end.
        inside = MIN_WORDS - GRAM + 1
        reached = _over(np.minimum, ends[least], inside - WINDOW + 1)
        starts = np.flatnonzero(reached >= np.arange(len(reached)) + MIN_WORDS)
        windows = _over(_chained, grams, inside)[starts].view(np.int64)
        again = np.ones(len(starts), bool)
        again[np.unique(windows, return_index=True)[1]] = False
        found.append((starts, windows, again))
    return _lists(WINDOWS, found)


@F.arrow_udf(SPANS)
def spans_of(starts: pa.Array) -> pa.Array:
    """The ranges of words that windows with these starts cover; ranges that touch are one."""
    found = []
    for row in starts:
        places = np.sort(row.values.to_numpy())
        breaks = np.flatnonzero(np.diff(places) > MIN_WORDS)
        found.append((places[np.r_[0, breaks + 1]], places[np.r_[breaks, -1]] + MIN_WORDS) if len(places) else (places, places))
    return _lists(SPANS, found)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `spans` and `extra_spans` of the documents with passages of `MIN_WORDS` words found elsewhere too.

    Spans are ranges of words (`start`, `end` exclusive), letters A-Z compared in lower case.
    `extra_spans` covers all copies of a window but the one with the smallest key and position, so that
    removing them keeps each repeated word in one place. The key is an integer; documents without key or
    text have no passages.

    Rows that share a key are versions of one document: what they share is repeated, but not extra in any
    of them. Each different text of a key has a row of its own in the result, equal rows have one together.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null and text is not null")
    docs = docs.withColumn("print", F.xxhash64("text"))
    suffixes = cut(docs.select("id", "print", F.explode(suffixes_of("text")).alias("x")).select("id", "print", "x.*"))
    # The order is that of all rows, so that even one very common passage spreads over many tasks.
    order = ["words", "id", "print", "at"]
    compared = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare_neighbours, "id long, print long, at long, shared long"
    )
    matches = compared.filter(F.col("shared") >= GRAM).groupBy("id", "print").agg(
        F.collect_list(F.struct("at", "shared")).alias("matches"), F.max("shared").alias("longest")
    ).filter(F.col("longest") > MIN_WORDS - WINDOW)
    windows = cut(
        docs.join(matches, ["id", "print"]).select("id", "print", F.explode(windows_of("text", "matches")).alias("x"))
        .select("id", "print", "x.*")
    )
    copies = windows.groupBy("window").agg(F.count("*").alias("copies"), F.min("id").alias("first")).filter("copies > 1")
    # Written first, so that the join can split the rows of a very common window among tasks.
    copies = cut(copies.select("window", "first"))
    extra = F.col("again") | (F.col("id") > F.col("first"))
    return (
        windows.join(copies, "window").groupBy("id", "print")
        .agg(F.collect_list("start").alias("starts"), F.collect_list(F.when(extra, F.col("start"))).alias("extra"))
        .select(F.col("id").alias(key), spans_of("starts").alias("spans"), spans_of("extra").alias("extra_spans"))
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with repeated passages, how many of their words these cover, and where."""
    words = lambda spans: F.aggregate(spans, F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    found = repeated_passages(documents(spark, data_dir))
    return found.select("doc_id", words("spans").alias("n_repeated"), words("extra_spans").alias("n_extra"), "spans", "extra_spans")
