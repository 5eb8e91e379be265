"""Find passages of test items in documents with a suffix automaton.

The automaton holds every run of words of all items. A document's words stream through it, which keeps
the longest current match; wherever that is a full window (`WINDOW` words, or a whole shorter item),
its words are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.common import cut, documents

WINDOW = 10
#: Words of test items in one automaton; more items are taken block by block.
BLOCK_WORDS = 100_000
#: A document of which more is covered than this goes altogether; from others only the passages go.
MAX_HIT_PERCENT = 50

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", SPANS),
    T.StructField("items", T.ArrayType(T.StringType())),
])

#: Digits, letters a-z and all bytes of other scripts are word characters; A-Z count as a-z.
_WORD_BYTES = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class PassageFinder:
    """Suffix automaton over the words of several items."""

    def __init__(self, items: list[tuple[str, str]]):
        self.next, self.link, self.length = [{}], [-1], [0]
        paths = []
        for name, text in items:
            state, path = 0, []
            for word in split_words(text):
                state = self._extend(state, word)
                path.append(state)
            if path:
                paths.append((name, path))
        #: By state: the window's length and item, for windows that end in the state's matches.
        self.windows: list[dict[int, set[str]]] = [{} for _ in self.next]
        for name, path in paths:
            size = min(WINDOW, len(path))
            for state in path[size - 1 :]:
                self.windows[self._holding(state, size)].setdefault(size, set()).add(name)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            for size, names in self.windows[self.link[state]].items():
                self.windows[state].setdefault(size, set()).update(names)

    def _holding(self, state: int, size: int) -> int:
        """The state whose matches include the last `size` words of `state`'s longest."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _extend(self, last: int, word: bytes) -> int:
        """The state of `last`'s longest match followed by `word`, added if new."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            if self.length[target] != self.length[last] + 1:
                target = self._split(last, word, target)
            self.link[state] = target
        return state

    def _split(self, last: int, word: bytes, target: int) -> int:
        """Give the shorter matches of `target`, those that `last` leads to, a state of their own."""
        state = self._add(dict(self.next[target]), self.link[target], self.length[last] + 1)
        self.link[target] = state
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _add(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges that windows cover, by their ends, and the items that these belong to."""
        following, link, length, windows = self.next, self.link, self.length, self.windows
        state = matched = 0
        spans, items = [], set()
        for end, word in enumerate(words, 1):
            step = following[state].get(word)
            while step is None and state:
                state = link[state]
                matched = length[state]
                step = following[state].get(word)
            if step is None:
                continue
            state = step
            matched += 1
            for size, names in windows[state].items():
                if size <= matched:
                    spans.append((end - size, end))
                    items |= names
        return spans, items


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same word positions as ranges that do not touch."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _search(items: list[tuple[str, str]]):
    """UDF that adds what it finds of `items` in a text to what earlier blocks found."""

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        finder = PassageFinder(items)
        for texts, earlier in batches:
            rows = []
            for text, known in zip(texts, earlier, strict=True):
                words = split_words(text.as_py())
                spans, names = finder.find(words)
                known = known.as_py()
                if known:
                    spans += [(span["start"], span["end"]) for span in known["spans"]]
                    names |= set(known["items"])
                rows.append({
                    "n_words": len(words),
                    "spans": [{"start": start, "end": end} for start, end in _joined(spans)],
                    "items": sorted(names),
                })
            yield pa.array(rows, pa.struct([
                ("n_words", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ("items", pa.list_(pa.string())),
            ]))

    # Spark may run a deterministic UDF once more for every filter on its result.
    return F.arrow_udf(search, FOUND).asNondeterministic()


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    block, words = [], 0
    for name, text in items.filter("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((name or "", text))
        words += len(split_words(text))
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    yield block


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """`row`, the document, and `found`: its `n_words`, the covered word ranges `spans`, and the `items`.

    `items` has `item_id` and `text`. A null text has no words. Items stream through the driver in
    blocks of bounded size, and all documents are held against each block.
    """
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for number, block in enumerate(_blocks(items)):
        found = cut(found) if number else found
        found = found.select("row", _search(block)(f"row.{text}", "found").alias("found"))
    return found


def _n_hit(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])


@F.arrow_udf(T.StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the given ranges of words; a space takes the place of each."""
    rest = []
    for text, ranges in zip(texts, spans, strict=True):
        if text.as_py() is None or not ranges.as_py():
            rest.append(text.as_py())
            continue
        raw = text.as_py().encode()
        words = [match.span() for match in _WORD.finditer(raw)]
        at, parts = 0, []
        for span in ranges.as_py():
            parts.append(raw[at : words[span["start"]][0]])
            at = words[span["end"] - 1][1]
        rest.append(b" ".join([*parts, raw[at:]]).decode())
    return pa.array(rest, pa.string())


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents without passages of the items; mostly covered documents go as a whole."""
    found = find_passages(docs, items, text)
    mostly = 100 * _n_hit(F.col("found")) > MAX_HIT_PERCENT * F.col("found.n_words")
    clean = F.col("row").withField(text, without_spans(f"row.{text}", "found.spans"))
    return found.filter(~mostly).select(clean.alias("row")).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that passages of the benchmark cover, and the items found in it."""
    found = find_passages(documents(spark, data_dir).select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = _n_hit(F.col("found"))
    return found.select(
        "row.doc_id", "found.n_words", hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
