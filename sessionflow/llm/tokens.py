"""Byte-level BPE: texts to token ids and back.

The merges are compiled into a finite-state transducer over bytes. A sequence of tokens is what the
merges produce exactly when each two neighbours in it are what the merges make of their joined bytes
(the "compatible" pairs). So every prefix of a piece has one path of tokens that ends with it, and a
few paths whose last token is still incomplete. The transducer reads byte by byte, keeps these paths
as its state, and emits a token as soon as all of them agree on it, which is at most the longest
token later. States and moves are worked out when a text first needs them, and kept.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import math
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import documents

# Texts are first split into the matches of this pattern; no token crosses their borders.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

# What a Python worker remembers; when full, it starts over, which changes no result.
KEPT_STATES = 200_000
KEPT_PIECES = 200_000
KEPT_PIECE_CHARS = 40
DECODED_AT_ONCE = 65_536


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token a line, its bytes in base 64 and its id, which is also its merge rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Reads the bytes of one piece at a time and emits its token ids.

    Ranks must be those of a trained vocabulary: a token ranks after the two that it is merged from.
    A state is a tuple of paths (last complete token, node of the incomplete one, tokens not emitted yet).
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.texts = {rank: text for text, rank in ranks.items()}
        self.start = max(self.texts, default=0) + 1
        # The tokens as a tree: node << 8 | byte leads to the next node.
        self.nodes: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        for text, rank in ranks.items():
            node = 0
            for byte in text:
                after = self.nodes.setdefault(node << 8 | byte, len(self.token_at))
                if after == len(self.token_at):
                    self.token_at.append(None)
                node = after
            self.token_at[node] = rank
        self.can_grow = bytearray(len(self.token_at))
        for step in self.nodes:
            self.can_grow[step >> 8] = 1
        self.edges: dict[int, tuple[list, list] | None] = {self.start: ([], [])}
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first: one path without tokens."""
        first = ((self.start, 0, ()),)
        self.states = [first]
        self.numbers = {first: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.compatible_pairs: dict[int, bool] = {}

    def edge_parts(self, token: int) -> tuple[list, list] | None:
        """The parts that stand first and last in a token while the merges build it, each with the
        rank of the merge that takes it up (infinite for the token itself). None if the merges of its
        bytes end in other tokens.
        """
        text = self.texts[token]
        parts = [text[i : i + 1] for i in range(len(text))]
        first, last = [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                return None
            if at == 0:
                first.append((parts[0], rank))
            if at == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (text, math.inf)], [*last, (text, math.inf)]

    def follows(self, token: int, before: int) -> bool:
        """Whether the merges leave `token` whole after the token `before`."""
        pair = before << 32 | token
        known = self.compatible_pairs.get(pair)
        if known is None:
            known = self.compatible_pairs[pair] = self.compatible(before, token)
        return known

    def compatible(self, before: int, token: int) -> bool:
        """The same, worked out from the parts at the border.

        They do not if two parts that meet at the border are merged before either is taken up on its
        own side. Of equal merges, the leftmost comes first.
        """
        if token not in self.edges:
            self.edges[token] = self.edge_parts(token)
        if self.edges[token] is None:
            return False
        rank_of = self.ranks.get
        for left, left_until in self.edges[before][1]:
            for right, right_until in self.edges[token][0]:
                rank = rank_of(left + right)
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after `byte`, and the tokens that are certain by then."""
        paths = []
        for before, node, pending in self.states[state]:
            node = self.nodes.get(node << 8 | byte)
            if node is None:
                continue
            if self.can_grow[node]:
                paths.append((before, node, pending))
            token = self.token_at[node]
            if token is not None and self.follows(token, before):
                paths.append((token, 0, (*pending, token)))
        certain = paths[0][2]
        for _, _, pending in paths[1:]:
            while certain != pending[: len(certain)]:
                certain = certain[:-1]
        if certain:
            paths = [(before, node, pending[len(certain) :]) for before, node, pending in paths]
        after = self.numbers.setdefault(tuple(paths), len(self.states))
        if after == len(self.states):
            self.states.append(tuple(paths))
        self.moves[state << 8 | byte] = after, certain
        return after, certain

    def end(self, state: int, byte: int) -> tuple[int, ...]:
        """The tokens not emitted yet if `byte` is the piece's last: those of the path that ends with it."""
        for before, node, pending in self.states[state]:
            node = self.nodes.get(node << 8 | byte)
            token = None if node is None else self.token_at[node]
            if token is not None and self.follows(token, before):
                return (*pending, token)
        raise ValueError("the vocabulary lacks a byte")

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece. A piece that is a token itself is that token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        ids: list[int] = []
        state, known = 0, self.moves.get
        for byte in piece[:-1]:
            state, certain = known(state << 8 | byte) or self.move(state, byte)
            if certain:
                ids += certain
        ids += self.end(state, piece[-1])
        if len(self.states) > KEPT_STATES or len(self.compatible_pairs) > 4 * KEPT_STATES:
            self.forget()
        return tuple(ids)


class Pieces(dict):
    """Token ids by piece: a short piece is encoded when it is first looked up, and kept while it recurs.

    When full, the pieces become the older ones, of which those still in use come back.
    """

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.encode_piece = transducer.encode
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece) or self.encode_piece(piece.encode())
        if len(piece) <= KEPT_PIECE_CHARS:
            if len(self) >= KEPT_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def encoder(ranks: dict[bytes, int], pattern: str = PIECES) -> Callable[[str], list[int]]:
    """A function from a whole text to its token ids."""
    split, pieces = regex.compile(pattern).findall, Pieces(Transducer(ranks))
    return lambda text: list(chain.from_iterable(map(pieces.__getitem__, split(text))))


def decoded(ids: Sequence[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of token ids, piece by piece as they come.

    Characters may spread over tokens: the decoder keeps the bytes of an unfinished one until the rest
    arrives. Bytes that are no UTF-8 and unknown ids become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(ids), DECODED_AT_ONCE):
        yield decoder.decode(b"".join(map(tokens.get, ids[start : start + DECODED_AT_ONCE], repeat(b"\xff"))))
    yield decoder.decode(b"", final=True)


def token_ids(text: Column, ranks: dict[bytes, int], pattern: str = PIECES) -> Column:
    """Token ids of every whole text, as an array of int. Null and empty texts have none."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenize = encoder(ranks, pattern)
        for texts in batches:
            yield pd.Series([np.array(tokenize(t or ""), dtype=np.int32) for t in texts], dtype=object)

    return encode.asNondeterministic()(text)


def token_text(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The text that token ids stand for; null ids have none."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in ranks.items()}
        for rows in batches:
            yield pd.Series([None if ids is None else "".join(decoded(ids.tolist(), tokens)) for ids in rows], dtype=object)

    return decode(ids)


def tokenized(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """`docs` with the columns `ids` and `decoded`, in place of any columns of these names.

    A text that is null counts as empty: no ids, and an empty text again. Repeated rows give repeated
    results, and an empty table an empty one.
    """
    rows = docs.withColumn("ids", token_ids(F.col(text), ranks))
    return rows.withColumn("decoded", token_text(F.col("ids"), ranks))


def token_digests(text: Column, ranks: dict[bytes, int], pattern: str = PIECES) -> Column:
    """Number of token ids, SHA-256 of the ids joined by spaces, and SHA-256 of the text they decode to.

    The ids stay in the Python worker, which is much cheaper than to move them through Spark.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenize, tokens = encoder(ranks, pattern), {rank: token for token, rank in ranks.items()}
        printed = {rank: str(rank) for rank in tokens}

        def row(text: str | None) -> tuple[int, str, str]:
            ids, whole = tokenize(text or ""), hashlib.sha256()
            for part in decoded(ids, tokens):
                whole.update(part.encode())
            joined = " ".join(map(printed.__getitem__, ids))
            return len(ids), hashlib.sha256(joined.encode()).hexdigest(), whole.hexdigest()

        # Nothing here forms cycles, and looking for some would walk over all kept pieces and states.
        gc.disable()
        try:
            for texts in batches:
                yield pd.DataFrame(map(row, texts), columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        finally:
            gc.enable()

    return digest.asNondeterministic()(text)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return documents(spark, data_dir).select("doc_id", token_digests(F.col("text"), ranks).alias("_d")).select("doc_id", "_d.*")
