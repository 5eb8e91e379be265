"""Byte-level BPE against the reference tokenizer library, and its round trip."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionflow.llm import tokens


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.read_ranks(os.path.join(folder, tokens.RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=tokens.PIECES, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encode(ranks):
    return tokens.encoder(ranks)


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aeinst h'01 \n-="))))
def test_ids_equal_the_library_on_any_text(encode, library, text):
    assert encode(text) == library.encode_ordinary(text)


@pytest.mark.parametrize("letters", ["ab", "a", "aeinsth", "éüа中", "01", "-=#", "\n "])
def test_ids_equal_the_library_on_long_pieces(encode, library, letters):
    draw = random.Random(letters)
    for length in (1, 7, 50, 3_000):
        text = "".join(draw.choices(letters, k=length))
        assert encode(text) == library.encode_ordinary(text)


def test_states_can_be_forgotten_at_any_time(ranks, library, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_STATES", 3)
    monkeypatch.setattr(tokens, "KEPT_PIECES", 2)
    text = "unbelievable counterrevolutionaries antidisestablishmentarianism " * 3
    assert tokens.encoder(ranks)(text) == library.encode_ordinary(text)


def test_characters_that_spread_over_batches_of_tokens_decode_whole(ranks, encode, monkeypatch):
    monkeypatch.setattr(tokens, "DECODED_AT_ONCE", 1)
    vocabulary = {rank: token for token, rank in ranks.items()}
    text = "naïve 中文 🙂🙃 \u0000 end"
    parts = list(tokens.decoded(encode(text), vocabulary))
    assert "".join(parts) == text and "" in parts
    assert "".join(tokens.decoded([ranks[b"\xf0"], -5], vocabulary)) == "��"


def test_documents_keep_their_columns_and_null_counts_as_empty(spark, ranks, library):
    texts = [None, "", " ", "plain words", "plain words", "x" * 50_000, "<|endoftext|> is ordinary text\r\n\n"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in tokens.tokenized(docs, ranks).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert rows[i].decoded == (text or "")
    assert tokens.tokenized(docs.where(F.lit(False)), ranks).count() == 0


def test_digests_of_documents(spark, library, tmp_path):
    texts = [None, "", "the cat's 12 hats", "zwölf Boxkämpfer 中"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in tokens.document_tokens(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
