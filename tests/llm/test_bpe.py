"""Encoding against the public tokenizer library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from marketstar.llm.bpe import SPLIT_PATTERN, Codec, PerfectHash, encode_documents, rank_file, token_digests


@pytest.fixture(scope="module")
def codec() -> Codec:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Codec.from_file(rank_file())


@pytest.fixture(scope="module")
def library(codec: Codec) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


# Odd texts made up for the test.
ODD = [
    "", " ", "\n\n  \t x", "it's we'll I'D 'S", "a" * 5000, "ab" * 3000 + "!", " " * 3000 + "x", "\x00\x1c\x1d\x85\xa0 y ​",
    "Éauêç über ñandú 東京は夜の七時 🙂🙂👩‍👩‍👧", "<|endoftext|>", "１２३ ⅷ ² 3.14e-10", "don't\r\n\r\nstop   now  ", "é ͅ",
]


def test_same_ids_as_the_library(codec, library):
    rng = random.Random(3)
    alphabet = "abcdeth é'\n\t .,!?09ßñ東🙂　\x1f-_/"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(400)]
    for text in texts:
        ids = codec.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode_ordinary(text), repr(text[:50])
        assert codec.decode(ids) == text.encode()


def test_perfect_hash_finds_its_keys_only(codec):
    found = PerfectHash(codec.ranks)
    assert None not in found.keys and len(found.keys) == len(codec.ranks)
    assert all(found.get(k) == v for k, v in codec.ranks.items())
    assert found.get(b"no such piece in it") is None
    assert PerfectHash({}).get(b"x") is None


def test_documents_with_nulls_repeats_and_other_columns(spark, codec, library):
    rows = [(k, t, "x") for k, t in enumerate(ODD)] + [(100, None, "x"), (None, "no id", "x"), (1, " ", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = token_digests(encode_documents(docs, codec)).collect()
    assert len(got) == len(rows)
    want = set()
    for k, t, _ in rows:
        ids = library.encode_ordinary(t or "")
        want.add((k, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()))
    assert {tuple(r) for r in got} == want


def test_empty_table(spark, codec):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), codec).count() == 0
