"""Byte-level BPE against the tokenizer library, on texts made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from feedloom.llm import byte_bpe


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def _library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts(ranks, newer):
    draw = random.Random(3)
    parts = [t.decode("utf-8", "ignore") for t in ranks]
    any_character = lambda: chr(draw.choice([draw.randint(32, 0x3000), draw.randint(0x4E00, 0xD7FF), draw.randint(0x10000, 0x10FFFF)]))
    makers = [
        lambda: "".join(draw.choices("ab", k=draw.randint(1, 40))),
        lambda: "".join(draw.choices(parts, k=draw.randint(1, 8))),
        lambda: "".join(draw.choices(" \n\t\x0b\x1c\x85　.!'s1x", k=draw.randint(1, 60))),
        lambda: "".join(draw.choices([*sorted(newer)[::500], *"aé1 "], k=9)),
        lambda: draw.choice("aeno-=_ ") * draw.randint(1, 300),
        lambda: "".join(any_character() for _ in range(12)),
    ]
    return ["", "it's <|endoftext|>  end \n"] + [make() for make in makers for _ in range(400)]


def test_same_tokens_as_the_library(vocabulary):
    ranks = byte_bpe.read_ranks(vocabulary)
    coder, library = byte_bpe.BytePairs(ranks), _library(ranks)
    for text in _texts(ranks, coder.newer):
        assert coder.encode(text) == library.encode_ordinary(text)
        assert coder.decode(coder.encode(text)) == text.encode()


def test_tokens_that_merging_never_makes():
    """``abc`` is in the vocabulary, but its parts never meet; only a whole piece can be it."""
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"abcd": 257, b"ab": 258, b"xabc": 259, b"cd": 260}
    coder, library = byte_bpe.BytePairs(ranks), _library(ranks)
    for text in ("abcd", "abcde", "xabcd", "xabc", "abcdabcd", "bcd", "aabbccdd"):
        assert coder.encode(text) == library.encode_ordinary(text)


def test_round_trip_in_a_table(spark, vocabulary):
    texts = [None, "", "word " * 30_000, "é" * 5_000, "one", "one"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "id long, body string, ids string")
    encoded = byte_bpe.with_token_ids(docs, vocabulary, text="body")
    got = byte_bpe.with_decoded_bytes(encoded, vocabulary).orderBy("id").collect()
    library = _library(byte_bpe.read_ranks(vocabulary))
    assert [(r.ids, bytes(r.decoded)) for r in got] == [(library.encode_ordinary(t or ""), (t or "").encode()) for t in texts]
    assert byte_bpe.with_token_ids(docs.limit(0), vocabulary, text="body").count() == 0
