"""Byte-level BPE in linear time.

A piece of text is covered with the longest tokens that fit, from left to
right. Two neighbours are compatible if merging their bytes would give just
these two; that can be told from how each was merged. Where no token is
compatible with the one before, that one is taken back and made shorter. The
only cover whose neighbours are all compatible is the one that merging gives.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import tokens

# How text is cut before merging: contractions, letters, digits, other characters, blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
REMEMBERED = 500_000  # pieces, and pairs of tokens, whose answers a worker keeps
UNASSIGNED = "\u0378"  # neither letter, digit nor blank in any version of Unicode so far
PIECE_BYTES = 4_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a line each: base64 and rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def newer_characters(ranks: dict[bytes, int]) -> frozenset[str]:
    """Letters and digits of a newer Unicode version than the tokenizer's
    own library knows, which takes them for other characters."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    wanted = r"[\p{L}\p{N}]"
    bytes_only = {bytes([b]): ranks[bytes([b])] for b in range(256)}
    known = tiktoken.Encoding("letters", pat_str=wanted, mergeable_ranks=bytes_only, special_tokens={})
    return frozenset(regex.findall(wanted, every)) - set(known.decode(known.encode_ordinary(every)))


class BytePairs:
    """Encodes and decodes texts with the tokens and merge order of ``ranks``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.newer = newer_characters(ranks)
        self.halves: dict[int, tuple[int, int]] = {}  # the last merge that made a token
        self.merged: dict[tuple[int, int], int] = {}
        self.shorter: dict[int, int | None] = {}  # the longest token that begins a token
        self.known_pairs: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda t: t[1]):
            if len(token) > 1:
                self._learn(token, rank)
        self.known_pairs.clear()

    def _learn(self, token: bytes, rank: int) -> None:
        """Finds the merge that makes ``token``. A token that merging never reaches has none."""
        for cut in range(len(token) - 1, 0, -1):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left is None or right is None or max(left, right) >= rank:
                continue
            if self._made(left) and self._made(right) and self._compatible(left, right):
                self.halves[rank] = left, right
                self.merged[left, right] = rank
                return

    def _made(self, token: int) -> bool:
        return token in self.halves or len(self.bytes[token]) == 1

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge across the border of two tokens comes before theirs.

        The merges of both are undone, latest first. In between, the two tokens at the
        border must not have a merge of their own that would have been next. Of
        equal merges the left one comes first."""
        before = None
        while True:
            across = self.merged.get((left, right))
            if across is not None and (before is None or across < before):
                return False
            a, b = self.halves.get(left), self.halves.get(right)
            if a and (not b or left > right):
                before, left = left, a[1]
            elif b:
                before, right = right + 1, b[0]
            else:
                return True

    def compatible(self, left: int, right: int) -> bool:
        """The same, remembered in ``known_pairs``."""
        if len(self.known_pairs) >= REMEMBERED:
            self.known_pairs.clear()
        known = self.known_pairs[left, right] = self._compatible(left, right)
        return known

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all tokens in a text whose characters stand for bytes. Built where it is used."""
        found = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if self._made(rank):
                found.add_word(token.decode("latin-1"), (rank, len(token)))
        found.make_automaton()
        return found

    def _shorter(self, token: int) -> int | None:
        known = self.shorter.get(token, -1)
        if known == -1:
            whole = self.bytes[token]
            starts = (self.ranks.get(whole[:n]) for n in range(len(whole) - 1, 0, -1))
            known = self.shorter[token] = next((t for t in starts if t is not None and self._made(t)), None)
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece, as merging would leave them."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        longest = [0] * len(piece)
        for end, (token, size) in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - size] = token  # ends ascend, so the longest comes last
        longest.append(None)
        sizes, pairs = self.sizes, self.known_pairs
        dead_ends: set[int] = set()  # places that the rest can't start from
        found: list[int] = []
        at, token, last = 0, longest[0], None
        while at < len(piece):
            while token is not None:
                end = at + sizes[token]
                if end not in dead_ends:
                    if last is None:
                        break
                    fits = pairs.get((last, token))
                    if fits or fits is None and self.compatible(last, token):
                        break
                token = self._shorter(token)
            if token is None:
                dead_ends.add(at)
                token = found.pop()
                at -= sizes[token]
                last = found[-1] if found else None
            else:
                found.append(token)
                at, last, token = end, token, longest[end]
        return found

    @cached_property
    def known_pieces(self) -> dict[str, list[int]]:
        return {}

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(PATTERN)

    def pieces(self, text: str) -> Iterable[str]:
        if self.newer.isdisjoint(set(text)):
            return self.pattern.findall(text)
        plain = text.translate(dict.fromkeys(map(ord, self.newer), UNASSIGNED))
        return (text[m.start() : m.end()] for m in self.pattern.finditer(plain))

    def encode(self, text: str) -> list[int]:
        known, ids = self.known_pieces, []
        for piece in self.pieces(text):
            found = known.get(piece)
            if found is None:
                found = self.encode_piece(piece.encode())
                if len(piece) < 50:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


def with_token_ids(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` plus ``ids``, the tokens of each whole text under the rank file ``vocabulary``.

    The driver reads the file and sends its tokens to the executors. Special
    tokens are ordinary text. Null and empty texts have no tokens. A column
    already named ``ids`` is replaced."""
    docs = docs.drop(ids)
    shared = docs.sparkSession.sparkContext.broadcast(BytePairs(read_ranks(vocabulary)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in tokens.pieces(batches, text, PIECE_BYTES):
            flat, offsets = array("i"), [0]
            for value in batch.column(text):
                flat.extend(coder.encode(value.as_py() or ""))
                offsets.append(len(flat))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, ids])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(encoded, f"{fields}{', ' * bool(fields)}`{ids}` array<int>")


def with_decoded_bytes(encoded: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` plus ``decoded``, the bytes that its tokens stand for; null for null ``ids``."""
    encoded = encoded.drop(decoded)
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(vocabulary).items()})

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [None if row is None else b"".join(map(token, row)) for row in (r.as_py() for r in batch.column(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, decoded])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(read_back, f"{fields}, `{decoded}` binary")


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of the tokens and of what they decode to."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    encoded = with_token_ids(docs, vocabulary).select("doc_id", "ids")
    return with_decoded_bytes(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
