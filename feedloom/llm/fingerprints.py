"""Fingerprints of a document's improbable parts, to tell how much two texts share.

Every window of 32 bytes has an entropy. Windows whose entropy is rare in the
corpus say most about a text: where one stays the rarest for several positions,
it becomes a feature. Features go into a chain of Bloom filters of equal size,
and two fingerprints are compared by the bits that their filters have in common
beyond what chance gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedloom.llm import tokens

FEATURE = 32  # bytes; a power of two
NEIGHBOURS = 32  # positions among which a feature has to be the rarest
LEAD = 8  # of them, at least so many
LEVELS = 1000  # of entropy
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5
PIECE_BYTES = 1_000_000  # of text at a time: each byte takes about a hundred in memory

_SCALE = 1 << 20
_TERMS = np.array([0] + [round(c * np.log2(c) * _SCALE) for c in range(1, FEATURE + 1)])
_ADDED = np.r_[0, np.diff(_TERMS)]  # what the c-th equal byte adds to a window
_MOST = FEATURE * (FEATURE.bit_length() - 1) * _SCALE


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy, from 0 to ``LEVELS``, of the window at each byte. Whole
    numbers throughout: equal windows have equal levels wherever they stand."""
    if len(data) < FEATURE:
        return np.zeros(0, np.int64)
    order = np.argsort(data, kind="stable")
    keys = data[order].astype(np.int64) * (len(data) + FEATURE) + order
    rank = np.arange(len(data))
    ahead, behind = np.empty(len(data), np.int64), np.empty(len(data), np.int64)
    ahead[order] = np.searchsorted(keys, keys + FEATURE) - rank
    behind[order] = rank + 1 - np.searchsorted(keys, keys - FEATURE + 1)
    first = int(_TERMS[np.bincount(data[:FEATURE])].sum())
    change = _ADDED[behind[FEATURE:]] - _ADDED[ahead[: len(data) - FEATURE]]
    return (_MOST - (first + np.r_[0, np.cumsum(change)])) * LEVELS // _MOST


def fit_rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Per entropy level, its rank from the rarest in all texts. Windows of
    hardly any entropy (runs of one byte) come last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in tokens.pieces(batches, text, PIECE_BYTES):
            data, offsets = tokens.utf8(batch.column(text))
            total += np.bincount(entropy_levels(data)[tokens.full_windows(offsets, FEATURE)], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(total)], names=["level", "n"])

    counts = np.zeros(LEVELS + 1, np.int64)
    for level, n in docs.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        counts[level] = n
    counts[: LEVELS // 10] = np.iinfo(np.int64).max
    rarity = np.empty(LEVELS + 1, np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(LEVELS + 1)
    return rarity


def _features(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Where the features start."""
    starts = tokens.full_windows(offsets, FEATURE + NEIGHBOURS - 1)
    if not len(starts):
        return starts
    levels = entropy_levels(data)
    ranked = rarity[levels].astype(np.uint64) << np.uint64(40) | np.arange(len(levels), dtype=np.uint64)
    rarest = (tokens.sliding_min(ranked, NEIGHBOURS)[starts] & np.uint64((1 << 40) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, rarest[1:] != rarest[:-1]])
    return rarest[first][np.diff(np.r_[first, len(rarest)]) >= LEAD]


def fingerprint(column: pa.Array, rarity: np.ndarray) -> list[str]:
    """The fingerprint of each text. A text too short for a feature is one
    feature as a whole; null and empty texts have an empty fingerprint."""
    data, offsets = tokens.utf8(column)
    at = _features(data, offsets, rarity)
    text = np.searchsorted(offsets, at, "right") - 1
    parts = data[at[:, None] + np.arange(FEATURE)].copy().view(np.uint64)
    hashes = np.zeros(len(at), np.uint64)
    for part in parts.T:
        hashes = tokens.mix(hashes * np.uint64(0x9E3779B97F4A7C15) + part)
    bare = np.flatnonzero((np.bincount(text, minlength=len(column)) == 0) & (np.diff(offsets) > 0))
    if len(bare):
        power, inverse = tokens._powers(1 << max(16, int(len(data)).bit_length()))
        sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)])]
        whole = tokens.mix((sums[offsets[bare + 1]] - sums[offsets[bare]]) * inverse[offsets[bare]])
        order = np.argsort(np.r_[text, bare], kind="stable")
        text, hashes = np.r_[text, bare][order], np.r_[hashes, whole][order]

    number = np.bincount(text, minlength=len(column))
    place = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    filters = -(-number // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for i in range(FEATURE_BITS):
        bits[first[text] + place // FILTER_FEATURES, (hashes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a : a + n].tobytes()).decode() for a, n in zip(first.tolist(), filters.tolist())]


def likeness(a: str, b: str) -> float:
    """From 0 to 1, how much of the shorter fingerprint is in the other one. Two
    empty ones are alike, an empty one and another are not."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    few, many = sorted((np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in (a, b)), key=len)
    ones, others = np.bitwise_count(few).sum(axis=1, dtype=float)[:, None], np.bitwise_count(many).sum(axis=1, dtype=float)[None]
    common = np.array([np.bitwise_count(row & many).sum(axis=1, dtype=float) for row in few])
    chance, most = ones * others / FILTER_BITS, np.minimum(ones, others)
    overlap = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(axis=1)
    return float(np.average(overlap, weights=ones[:, 0]))


def with_fingerprints(docs: DataFrame, columns: dict[str, str], rarity: np.ndarray) -> DataFrame:
    """``docs`` plus the fingerprint of each text column of ``columns`` (text column to new
    column), in the same order of rows. Columns with a new column's name are replaced."""
    docs = docs.drop(*columns.values())
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.pieces(batches, next(iter(columns)), PIECE_BYTES):
            new = [pa.array(fingerprint(batch.column(c), shared.value), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *columns.values()])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return docs.mapInArrow(add, ", ".join([*fields, *[f"`{c}` string" for c in columns.values()]]))


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns; null counts as empty."""
    return pd.Series([likeness(x or "", y or "") for x, y in zip(a, b)], dtype=float)
