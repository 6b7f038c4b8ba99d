"""Removing byte strings that occurred earlier in the corpus, by a run-length index.

The texts to compare are sorted by suffix into a Burrows-Wheeler transform,
which is kept as runs of equal bytes. The same texts then stream through it
backwards: at each byte the index gives the interval of suffixes that start
with the longest match so far, held at the window's length. Windows with the
same interval are equal, so each interval's earliest window is the original
and the others are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import tokens
from feedloom.llm.repeats import Runs, Unit, spans_of, with_repeats

WINDOW = 100
END = 0xFF  # no UTF-8 text holds this byte
FIRST = 5  # bytes that the first sorting step looks at


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Dense ranks, from 1, of the pairs (high, low)."""
    bits, places = int(low.max()).bit_length(), len(high).bit_length()
    if int(high.max()).bit_length() + bits + places <= 64:
        packed = (high << np.uint64(bits) | low) << np.uint64(places) | np.arange(len(high), dtype=np.uint64)
        packed.sort()
        order = (packed & np.uint64((1 << places) - 1)).astype(np.int64)
        packed >>= np.uint64(places)
        new = packed[1:] != packed[:-1]
    else:
        order = np.lexsort((low, high))
        new = (high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]])
    ranks = np.empty(len(high), np.uint64)
    ranks[order] = np.r_[1, np.cumsum(new) + 1]
    return ranks


class RunLengthIndex:
    """A run-length Burrows-Wheeler transform of texts that each end with ``END``."""

    def __init__(self, text: np.ndarray, ends: np.ndarray, window: int = WINDOW):
        size = len(text)
        left = np.repeat(ends, np.diff(np.r_[-1, ends])) - np.arange(size)  # bytes before the text's end

        def ahead(values: np.ndarray, step: int) -> np.ndarray:
            moved = np.zeros_like(values)
            moved[:-step] = values[step:]
            return np.where(left >= step, moved, 0) if step < size else moved * 0

        letters = text.astype(np.uint64)
        packed = letters
        for step in range(1, FIRST):
            packed = packed << np.uint64(8) | ahead(letters, step)
        ranks, depth = _ranks(packed, np.zeros_like(packed)), FIRST
        shorter, short_depth = ranks, FIRST
        while depth <= int(left.max()):
            if depth <= window - 1:
                shorter, short_depth = ranks, depth
            ranks, depth = _ranks(ranks, ahead(ranks, depth)), 2 * depth
        order = np.argsort(ranks, kind="stable")

        # Neighbours that agree in all but the last byte of a window.
        tail = ahead(shorter, window - 1 - short_depth) if window - 1 > short_depth else shorter
        a, b = order[1:], order[:-1]
        self._wide = np.r_[0, np.flatnonzero((shorter[a] != shorter[b]) | (tail[a] != tail[b])) + 1, size]
        self._wide_of = np.repeat(np.arange(len(self._wide) - 1), np.diff(self._wide))

        before = text[order - 1]
        starts = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        lengths, letter = np.diff(np.r_[starts, size]), before[starts].astype(np.int64)
        by_letter = np.argsort(letter, kind="stable")
        self._size = size
        self._letter, self._start, self._length = letter[by_letter], starts[by_letter], lengths[by_letter]
        self._keys = self._letter * (size + 1) + self._start
        self._passed = np.cumsum(self._length) - self._length  # letters sorted before the run: also where its suffixes stand
        self._first = np.searchsorted(text[order], np.arange(257))
        self.window = window

    @property
    def runs(self) -> int:
        return len(self._start)

    def _step(self, letter: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes stand that are led by ``letter`` before place ``at``."""
        run = np.searchsorted(self._keys, letter * (self._size + 1) + at) - 1
        same = (run >= 0) & (self._letter[run] == letter)
        inside = np.minimum(at - self._start[run], self._length[run])
        return np.where(same, self._passed[run] + inside, self._first[letter])

    def match(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream texts backwards; for each step, the texts that reached a full
        window, where it starts, and its interval (-1: not in the index)."""
        texts = np.argsort(starts - ends, kind="stable")
        length = (ends - starts)[texts]
        low, high = np.zeros(len(texts), np.int64), np.full(len(texts), self._size)
        for step in range(int(length.max(initial=0))):
            live = int(np.searchsorted(-length, -step, "left"))
            texts, length, low, high = texts[:live], length[:live], low[:live], high[:live]
            if step >= self.window:
                group = self._wide_of[np.minimum(low, self._size - 1)]
                found = high > low
                low, high = np.where(found, self._wide[group], low), np.where(found, self._wide[group + 1], high)
            at = ends[texts] - 1 - step
            letter = text[at].astype(np.int64)
            low, high = self._step(letter, low), self._step(letter, high)
            if step >= self.window - 1:
                yield texts, at, np.where(high > low, low, -1)


def earlier_windows(runs: Runs, window: int = WINDOW) -> np.ndarray:
    """Per window of ``runs``, whether an equal one stands at an earlier place."""
    sizes = np.diff(runs.offsets)
    ends = np.cumsum(sizes + 1) - 1
    text = np.full(int(ends[-1]) + 1, END, np.uint8)
    text[np.arange(len(runs.tokens)) + np.repeat(np.arange(len(sizes)), sizes)] = runs.tokens
    index = RunLengthIndex(text, ends, window)
    first = np.cumsum(runs.counts) - runs.counts
    begins = ends - sizes
    interval = np.empty(int(runs.counts.sum()), np.int64)
    for texts, at, found in index.match(text, begins, ends):
        interval[first[texts] + at - begins[texts]] = found
    doc = np.repeat(runs.docs, runs.counts)
    place = np.arange(len(interval)) + np.repeat(runs.starts - first, runs.counts)
    order = np.argsort(interval, kind="stable")
    new = np.r_[True, np.diff(interval[order]) != 0]
    original = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    earlier = np.empty(len(interval), bool)
    earlier[order] = (doc[order] != doc[original]) | (place[order] != place[original])
    return earlier


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tokens.utf8(column)
    return data.astype(np.uint64), offsets


# Runs have at most 60 windows, so 159 bytes and an end: five doublings from 5.
BYTES = Unit(window=WINDOW, anchor=41, read=_bytes, width="uint8", within_document=True)


def repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus the byte ranges (``repeats``: array of ``start``, ``end``) covered by
    100-byte strings that also start earlier: in a document with a smaller id,
    or earlier in the same one. Overlaps count, and all strings are judged on
    the input. Null, empty and short texts have none. For ids, see
    ``repeats.with_repeats``.
    """
    return with_repeats(docs, doc_id, text, BYTES, earlier_windows)


def removed_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the bytes that repeat an earlier 100-byte string, and a
    digest of those that stay."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.pieces(batches, "text"):
            data, offsets = tokens.utf8(batch.column("text"))
            removed, spans, kept = [], [], []
            for at, end, (starts, ends) in zip(offsets[:-1].tolist(), offsets[1:].tolist(), spans_of(batch.column("repeats"))):
                sha = hashlib.sha256()
                for a, b in zip(np.r_[0, ends] + at, np.r_[starts + at, end]):
                    sha.update(data[a:b])
                removed.append(int((ends - starts).sum()))
                spans.append(len(starts))
                kept.append(sha.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return repeated_strings(docs).mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
