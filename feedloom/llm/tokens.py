"""Words and hashes of whole Arrow text columns, without a Python loop per word.

A text column is taken as one UTF-8 buffer plus the offset of each row. Null
texts are empty. Words never cross rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are handled in pieces of about this many bytes; a longer text is one piece.
PIECE_BYTES = 2_000_000

POWERS_STEP = 1 << 20  # tables of powers come in multiples of this size

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_bytes(separators: bytes) -> np.ndarray:
    """Per byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets (one more than rows)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    both = []
    for factor in (base, pow(base, -1, 2**64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


class Words:
    """The words of a text column: byte ranges, 64-bit hashes and, per row,
    the range of its words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = is_word[data]
        first = np.zeros(len(data) + 2, bool)
        first[offsets + 1] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[1:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[2:])) + 1
        self.rows = np.searchsorted(self.starts, offsets)
        power, inverse = _powers(-(-len(data) // POWERS_STEP) * POWERS_STEP + POWERS_STEP)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def __len__(self) -> int:
        return len(self.starts)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def sequence_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """For each position, a hash of the ``n`` values that start there; the
    last ``n - 1`` positions have none."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    factor, span = 0xD6E8FEB86659FD93, 1
    block, result, done = values.astype(np.uint64), None, 0
    while True:  # block[i] covers `span` values from i; result[i] covers `done`
        if n & span:
            if result is None:
                result, done = block, span
            else:
                size = len(values) - done - span + 1
                result = result[:size] + np.uint64(pow(factor, done, 2**64)) * block[done : done + size]
                done += span
        if done == n:
            return mix(result)
        block = block[:-span] + np.uint64(pow(factor, span, 2**64)) * block[span:]
        span *= 2


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` consecutive values."""
    span = 1
    size = len(values) - n + 1
    if size <= 0:
        return values[:0]
    while 2 * span <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:size], values[n - span : n - span + size])


def full_windows(rows: np.ndarray, n: int) -> np.ndarray:
    """The starts, among all values, of windows of ``n`` values inside one row."""
    size = max(0, int(rows[-1]) - n + 1)
    crosses = np.zeros(size + 1, np.int32)
    for row in (rows[1:-1],):
        np.add.at(crosses, np.clip(row - n + 1, 0, size), 1)
        np.add.at(crosses, np.clip(row, 0, size), -1)
    return np.flatnonzero(np.cumsum(crosses[:size]) == 0)


def merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in ascending order of start, with overlapping and touching ones joined."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[new[1:], True]]
