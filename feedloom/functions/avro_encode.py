"""Vectorized encoding of Avro bodies over Arrow arrays.

All rows of a batch are encoded together. First every value's size is worked
out, which gives each row's and each value's place; then one buffer is filled,
value by value, with array operations (no per-row Python).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedloom.functions.avro_schema import AvroType, SchemaError


@dataclass
class _Numbers:
    """Zigzag varints, for the rows in ``mask``."""

    words: np.ndarray
    mask: np.ndarray

    def __post_init__(self):
        self.sizes = self.mask.astype(np.int64)
        longest = int(self.words.max(initial=0)).bit_length()
        for bits in range(7, longest, 7):
            self.sizes += self.mask & (self.words >> np.uint64(bits) != 0)

    def fill(self, buffer: np.ndarray, at: np.ndarray) -> None:
        for k in range(int(self.sizes.max(initial=0))):
            rows = np.flatnonzero(self.sizes > k)
            low = (self.words[rows] >> np.uint64(7 * k)).astype(np.uint8) & 0x7F
            buffer[at[rows] + k] = low | np.where(self.sizes[rows] > k + 1, 0x80, 0).astype(np.uint8)


@dataclass
class _Bytes:
    """Runs of ``data``, one for each row."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def fill(self, buffer: np.ndarray, at: np.ndarray) -> None:
        ends = np.cumsum(self.sizes)
        inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - self.sizes, self.sizes)
        buffer[inside + np.repeat(at, self.sizes)] = self.data[inside + np.repeat(self.starts, self.sizes)]


def _zigzag(values: np.ndarray, mask: np.ndarray) -> _Numbers:
    return _Numbers(((values << 1) ^ (values >> 63)).view(np.uint64), mask)


def _same_bytes(data: bytes, mask: np.ndarray) -> _Bytes:
    return _Bytes(np.frombuffer(data, np.uint8), np.zeros(len(mask), np.int64), mask * np.int64(len(data)))


def _pieces(array: pa.Array, t: AvroType, mask: np.ndarray, where: str) -> list:
    """What is written for the rows in ``mask``, in order."""
    valid = array.is_valid().to_numpy(zero_copy_only=False)
    if t.kind == "union":
        null_at = [b.kind for b in t.branches].index("null")
        branch = np.where(valid, 1 - null_at, null_at).astype(np.int64)
        return [_zigzag(branch, mask), *_pieces(array, t.nullable_branch, mask & valid, where)]
    if t.kind == "null":
        return []
    if t.kind == "record":
        columns = array.flatten()
        return [p for f, c in zip(t.fields, columns) for p in _pieces(c, f.type, mask, f"{where}.{f.name}".lstrip("."))]
    if (mask & ~valid).any():
        raise ValueError(f"{where}: null value for non-null Avro field")
    if t.kind in ("string", "bytes"):
        _, offsets, data = array.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
        sizes = np.where(mask, np.diff(offsets), 0)
        return [_zigzag(sizes, mask), _Bytes(np.frombuffer(data or b"", np.uint8), offsets[:-1], sizes)]
    if t.kind == "boolean":
        values = array.fill_null(False).to_numpy(zero_copy_only=False).astype(np.int64)
        return [_Bytes(np.array([0, 1], np.uint8), values, mask.astype(np.int64))]
    values = array.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    if t.kind == "int" and (mask & (values != values.astype(np.int32))).any():
        raise ValueError(f"{where}: value outside the Avro int range")
    return [_zigzag(values, mask)]


def check_encodable(t: AvroType, where: str = "") -> None:
    """Fails for types that ``encode_rows`` has no form for, before any data is read."""
    if t.kind == "union":
        if t.nullable_branch is None:
            raise SchemaError(f"{where}: only unions of null and one type can be encoded")
        check_encodable(t.nullable_branch, where)
    elif t.kind == "record":
        for f in t.fields:
            check_encodable(f.type, f"{where}.{f.name}".lstrip("."))
    elif t.kind not in ("null", "boolean", "int", "long", "enum", "string", "bytes"):
        raise SchemaError(f"{where}: type {t.kind} cannot be encoded")


def encode_rows(rows: pa.StructArray, record: AvroType, header: bytes = b"") -> pa.Array:
    """Each row's body under ``record``, after ``header``. Timestamps and enum symbols come as numbers."""
    everyone = np.ones(len(rows), bool)
    pieces = [_same_bytes(header, everyone), *_pieces(rows, record, everyone, "")]
    offsets = np.zeros(len(rows) + 1, np.int64)
    np.cumsum(sum(p.sizes for p in pieces), out=offsets[1:])
    buffer, at = np.empty(offsets[-1], np.uint8), offsets[:-1].copy()
    for piece in pieces:
        piece.fill(buffer, at)
        at += piece.sizes
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(buffer)]).cast(pa.binary())
