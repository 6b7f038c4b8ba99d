"""Vectorized decoding of registry-framed Avro over Arrow batches.

Used through ``mapInArrow``: Spark partitions the messages and hands each
task Arrow record batches; this module walks all bodies of a batch at once,
one field at a time, with numpy array operations (no per-row Python). Every
row keeps its own byte position; a read gathers the bytes at all positions in
one step, so the cost per field is a few array passes over the batch.

Malformed bodies (ending early, bad union index, negative length, an int out
of range) mark the row ``bad_body`` instead of failing the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from feedloom.functions.avro_schema import AvroType, SchemaError

HEADER_BYTES = 5


class _Walk:
    """Positions and error flags of the rows being decoded with one schema."""

    def __init__(self, data: np.ndarray, pos: np.ndarray, end: np.ndarray, live: np.ndarray):
        self.data = data
        self.pos = pos.astype(np.int64)
        self.end = end.astype(np.int64)
        self.live = live.copy()
        self.err = np.zeros(len(pos), dtype=bool)

    def _byte(self, idx: np.ndarray) -> np.ndarray:
        if len(self.data) == 0:
            return np.zeros(len(idx), dtype=np.int64)
        return self.data[np.minimum(idx, len(self.data) - 1)].astype(np.int64)

    def varint(self, act: np.ndarray) -> np.ndarray:
        """Zigzag varints at the positions of the active rows."""
        rows = np.flatnonzero(act)
        raw = np.zeros(len(rows), dtype=np.uint64)
        p = self.pos[rows]
        e = self.end[rows]
        going = np.ones(len(rows), dtype=bool)
        ok = np.zeros(len(rows), dtype=bool)
        for k in range(10):
            if not going.any():
                break
            at = p + k
            inb = at < e
            b = np.where(going & inb, self._byte(at), 0).astype(np.uint64)
            raw |= np.where(going & inb, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
            stop = going & inb & (b < 0x80)
            ok |= stop
            self.pos[rows[stop]] = at[stop] + 1
            going = going & inb & (b >= 0x80)
        self.err[rows[~ok]] = True
        value = (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(np.int64)
        out = np.zeros(len(act), dtype=np.int64)
        out[rows] = value
        return out

    def boolean(self, act: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero(act)
        inb = self.pos[rows] < self.end[rows]
        self.err[rows[~inb]] = True
        out = np.zeros(len(act), dtype=bool)
        good = rows[inb]
        out[good] = self._byte(self.pos[good]) == 1
        self.pos[good] += 1
        return out

    def slice(self, act: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, length) of a length-prefixed byte run for active rows."""
        ok = act & ~self.err & (length >= 0) & (self.pos + length <= self.end)
        self.err |= act & ~self.err & ~ok
        start = np.where(ok, self.pos, 0)
        n = np.where(ok, length, 0)
        self.pos = np.where(ok, self.pos + n, self.pos)
        return start, n


def _gather(data: np.ndarray, start: np.ndarray, n: np.ndarray, valid: np.ndarray, string: bool) -> pa.Array:
    """A string/binary Arrow array of the byte runs ``data[start:start+n]``."""
    n = np.where(valid, n, 0)
    offsets = np.zeros(len(n) + 1, dtype=np.int64)
    np.cumsum(n, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        idx = np.repeat(start - offsets[:-1], n) + np.arange(total, dtype=np.int64)
        body = data[idx].tobytes()
    else:
        body = b""
    typ = pa.large_string() if string else pa.large_binary()
    validity = pa.py_buffer(np.packbits(valid, bitorder="little").tobytes())
    arr = pa.Array.from_buffers(typ, len(n), [validity, pa.py_buffer(offsets.tobytes()), pa.py_buffer(body)],
                                null_count=int((~valid).sum()))
    return arr.cast(pa.string() if string else pa.binary())


def _read(walk: _Walk, t: AvroType, act: np.ndarray, out: dict, path: tuple[str, ...]) -> pa.Array | None:
    """Decode one value of type ``t`` for active rows; records fill ``out``."""
    act = act & ~walk.err
    if t.kind == "record":
        for f in t.fields:
            out[path + (f.name,)] = _read(walk, f.type, act, out, path + (f.name,))
        return None
    if t.kind == "union":
        inner = t.nullable_branch
        if inner is None:
            raise SchemaError(f"{'.'.join(path)}: only unions of null and one type can be decoded")
        idx = walk.varint(act)
        bad = act & ~walk.err & ((idx < 0) | (idx > 1))
        walk.err |= bad
        value_index = 1 - [b.kind for b in t.branches].index("null")
        return _read(walk, inner, act & ~walk.err & (idx == value_index), out, path)
    if t.kind == "null":
        return pa.nulls(len(act))
    if t.kind == "boolean":
        v = walk.boolean(act)
        return pa.array(v, mask=~(act & ~walk.err))
    if t.kind in ("int", "long", "enum"):
        v = walk.varint(act)
        if t.kind == "int":
            walk.err |= act & ~walk.err & ((v < -(2**31)) | (v > 2**31 - 1))
        valid = act & ~walk.err
        if t.kind == "enum":
            walk.err |= valid & ((v < 0) | (v >= len(t.symbols)))
            valid = act & ~walk.err
            syms = np.array(t.symbols, dtype=object)
            return pa.array(np.where(valid, syms[np.clip(v, 0, len(t.symbols) - 1)], None), type=pa.string())
        if t.kind == "int":
            return pa.array(np.where(valid, v, 0).astype(np.int32), mask=~valid)
        return pa.array(np.where(valid, v, 0), type=pa.int64(), mask=~valid)
    if t.kind in ("string", "bytes"):
        n = walk.varint(act)
        start, length = walk.slice(act, n)
        valid = act & ~walk.err
        return _gather(walk.data, start, length, valid, t.kind == "string")
    raise SchemaError(f"{'.'.join(path) or 'value'}: type {t.kind} cannot be decoded here")


def _struct(t: AvroType, cols: dict, path: tuple[str, ...], valid: np.ndarray) -> pa.StructArray:
    arrays, names = [], []
    for f in t.fields:
        ft = f.type.nullable_branch or f.type
        sub = path + (f.name,)
        arrays.append(_struct(ft, cols, sub, valid) if ft.kind == "record" else cols[sub])
        names.append(f.name)
    return pa.StructArray.from_arrays(arrays, names=names, mask=pa.array(~valid))


def decode_batch(values: pa.Array, writers: dict[int, tuple[AvroType, pa.DataType]]):
    """Decode one Arrow array of framed values; ``writers`` holds each schema
    with the Arrow type of its records.

    Returns (schema_id int32 array, fault string array, {writer id: struct
    array}); a writer's struct is null on rows of other writers and on faulty
    rows.
    """
    values = values.cast(pa.large_binary())
    n = len(values)
    null = np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    bufs = values.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64)[values.offset:values.offset + n + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, dtype=np.uint8)
    begin, end = offsets[:-1], offsets[1:]
    size = end - begin
    fault = np.full(n, None, dtype=object)
    short = ~null & (size < HEADER_BYTES)
    fault[short] = "too_short"
    head_ok = ~null & ~short
    first = np.where(head_ok, data[np.minimum(begin, max(len(data) - 1, 0))] if len(data) else 0, 0)
    magic = head_ok & (first != 0)
    fault[magic] = "bad_magic"
    framed = head_ok & ~magic
    sid = np.zeros(n, dtype=np.int64)
    for k in range(4):
        sid = (sid << 8) | np.where(framed, data[np.minimum(begin + 1 + k, max(len(data) - 1, 0))] if len(data) else 0, 0)
    sid = np.where(sid >= 2**31, sid - 2**32, sid)
    accepted = framed & np.isin(sid, list(writers))
    fault[framed & ~accepted] = "unknown_schema"
    records = {}
    for wid, (schema, arrow_type) in writers.items():
        mine = accepted & (sid == wid)
        if not mine.any():
            records[wid] = pa.nulls(n, arrow_type)
            continue
        walk = _Walk(data, begin + HEADER_BYTES, end, mine)
        cols: dict = {}
        _read(walk, schema, mine, cols, ())
        fault[mine & walk.err] = "bad_body"
        records[wid] = _struct(schema, cols, (), mine & ~walk.err)
    sid_arr = pa.array(sid.astype(np.int32), mask=~(framed))
    return sid_arr, pa.array(fault, type=pa.string()), records


def decode_column(batches, writers: dict[int, tuple[AvroType, pa.DataType]], out_names: list[str]):
    """``mapInArrow`` body: the last column of each batch, the framed values,
    replaced by a header id, a fault and one struct per writer schema."""
    for batch in batches:
        *kept, values = batch.columns
        sid, fault, records = decode_batch(values, writers)
        arrays = kept + [sid, fault] + [records[w] for w in sorted(writers)]
        yield pa.RecordBatch.from_arrays(arrays, names=out_names)
