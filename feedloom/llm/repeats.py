"""Where the documents of a corpus repeat each other, for windows of a fixed length.

A document is a sequence of tokens (bytes or words), a window ``window``
consecutive tokens of it. The smallest hash among the short sequences inside a
window, its anchor, depends on nothing but the window, so equal windows have
equal anchors. Neighbouring windows mostly share one: such a run is one row,
and its anchor is the key that brings equal windows together.

1. Runs whose anchor occurs once are dropped; runs equal in full to an earlier
   one are repeats. That needs no text.
2. The other runs fetch their tokens, and an index of each group of runs (the
   caller's) finds which windows occurred before.
3. The repeated ranges return to their documents.

Runs that repeat within one task are merged before they are shuffled. An anchor
with very many different runs is cut up into single windows, each keyed by its
own content, so that no group has to fit one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import tokens
from feedloom.llm.storage import stored

# Different runs of one anchor that are compared in one task.
GROUP_RUNS = 4_000
BLOCK_ROWS = 200_000
COMPARED_ROWS = 10_000

# Finds, in runs sorted by group and then by place, the windows that occurred before.
Finder = Callable[["Runs"], np.ndarray]


@dataclass(frozen=True)
class Unit:
    """How a text is cut into tokens, and what counts as a repeat."""

    window: int
    anchor: int  # tokens hashed together to choose the anchor
    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]  # token values and row offsets
    width: str  # numpy type of a token sent to another task
    within_document: bool  # whether an earlier place in the same document counts


@dataclass
class Runs:
    """Runs of windows with their tokens; windows of run ``i`` start at tokens
    0 to ``counts[i] - 1`` of ``tokens[offsets[i]:offsets[i + 1]]``."""

    groups: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


def _runs(values: np.ndarray, rows: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """Anchor key, row, first window and number of windows of each run."""
    hashes = tokens.sequence_hashes(values, unit.anchor)
    places = np.arange(len(hashes), dtype=np.uint64)
    high = np.uint64(0xFFFFFFFF00000000)
    least = tokens.sliding_min((hashes & high) | places, unit.window - unit.anchor + 1) & ~high
    windows = tokens.full_windows(rows, unit.window)
    if not len(windows):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none
    anchors = least[windows].astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(windows) != 1)])
    starts = windows[first]
    counts = np.diff(np.r_[first, len(windows)])
    return hashes[anchors[first]], np.searchsorted(rows, starts, "right") - 1, starts, counts


def _content(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the tokens in each range."""
    power, inverse = tokens._powers(1 << max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(tokens.mix(values) * power[: len(values)], out=sums[1:])
    return tokens.mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _repeats(groups: np.ndarray, docs: np.ndarray, starts: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """For equal contents (``groups``), which rows come after the first place, and which are first."""
    order = np.lexsort((starts, docs, groups))
    g, d, s = groups[order], docs[order], starts[order]
    new = np.r_[True, g[1:] != g[:-1]]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = d != d[first]
    if unit.within_document:
        later |= s != s[first]
    repeated, leads = np.zeros(len(groups), bool), np.zeros(len(groups), bool)
    repeated[order] = later
    leads[order] = new
    return repeated, leads


def key_blocks(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """A stream sorted by ``key`` in tables of about ``rows`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if size + len(keys) >= rows:
            changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            cut = int(changes[-1]) if len(changes) else 0
            if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _numpy(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return table.column(name).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column(name).to_numpy()


def _anchored(docs: DataFrame, text: str, unit: Unit) -> DataFrame:
    """Every run of windows; ``state`` is ``repeat`` for those already known to be one."""

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.pieces(batches, text):
            values, rows = unit.read(batch.column(text))
            keys, row, starts, counts = _runs(values, rows, unit)
            if not len(keys):
                continue
            content = _content(values, starts, starts + counts + unit.window - 1) ^ keys
            doc = _numpy(batch, "doc")[row]
            starts = starts - rows[row]
            repeated, _ = _repeats(content, doc, starts, unit)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc), pa.array(starts.astype(np.int32)),
                 pa.array(np.where(repeated, -counts, counts).astype(np.int16))],
                names=["key", "content", "doc", "start", "n"],
            )

    return docs.mapInArrow(anchored, "key long, content long, doc long, start int, n short")


def _sorted_out(runs: DataFrame, unit: Unit) -> DataFrame:
    """Runs that repeat an earlier one in full (``wide`` null), and those whose
    anchor also has other runs (``wide``: more than one task should compare)."""

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_blocks(batches, "key", BLOCK_ROWS):
            keys, content, doc, start, n = (_numpy(block, c) for c in ("key", "content", "doc", "start", "n"))
            repeated, leads = _repeats(content, doc, start, unit)
            repeated |= n < 0
            new = np.r_[True, keys[1:] != keys[:-1]]
            group = np.cumsum(new) - 1
            different = np.bincount(group, leads)[group]
            compared = ~repeated & (different > 1)
            out = repeated | compared
            wide = pa.array((different > GROUP_RUNS)[out], mask=repeated[out])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[out]), pa.array(doc[out]), pa.array(start[out]), pa.array(np.abs(n[out])), wide],
                names=["key", "doc", "start", "n", "wide"],
            )

    # What is known already needs no company: it stays out of its anchor's task.
    place = F.when(F.col("n") > 0, F.col("key")).otherwise(F.xxhash64("doc", "start"))
    dealt = runs.withColumn("key", place).repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(sort_out, "key long, doc long, start int, n short, wide boolean")


def _with_tokens(docs: DataFrame, text: str, wanted: DataFrame, unit: Unit) -> DataFrame:
    """The ``wanted`` runs with their tokens, wide ones as single windows."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.pieces(batches, text):
            values, rows = unit.read(batch.column(text))
            lists = batch.column("runs")
            flat = lists.flatten()
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            key, start, n, wide = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            start = start.astype(np.int64) + rows[row]
            single = np.repeat(np.flatnonzero(wide), n[wide.astype(bool)])
            if len(single):
                step = np.arange(len(single)) - np.repeat(np.r_[0, np.cumsum(n[wide.astype(bool)])[:-1]], n[wide.astype(bool)])
                at = start[single] + step
                narrow = ~wide.astype(bool)
                key = np.r_[key[narrow], _content(values, at, at + unit.window).view(np.int64)]
                row, start, n = np.r_[row[narrow], row[single]], np.r_[start[narrow], at], np.r_[n[narrow], np.ones(len(at), n.dtype)]
            doc = _numpy(batch, "doc")[row]
            repeated = np.zeros(len(key), bool)
            if len(single):
                tail = len(key) - len(single)
                repeated[tail:], _ = _repeats(key[tail:], doc[tail:], start[tail:], unit)
                key = np.where(repeated, tokens.mix(start.view(np.uint64)).view(np.int64), key)  # they need no company
            length = np.where(repeated, 0, n.astype(np.int64) + unit.window - 1)
            offsets = np.r_[0, np.cumsum(length)]
            pick = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
            sent = np.ascontiguousarray(values[pick].astype(unit.width))
            sized = (offsets * sent.itemsize).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(sized), pa.py_buffer(sent)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(doc), pa.array((start - rows[row]).astype(np.int32)), pa.array(n.astype(np.int16)), held],
                names=["key", "doc", "start", "n", "tokens"],
            )

    runs = wanted.groupBy("doc").agg(F.collect_list(F.struct("key", "start", "n", "wide")).alias("runs"))
    # Merged at any size, since the runs grow with the documents.
    return docs.hint("merge").join(runs, "doc").mapInArrow(fetch, "key long, doc long, start int, n short, tokens binary")


def _compared(runs: DataFrame, unit: Unit, find: Finder) -> DataFrame:
    """The ranges of tokens that ``find`` sees repeated."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_blocks(batches, "key", COMPARED_ROWS):
            key, doc, start, n = (_numpy(block, c) for c in ("key", "doc", "start", "n"))
            held = block.column("tokens").combine_chunks()
            held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
            _, sizes, data = held.buffers()
            itemsize = np.dtype(unit.width).itemsize
            offsets = np.frombuffer(sizes, np.int32)[held.offset : held.offset + len(held) + 1].astype(np.int64) // itemsize
            known = np.diff(offsets) == 0  # repeats that were found while the tokens were fetched
            order = np.flatnonzero(~known)
            order = order[np.lexsort((start[order], doc[order], key[order]))]
            length = np.diff(offsets)[order]
            to = np.r_[0, np.cumsum(length)]
            pick = np.arange(to[-1]) + np.repeat(offsets[:-1][order] - to[:-1], length)
            values = np.frombuffer(data or b"", unit.width)[pick]
            runs = Runs(key[order], doc[order], start[order].astype(np.int64), n[order].astype(np.int64), values, to)
            window = np.arange(runs.counts.sum()) + np.repeat(runs.starts - np.r_[0, np.cumsum(runs.counts)[:-1]], runs.counts)
            owner = np.repeat(runs.docs, runs.counts)
            hit = find(runs) if len(order) else np.zeros(0, bool)
            window, owner = np.r_[window[hit], start[known]], np.r_[owner[hit], doc[known]]
            if not len(window):
                continue
            order = np.lexsort((window, owner))
            window, owner = window[order], owner[order]
            new = np.r_[True, (owner[1:] != owner[:-1]) | (np.diff(window) > 1)]
            last = np.r_[new[1:], True]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner[new]), pa.array(window[new].astype(np.int32)), pa.array((window[last] + unit.window).astype(np.int32))],
                names=["doc", "start", "end"],
            )

    dealt = runs.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(compare, "doc long, start int, end int")


def with_repeats(docs: DataFrame, doc_id: str, text: str, unit: Unit, find: Finder) -> DataFrame:
    """``docs`` plus an array column ``repeats`` of (``start``, ``end``) token ranges
    that occurred before, unsorted and overlapping; null if there are none.

    Ids are integers; they give the order. A row without an id repeats nothing
    and is repeated by nothing. Rows that share an id count as one document:
    copies among them don't repeat each other, and what is found in one of
    them holds for the same place in all.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), text).where(f"{doc_id} is not null and {text} is not null")
    found = stored(_sorted_out(_anchored(texts, text, unit), unit), "repeats")
    runs = _with_tokens(texts, text, found.where("wide is not null"), unit)
    compared = _compared(runs, unit, find)
    whole = found.where("wide is null").select("doc", "start", (F.col("start") + F.col("n") + (unit.window - 1)).cast("int").alias("end"))
    spans = whole.union(compared).groupBy(F.col("doc").alias("__doc")).agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    return docs.drop("repeats").hint("merge").join(spans, F.col(doc_id).cast("long") == F.col("__doc"), "left").drop("__doc")


def spans_of(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per row of a ``repeats`` column, its merged ranges."""
    for row in column:
        if row.is_valid:
            yield tokens.merge(row.values.field(0).to_numpy().astype(np.int64), row.values.field(1).to_numpy().astype(np.int64))
        else:
            yield np.zeros(0, np.int64), np.zeros(0, np.int64)
