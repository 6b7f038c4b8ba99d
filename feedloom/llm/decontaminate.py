"""Removing benchmark passages from training documents.

The benchmark's word windows go to every executor as a hash set; documents are
scanned where they lie, without a shuffle. A benchmark larger than one set may
be is cut into blocks, and each document passes all of them in turn.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm import tokens

WINDOW = 10
# Benchmark text in one broadcast set.
BLOCK_BYTES = 16_000_000

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_starts", T.ArrayType(T.LongType())),
        T.StructField("hit_ends", T.ArrayType(T.LongType())),
        T.StructField("clean_text", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)

_WORD = tokens.word_bytes(tokens.NOT_ALPHANUMERIC)


def _words(column: pa.Array) -> tuple[np.ndarray, tokens.Words]:
    data, offsets = tokens.utf8(column)
    data = tokens.LOWER[data]
    return data, tokens.Words(data, offsets, _WORD)


def window_set(items: list[tuple[str | None, str]], window: int = WINDOW) -> dict[int, tuple[np.ndarray, dict]]:
    """By window length, the sorted hashes of all windows and, by the
    window's words, the items that hold it."""
    found: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    hashes: dict[int, set] = defaultdict(set)
    data, words = _words(pa.array([text for _, text in items], pa.string()))
    texts = [data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
    for row, (item, _) in enumerate(items):
        start, stop = int(words.rows[row]), int(words.rows[row + 1])
        if start == stop:
            continue
        n = min(window, stop - start)
        hashes[n].update(tokens.sequence_hashes(words.hashes[start:stop], n).tolist())
        for i in range(start, stop - n + 1):
            found[n][b" ".join(texts[i : i + n])] |= {item} - {None}
    return {n: (np.array(sorted(hashes[n]), np.uint64), dict(found[n])) for n in found}


def _scan(batch: pa.RecordBatch, text: str, windows: dict) -> list[pa.Array]:
    data, words = _words(batch.column(text))
    n_rows = batch.num_rows
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
    items: dict[int, set] = defaultdict(set)
    for n, (hashes, known) in windows.items():
        sequence = tokens.sequence_hashes(words.hashes, n)
        low = np.zeros(1 << 20, bool)  # most windows miss this table, which fits the cache
        low[hashes & np.uint64(0xFFFFF)] = True
        maybe = np.flatnonzero(low[sequence & np.uint64(0xFFFFF)])
        place = np.minimum(np.searchsorted(hashes, sequence[maybe]), len(hashes) - 1)
        maybe = maybe[hashes[place] == sequence[maybe]]
        rows = np.searchsorted(words.rows, maybe, "right") - 1
        for i, row in zip(maybe.tolist(), rows.tolist()):
            if i + n > words.rows[row + 1]:
                continue
            key = b" ".join(data[words.starts[j] : words.ends[j]].tobytes() for j in range(i, i + n))
            if key in known:
                spans[row].append((i - int(words.rows[row]), i + n - int(words.rows[row])))
                items[row] |= known[key]
    starts, ends = [[] for _ in range(n_rows)], [[] for _ in range(n_rows)]
    for row, found in spans.items():
        a, b = tokens.merge(*np.array(found).T)
        starts[row], ends[row] = a.tolist(), b.tolist()
    of_list = pa.list_(pa.int64())
    return [
        pa.array(np.diff(words.rows), pa.int64()),
        pa.array(starts, of_list),
        pa.array(ends, of_list),
        _without(batch.column(text), words, starts, ends),
        pa.array([sorted(items[row]) if row in items else [] for row in range(n_rows)], pa.list_(pa.string())),
    ]


def _without(column: pa.Array, words: tokens.Words, starts: list, ends: list) -> pa.Array:
    """The texts without the hit words and what stands between them."""
    if not any(starts):
        return column.cast(pa.string())
    data, offsets = tokens.utf8(column)
    texts = column.cast(pa.string()).to_pylist()
    for row, found in enumerate(starts):
        if found:
            at, kept, first = int(offsets[row]), [], int(words.rows[row])
            for a, b in zip(found, ends[row]):
                kept.append(data[at : words.starts[first + a]].tobytes())
                at = int(words.ends[first + b - 1])
            kept.append(data[at : offsets[row + 1]].tobytes())
            texts[row] = b"".join(kept).decode("utf-8", "replace")
    return pa.array(texts, pa.string())


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` plus a struct column ``found`` for each document: its number of words, the
    ranges of words that occur in a benchmark window, the text without them,
    and the ids (as strings) of the items it holds.

    Words are runs of letters, digits and non-ASCII characters; ASCII case is
    ignored. A window is ``window`` consecutive words of an item, or all words
    of a shorter one. A null text has no words and stays null; an item without
    words matches nothing; one without an id counts, but is not listed; an empty benchmark leaves every text as it
    is. Every other column is passed on, but a column ``found`` is replaced.
    """
    docs = docs.drop("found")
    items = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(item_text).alias("t")).dropna(subset=["t"])
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block)
        windows = window_set([(r.i, r.t) for r in part.collect()], window)
        source = docs if result is None else result
        scanned = _apply(source, text, windows, f"found_{block}")
        result = scanned
    if blocks == 1:
        return result.withColumnRenamed("found_0", "found")
    return _union_blocks(result, text, blocks)


def _apply(docs: DataFrame, text: str, windows: dict, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, FOUND)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.pieces(batches, text):
            found = pa.StructArray.from_arrays(_scan(batch, text, shared.value), names=FOUND.names)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, name])

    return docs.mapInArrow(scan, schema)


def _union_blocks(docs: DataFrame, text: str, blocks: int) -> DataFrame:
    """One ``found`` from those of several benchmark blocks."""
    names = [f"found_{i}" for i in range(blocks)]
    schema = T.StructType([*[f for f in docs.schema.fields if f.name not in names], T.StructField("found", FOUND)])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.pieces(batches, text):
            _, words = _words(batch.column(text))
            found = [batch.column(n).to_pylist() for n in names]
            starts, ends, items = [], [], []
            for row in zip(*found):
                a, b = tokens.merge(
                    np.array([x for f in row for x in f["hit_starts"]], np.int64),
                    np.array([x for f in row for x in f["hit_ends"]], np.int64),
                )
                starts.append(a.tolist())
                ends.append(b.tolist())
                items.append(sorted({x for f in row for x in f["items"]}))
            of_list = pa.list_(pa.int64())
            united = [
                pa.array(np.diff(words.rows), pa.int64()), pa.array(starts, of_list), pa.array(ends, of_list),
                _without(batch.column(text), words, starts, ends), pa.array(items, pa.list_(pa.string())),
            ]
            keep = [n for n in batch.schema.names if n not in names]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in keep], pa.StructArray.from_arrays(united, names=FOUND.names)], names=[*keep, "found"]
            )

    return docs.mapInArrow(unite, schema)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark,
    and which items it holds (as a digest of their sorted ids)."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    n_hit = F.aggregate(F.arrays_zip("found.hit_starts", "found.hit_ends"), F.lit(0).cast("long"), lambda n, x: n + x.hit_ends - x.hit_starts)
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.size("found.hit_starts") > 0).alias("contaminated"),
    )
