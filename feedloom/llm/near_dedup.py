"""Groups of near-duplicate documents by circulant MinHash.

Two permutations give a whole signature: the first scatters the shingles over
a circle of 2^32 places, the second is read at each place shifted by 0, 1, 2...
The least value at each shift is one coordinate. Bands of coordinates find
candidates, and the full shingle sets decide.

Large buckets are settled in two steps. Every member is compared with a few
central ones, which joins most of a group of copies. What is still apart is
compared with all others of its bucket by bitmaps that never miss a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import tokens
from feedloom.llm.components import connected_components
from feedloom.llm.repeats import key_blocks
from feedloom.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# 24 bands of 5 coordinates: of pairs with similarity 0.8, one in 14,000 shares
# no band; at 0.85, one in a million.
BANDS = 24
BAND_ROWS = 5
LEADERS = 6  # of a bucket, that its members are compared with first
BLOCK_ROWS = 2_000  # of a bucket, that one task compares with as many others
MAX_BITS = 1 << 15  # of a bitmap; sets of more shingles fill it and are compared in full more often

_WORD = tokens.word_bytes(tokens.SPACES)


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the sorted hashes of its distinct shingles, concatenated, and
    the row offsets. A text of fewer than ``n`` words has one shingle of all
    its words, a text without words none."""
    data, offsets = tokens.utf8(column)
    words = tokens.Words(tokens.LOWER[data], offsets, _WORD)
    windows = tokens.sequence_hashes(words.hashes, n)
    sets = []
    for start, stop in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if stop - start >= n:
            sets.append(np.unique(windows[start : stop - n + 1]))
        else:
            sets.append(tokens.sequence_hashes(words.hashes[start:stop], stop - start) if stop > start else words.hashes[:0])
    return np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])]


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit values."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def circulant_signatures(values: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates for each non-empty set."""
    places = (tokens.mix(values) >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((size, len(offsets) - 1), np.uint32)
    for shift in range(size):
        signature[shift] = np.minimum.reduceat(_permute(places + np.uint32(shift)), offsets[:-1])
    return signature.T


def parity_bits(values: np.ndarray) -> bytes:
    """For each place of a bitmap, whether an odd number of the set's shingles
    fall on it. Shingles that two sets share cancel out, so their bitmaps
    differ in at most as many places as the sets do in shingles."""
    size = min(MAX_BITS, max(64, 1 << (4 * len(values) - 1).bit_length()))
    counts = np.bincount((values & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _folded(parity: bytes, size: int) -> np.ndarray:
    """The same set's bitmap of only ``size`` bytes, as 64-bit values."""
    bits = np.frombuffer(parity, np.uint64)
    while bits.nbytes > size:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def _sketches(docs: DataFrame, doc_id: str, text: str, n: int, bands: int, rows: int) -> DataFrame:
    """Per document: size, digest and bitmap of its shingle set, and a key per band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.pieces(batches, text):
            values, offsets = shingle_sets(batch.column(text), n)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            digest = np.zeros((2, batch.num_rows), np.uint64)
            keys = np.zeros((batch.num_rows, bands), np.uint64)
            if len(full):
                starts = np.r_[offsets[:-1][full], len(values)]
                digest[0, full] = np.add.reduceat(tokens.mix(values), starts[:-1])
                digest[1, full] = np.add.reduceat(tokens.mix(values ^ np.uint64(0x5851F42D4C957F2D)), starts[:-1])
                coordinates = circulant_signatures(values, starts, bands * rows).astype(np.uint64)
                for band in range(bands):
                    key = np.full(len(full), band + 1, np.uint64)
                    for row in range(band * rows, band * rows + rows):
                        key = tokens.mix(key * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, row])
                    keys[full, band] = key
            flat = pa.array(keys.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(doc_id),
                    pa.array(sizes, pa.int64()),
                    pa.array(digest[0].view(np.int64)),
                    pa.array(digest[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, bands, dtype=np.int32), flat),
                    pa.array([parity_bits(values[a:b]) if b > a else None for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
                ],
                names=["id", "n_shingles", "d1", "d2", "bands", "parity"],
            )

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(sketch, f"id {id_type}, n_shingles long, d1 long, d2 long, bands array<long>, parity binary")


def _shingles(docs: DataFrame, doc_id: str, text: str, wanted: DataFrame, n: int) -> DataFrame:
    """The full shingle sets of the ``wanted`` documents (``class_id``)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.pieces(batches, text):
            values, offsets = shingle_sets(batch.column(text), n)
            found = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), found], names=["id", "shingles"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    needed = wanted.select(F.col("class_id").alias(doc_id))
    # Joined in the same way at any size: the ids grow with the documents.
    found = docs.select(doc_id, text).hint("merge").join(needed, doc_id, "left_semi").mapInArrow(sets, f"id {id_type}, shingles array<long>")
    return found.dropDuplicates(["id"])


def _linked(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b")
        .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both))
        .select("a", "b")
    )


def _still_apart(buckets: DataFrame, classes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket but of different ``groups`` that may be similar enough.

    In each bucket, what is outside its largest group is compared with all
    others. A bucket is cut into blocks, and each task takes two of them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_blocks(batches, "task", BLOCK_ROWS):
            task, size, part, rest = (rows.column(c).to_numpy() for c in ("task", "size", "part", "rest"))
            parity = rows.column("parity").to_pylist()
            edges = np.flatnonzero(np.r_[True, task[1:] != task[:-1], True]).tolist()
            left, right = [], []
            for start, stop in zip(edges[:-1], edges[1:]):
                least = min(map(len, parity[start:stop]))
                bits = np.stack([_folded(p, least) for p in parity[start:stop]])
                sizes, parts = size[start:stop], part[start:stop]
                for i in np.flatnonzero(rest[start:stop]).tolist():
                    differ = np.bitwise_count(bits ^ bits[i]).sum(1, dtype=np.int64)
                    near = np.flatnonzero((parts != parts[i]) & ((100 + percent) * differ <= (100 - percent) * (sizes + sizes[i])))
                    left.append(np.full(len(near), start + i))
                    right.append(start + near)
            if left:
                ids = rows.column("class_id").combine_chunks()
                found = [ids.take(pa.array(np.concatenate(side))) for side in (left, right)]
                yield from pa.Table.from_arrays(found, names=["a", "b"]).to_batches()

    part = F.xxhash64(F.coalesce("component", "class_id"))
    named = buckets.join(groups, F.col("class_id") == F.col("node"), "left").select("key", "class_id", "size", part.alias("part"))
    named = stored(named, "near_dedup")
    parts = named.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.sum("n").alias("n"), F.count("*").alias("parts"), F.max(F.struct("n", "part"))["part"].alias("main")
    )
    unsettled = stored(parts.where("parts > 1 and n > 2").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS)), "near_dedup")
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    rows = (
        named.join(unsettled, "key").join(classes.select("class_id", "parity"), "class_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            F.xxhash64("key", F.least(block, "other"), F.greatest(block, "other")).alias("task"),
            "class_id", "size", "part", (F.col("part") != F.col("main")).alias("rest"), "parity",
        )
    )
    id_type = classes.schema["class_id"].dataType.simpleString()
    found = rows.repartition("task").sortWithinPartitions("task").mapInArrow(compare, f"a {id_type}, b {id_type}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id among
    the documents it is linked with, directly or through others) and ``kept``
    (whether it is that document).

    Two documents are linked if their shingle sets share at least ``percent``
    of their union. Words are runs of non-blank characters; ASCII case is
    ignored. Texts without words, and null texts, are linked with nothing. A
    row without an id has no component and is kept. Rows that share an id
    count as one document.

    Equal sets become one before any comparison. In each band, every class is
    compared with up to ``LEADERS`` leaders: those of its bucket that share the
    most buckets with others. They are the least edited copies of what the
    group has in common, so they link nearly all of it, and make pairs in
    proportion to its members. Classes of a bucket that are still apart are
    then compared by their bitmaps, and only likely links become rows.
    """
    sketches = stored(_sketches(docs, doc_id, text, shingle_words, bands, band_rows), "near_dedup")
    classes = stored(
        sketches.where("id is not null and n_shingles > 0").groupBy("d1", "d2")
        .agg(F.min("id").alias("class_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("parity").alias("parity")),
        "near_dedup",
    )
    members = classes.select("class_id", "size", F.explode("bands").alias("key"))
    shared = stored(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "near_dedup")
    buckets = stored(members.join(shared, "key"), "near_dedup")
    central = stored(buckets.groupBy("class_id").agg(F.sum("n").alias("mates")), "near_dedup")
    leaders = (
        buckets.join(central, "class_id")
        .groupBy("key", F.pmod(F.xxhash64("class_id", "key"), F.lit(LEADERS)).alias("slot"))
        .agg(F.max(F.struct("mates", "class_id", "size")).alias("leader"))
        .groupBy("key").agg(F.collect_list("leader").alias("leaders"))
    )
    tried = (
        buckets.join(stored(leaders, "near_dedup"), "key").select("class_id", "size", F.explode("leaders").alias("leader"))
        .where("class_id <> leader.class_id")
        .where(100 * F.least("size", "leader.size") >= percent * F.greatest("size", "leader.size"))
        .select(F.least("class_id", "leader.class_id").alias("a"), F.greatest("class_id", "leader.class_id").alias("b"))
        .distinct()
    )
    sets = stored(_shingles(docs, doc_id, text, central, shingle_words), "near_dedup")
    links = stored(_linked(sets, stored(tried, "near_dedup"), percent), "near_dedup")
    apart = stored(_still_apart(buckets, classes, connected_components(links), percent), "near_dedup")
    groups = connected_components(links.union(_linked(sets, apart, percent)))

    named = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "d1", "d2", F.coalesce("component", "class_id").alias("component_id")
    )
    result = sketches.join(stored(named, "near_dedup"), ["d1", "d2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return result.select(
        F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped where at least 85 % of their three-word shingles are shared."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, percent=85)
