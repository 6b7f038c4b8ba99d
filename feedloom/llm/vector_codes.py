"""Short codes for vectors: product quantisation with exact integer arithmetic.

Every vector is cut into equal parts, and each part is replaced by the number
of the nearest entry in a codebook of its own. Codebooks are found by rounds of
assigning parts to entries and averaging.

The parts are kept in metric trees, one per block of vectors and part. A tree
grows from the middle out: first about sqrt(n) balls around far-off points
(anchors), which are joined upwards pair by pair and split downwards in the same
way. Every ball caches its count and sum. Going down, a ball inherits the entries
that may still be nearest to some of its points, and drops those that
another entry beats for all of them. A ball with one entry left is added as a
whole; only points in mixed leaves are compared one by one. The trees are built
once and stored, and serve all rounds.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.joins import join_key_facts
from feedloom.llm.storage import stored

SCALE = 1024  # a component x becomes floor(SCALE * x)
LARGEST = 1 << 16  # components of this size or more have no code, as their squares would leave 64 bits
BLOCK = 4_096  # vectors whose parts share a tree
BLOCK_COLUMN = "__block"
LEAF = 32
EXACT = 2.0**53  # float64 holds all integers up to here


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, one row per point."""
    size = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4.0 * points.shape[1] * float(size) ** 2 < EXACT:
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p * p).sum(1)[:, None] + (e * e).sum(1) - 2 * (p @ e.T)).astype(np.int64)
    return np.stack([((points - e) ** 2).sum(1) for e in entries], axis=1)


def anchors(points: np.ndarray, count: int) -> np.ndarray:
    """For each point, which of up to ``count`` anchors is nearest to it.

    The next anchor is the farthest point of the widest ball. It can only take
    points that are farther from their own anchor than half the way between the
    two anchors, so only those are looked at."""
    pivots = [points[0]]
    owner = np.zeros(len(points), np.int64)
    far = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(pivots) < count and far.max() > 0:
        new = points[far.argmax()]
        half = np.sqrt(((np.array(pivots) - new) ** 2).sum(1)) / 2
        near = np.flatnonzero(far > half[owner])
        to_new = np.sqrt(((points[near] - new) ** 2).sum(1))
        taken = to_new < far[near]
        owner[near[taken]], far[near[taken]] = len(pivots), to_new[taken]
        pivots.append(new)
    return owner


def _joined(balls: list[tuple], centres: np.ndarray, radii: np.ndarray, sizes: np.ndarray) -> tuple:
    """One tree above ``balls``: the two whose common ball is smallest are joined first."""
    live = np.ones(len(balls), bool)

    def widths(i: int) -> np.ndarray:
        apart = np.sqrt(((centres - centres[i]) ** 2).sum(1))
        width = np.maximum((apart + radii + radii[i]) / 2, np.maximum(radii, radii[i]))
        width[~live], width[i] = np.inf, np.inf
        return width

    table = np.array([widths(i) for i in range(len(balls))])
    for _ in range(len(balls) - 1):
        i, j = divmod(int(table.argmin()), len(balls))
        radius = table[i, j]
        centres[i] = (centres[i] * sizes[i] + centres[j] * sizes[j]) / (sizes[i] + sizes[j])
        radii[i], sizes[i], live[j] = radius, sizes[i] + sizes[j], False
        balls[i] = (balls[i], balls[j])
        table[j], table[:, j] = np.inf, np.inf
        table[i] = table[:, i] = widths(i)
    return balls[int(live.argmax())]


def _grown(points: np.ndarray, rows: np.ndarray):
    """A nested tuple of balls over ``rows``; a leaf is an array of rows."""
    if len(rows) <= LEAF:
        return rows
    own = points[rows]
    owner = anchors(own, max(2, int(len(rows) ** 0.5)))
    groups = [np.flatnonzero(owner == k) for k in range(owner.max() + 1)]
    groups = [g for g in groups if len(g)]
    if len(groups) == 1:  # equal points
        return rows
    centres = np.array([own[g].mean(0) for g in groups])
    radii = np.array([np.sqrt(((own[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centres)])
    sizes = np.array([float(len(g)) for g in groups])
    return _joined([_grown(points, rows[g]) for g in groups], centres, radii, sizes)


@dataclass
class BallTree:
    """Balls by depth; ball ``b`` holds ``order[start[b]:stop[b]]``. Sums and counts are exact."""

    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    is_leaf: np.ndarray
    sums: np.ndarray
    radius: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> BallTree:
        order, balls, at = [], [], 0
        waiting = [(_grown(points.astype(np.float64), np.arange(len(points))), -1, 0)]
        while waiting:  # left to right, so that each ball's points are neighbours
            node, parent, depth = waiting.pop()
            if isinstance(node, tuple):
                balls.append([at, None, parent, depth, False])
                waiting += [(child, len(balls) - 1, depth + 1) for child in reversed(node)]
            else:
                order.append(node)
                balls.append([at, at := at + len(node), parent, depth, True])
        for ball in reversed(balls):  # a ball ends with its last child
            if ball[2] >= 0:
                balls[ball[2]][1] = max(balls[ball[2]][1] or 0, ball[1])
        order = np.concatenate(order)
        start, stop, parent, depth, is_leaf = (np.array(c) for c in zip(*balls))
        sorted_points = points[order].astype(np.int64)
        running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), sorted_points.cumsum(0)])
        sums = running[stop] - running[start]
        centres = sums / (stop - start)[:, None]
        radius = np.array([np.sqrt(((sorted_points[a:b] - c) ** 2).sum(1).max()) for a, b, c in zip(start, stop, centres)])
        return cls(order, start, stop, parent, depth, is_leaf, sums, radius)

    def owners(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """For each point, the entry nearest to it, or -1 inside a ball that one entry owns; and those
        balls as (ball, entry). Of equally near entries the first counts."""
        nearest = np.full(len(points), -1)
        whole: list[tuple[int, int]] = []
        apart = np.sqrt(squared_distances(entries, entries).astype(np.float64))
        possible = np.zeros((len(self.start), len(entries)), bool)
        # Of equal entries only the first is ever nearest.
        possible[0, np.unique(entries, axis=0, return_index=True)[1]] = True
        live = np.array([0])
        while len(live):
            centres = self.sums[live] / (self.stop - self.start)[live, None]
            away = (centres**2).sum(1)[:, None] + (entries.astype(np.float64) ** 2).sum(1) - 2 * centres @ entries.T.astype(np.float64)
            away[~possible[live]] = np.inf
            closest = away.argmin(1)
            lead = away - away[np.arange(len(live)), closest][:, None]
            slack = 1e-6 * (1 + np.abs(away).max(1, where=np.isfinite(away), initial=0))  # beyond any rounding
            possible[live] &= lead <= 2 * self.radius[live, None] * apart[closest] + slack[:, None]
            left = possible[live].sum(1)
            whole += zip(live[left == 1].tolist(), closest[left == 1].tolist())
            mixed = live[left > 1]
            leaves = mixed[self.is_leaf[mixed]]
            if len(leaves):
                sizes = (self.stop - self.start)[leaves]
                rows = self.order[np.concatenate([np.arange(a, b) for a, b in zip(self.start[leaves], self.stop[leaves])])]
                distance = squared_distances(points[rows], entries)
                distance[~np.repeat(possible[leaves], sizes, axis=0)] = np.iinfo(np.int64).max
                nearest[rows] = distance.argmin(1)
            live = np.flatnonzero(np.isin(self.parent, mixed[~self.is_leaf[mixed]]))
            possible[live] = possible[self.parent[live]]
        return nearest, whole

    def totals(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Per entry, the sum of the points nearest to it and, last, their number."""
        nearest, whole = self.owners(points, entries)
        found = np.zeros((len(entries), points.shape[1] + 1), np.int64)
        single = np.flatnonzero(nearest >= 0)
        np.add.at(found[:, :-1], nearest[single], points[single])
        np.add.at(found[:, -1], nearest[single], 1)
        for ball, entry in whole:
            found[entry, :-1] += self.sums[ball]
            found[entry, -1] += self.stop[ball] - self.start[ball]
        return found

    def nearest(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        nearest, whole = self.owners(points, entries)
        for ball, entry in whole:
            nearest[self.order[self.start[ball] : self.stop[ball]]] = entry
        return nearest


@dataclass
class VectorBlocks:
    """Vectors in blocks with their trees (``table``), and the first vectors by id, which codebooks start from."""

    table: DataFrame
    first: np.ndarray
    parts: int
    kept: list[str]


def _usable(vector) -> "F.Column":
    """Whether a vector is there and all its components are numbers that can be coded."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False)) & (F.size(vector) > 0)


def vector_blocks(rows: DataFrame, vector: str, order: str, parts: int, entries: int, keep: list[str]) -> VectorBlocks:
    """The usable vectors of ``rows`` with the columns ``keep``, in stored blocks.

    Vectors that are null or empty, or hold a component that is null, not finite or 65,536 or
    more, are left out. The first ``entries`` vectors by ``order`` (ties by
    content) are the start of the codebooks; the first one's length holds for all,
    and vectors of another length are left out as well. It has to be a multiple of ``parts``.
    """
    good = rows.where(_usable(F.col(vector))).select(*keep, F.col(vector).cast("array<double>").alias("__vector"), F.col(order).alias("__order"))
    first = [r[0] for r in good.orderBy("__order", "__vector").select("__vector").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = np.floor(np.array([v for v in first if len(v) == length], np.float64).reshape(-1, length) * SCALE).astype(np.int64)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _of_size(batches, BLOCK):
            *others, vectors = block.columns
            points = np.floor(vectors.flatten().to_numpy().reshape(-1, length) * SCALE).astype(np.int32)
            trees = [BallTree.over(part) for part in np.split(points, parts, axis=1)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in others]
            held = pa.array([_packed(points, trees)], pa.binary())
            yield pa.RecordBatch.from_arrays([*lists, held], names=[*keep, BLOCK_COLUMN])

    types = ", ".join(f"`{c}` array<{rows.schema[c].dataType.simpleString()}>" for c in keep)
    same = good.where(F.size("__vector") == length).drop("__order")
    return VectorBlocks(stored(same.mapInArrow(build, f"{types}, {BLOCK_COLUMN} binary"), "vector_codes"), start, parts, keep)


def _of_size(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``; the last one can be smaller."""
    held, size = [], 0
    for batch in batches:
        while batch.num_rows:
            piece = batch.slice(0, rows - size)
            held.append(piece)
            size, batch = size + piece.num_rows, batch.slice(piece.num_rows)
            if size == rows:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _packed(points: np.ndarray, trees: list[BallTree]) -> bytes:
    file = io.BytesIO()
    np.savez(file, points=points, **{f"{i} {name}": values for i, tree in enumerate(trees) for name, values in vars(tree).items()})
    return file.getvalue()


def _parts(column: pa.Array, parts: int) -> Iterator[list[tuple[BallTree, np.ndarray]]]:
    """Per block, each part's tree and points."""
    for held in column:
        arrays = np.load(io.BytesIO(held.as_py()))
        trees = [BallTree(*(arrays[f"{i} {f.name}"] for f in fields(BallTree))) for i in range(parts)]
        yield list(zip(trees, np.split(arrays["points"].astype(np.int64), parts, axis=1)))


def learn_codebooks(blocks: VectorBlocks, rounds: int) -> list[np.ndarray]:
    """A codebook per part after ``rounds`` rounds. Averages are rounded down; an entry that is
    nearest to nothing stays as it is. Only sums per entry leave the tasks."""
    books = np.split(blocks.first, blocks.parts, axis=1)
    width = books[0].shape[1]
    sums = [f"s{i}" for i in range(width + 1)]
    for _ in range(rounds if len(blocks.first) else 0):
        shared = blocks.table.sparkSession.sparkContext.broadcast(books)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = shared.value
            found = [np.zeros((len(book), width + 1), np.int64) for book in books]
            for batch in batches:
                for block in _parts(batch.column(BLOCK_COLUMN), len(books)):
                    for total, book, (tree, points) in zip(found, books, block):
                        total += tree.totals(points, book)
            flat = np.concatenate(found)
            entry = np.arange(len(flat))
            used = flat[:, -1] > 0
            yield pa.RecordBatch.from_arrays([pa.array(entry[used]), *(pa.array(c) for c in flat[used].T)], names=["entry", *sums])

        counted = blocks.table.select(BLOCK_COLUMN).mapInArrow(count, ", ".join(f"{c} long" for c in ["entry", *sums]))
        flat = np.concatenate(books)
        for row in counted.groupBy("entry").agg(*[F.sum(c) for c in sums]).collect():  # a row per entry at most
            flat[row[0]] = np.array(row[1:-1]) // row[-1]
        books = np.split(flat, blocks.parts)
        shared.destroy()
    return books


def coded(blocks: VectorBlocks, books: list[np.ndarray]) -> DataFrame:
    """The kept columns plus ``code`` (per part the nearest entry's number, in hexadecimal digits) and
    ``error`` (the squared distances to these entries, summed)."""
    shared = blocks.table.sparkSession.sparkContext.broadcast(books)
    digits = max(1, (len(format(max(1, len(books[0]) - 1), "x"))))
    keep = blocks.kept

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            for i, block in enumerate(_parts(batch.column(BLOCK_COLUMN), len(books))):
                nearest = [tree.nearest(points, book) for book, (tree, points) in zip(books, block)]
                error = sum(((points - book[n]) ** 2).sum(1) for n, book, (_, points) in zip(nearest, books, block))
                codes = ["".join(format(n, f"0{digits}x") for n in row) for row in np.stack(nearest, axis=1).tolist()]
                kept = [batch.column(c).slice(i, 1).flatten() for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(codes), pa.array(error)], names=[*keep, "code", "error"])

    types = ", ".join(f"`{c}` {blocks.table.schema[c].dataType.elementType.simpleString()}" for c in keep)
    return blocks.table.mapInArrow(encode, f"{types}, code string, error long")


def codebooks_digest(books: list[np.ndarray]) -> str:
    """A digest of all entries as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding's code and error, next to the error of all embeddings with its label."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    blocks = vector_blocks(rows, "embedding", "vec_id", parts=4, entries=256, keep=["vec_id", "label"])
    books = learn_codebooks(blocks, rounds=4)
    # A label as text, so that nulls are together.
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    codes = stored(coded(blocks, books).withColumn("group", label).drop("label"), "vector_codes")
    sums = codes.groupBy("group").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    return join_key_facts(codes, sums, "group", "n").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
