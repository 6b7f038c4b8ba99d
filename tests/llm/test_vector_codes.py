"""Vector codes against comparing every part with every entry, on vectors made up for these tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from feedloom.llm import vector_codes


def _brute_force(rows, parts=4, entries=256, rounds=4):
    """Codes and errors by row, and the codebooks, from (id, vector) rows."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1]))
    points = np.floor(np.array([v for _, v in rows], np.float64) * 1024).astype(np.int64)
    books = [part.copy() for part in np.split(points[order[:entries]], parts, axis=1)]
    for step in range(rounds + 1):
        away = [((part[:, None] - book) ** 2).sum(2) for part, book in zip(np.split(points, parts, axis=1), books)]
        nearest = [a.argmin(1) for a in away]
        if step < rounds:
            for part, book, own in zip(np.split(points, parts, axis=1), books, nearest):
                for k in set(own.tolist()):
                    book[k] = part[own == k].sum(0) // (own == k).sum()
    return np.stack(nearest, 1), sum(a.min(1) for a in away), books


@pytest.mark.parametrize("spread", [0.02, 0.3, 40_000.0])
def test_trees_find_the_nearest_entries(spread):
    draw = np.random.default_rng(4)
    centres = draw.normal(0, spread * 10, (9, 6))
    points = np.floor((centres[draw.integers(0, 9, 3000)] + draw.normal(0, spread, (3000, 6))) * 1024).astype(np.int64)
    points[:500] = points[0]
    entries = points[draw.integers(0, 3000, 60)]
    entries[7] = entries[3]
    tree = vector_codes.BallTree.over(points)
    want = np.stack([((points - e) ** 2).sum(1) for e in entries], 1).argmin(1)
    assert (tree.nearest(points, entries) == want).all()
    totals = tree.totals(points, entries)
    assert [totals[k].tolist() for k in range(60)] == [[*points[want == k].sum(0).tolist(), int((want == k).sum())] for k in range(60)]
    _, whole = tree.owners(points, entries)
    assert any(tree.stop[b] - tree.start[b] > vector_codes.LEAF for b, _ in whole)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i % 7, [float(i % 5), -i / 3, 0.5, i * 0.001]) for i in range(40)]
    bad = [(1, None), (2, []), (3, [1.0, None, 1.0, 1.0]), (4, [nan] * 4), (5, [inf, 0.0, 0.0, 0.0]), (6, [0.0] * 3), (7, [1e30, 0.0, 0.0, 0.0])]
    rows = spark.createDataFrame([(*r, "mine") for r in good + bad], "id long, vector array<double>, block string")
    blocks = vector_codes.vector_blocks(rows, "vector", "id", parts=2, entries=5, keep=["id", "block"])
    books = vector_codes.learn_codebooks(blocks, rounds=3)
    nearest, error, want = _brute_force(good, parts=2, entries=5, rounds=3)
    assert [b.tolist() for b in books] == [b.tolist() for b in want]
    got = Counter((r.id, r.code, r.error, r.block) for r in vector_codes.coded(blocks, books).collect())
    assert got == Counter((i, "".join(map(str, n)), e, "mine") for (i, _), n, e in zip(good, nearest.tolist(), error.tolist()))


def test_no_vectors(spark):
    rows = spark.createDataFrame([(1, None)], "id long, vector array<float>")
    blocks = vector_codes.vector_blocks(rows, "vector", "id", parts=4, entries=256, keep=["id"])
    assert vector_codes.coded(blocks, vector_codes.learn_codebooks(blocks, rounds=4)).count() == 0


def test_embedding_codes(spark, tables_dir):
    rows = [r for r in spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet")).collect() if r.embedding and None not in r.embedding]
    nearest, error, books = _brute_force([(r.vec_id, r.embedding) for r in rows])
    by_label = Counter()
    for r, e in zip(rows, error.tolist()):
        by_label[r.label] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    want = sorted((r.vec_id, "".join(f"{n:02x}" for n in own), e, by_label[r.label], digest) for r, own, e in zip(rows, nearest.tolist(), error.tolist()))
    assert sorted(map(tuple, vector_codes.embedding_codes(spark, tables_dir).collect())) == want
