"""Vector codes against plain k-means, on vectors made for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanroll.llm.anchor_balls import assign, build_tree, entry_sums
from loanroll.llm.vector_codes import compress_vectors

SCHEMA = "vec_id bigint, vector array<double>, label string, codes int"


def nearest_by_hand(points, entries):
    square = ((points[:, None] - entries[None]) ** 2).sum(2)
    return square.argmin(1), square.min(1)


@pytest.mark.parametrize("n", [1, 5, 31, 32, 700, 3000])
def test_trees_assign_like_brute_force(n):
    rng = np.random.default_rng(n)
    points = np.floor(rng.normal(size=(n, 4)) * 3 + rng.integers(0, 4, (n, 1)) * 40).astype(np.int64)
    points[rng.integers(0, n, n // 3)] = points[0]
    tree = build_tree(points)
    entries = points[rng.integers(0, n, 20)]  # equal entries tie
    entry, square = nearest_by_hand(points, entries)
    found = assign(tree, entries)
    assert (found[0] == entry).all() and (found[1] == square).all()
    count, total = entry_sums(tree, entries)
    assert (count == np.bincount(entry, minlength=20)).all()
    assert all((total[e] == points[entry == e].sum(0)).all() for e in range(20))


def test_points_in_clusters_are_mostly_assigned_by_whole_balls(monkeypatch):
    rng = np.random.default_rng(5)
    points = np.floor(rng.normal(size=(4000, 4)) + rng.integers(0, 4, (4000, 1)) * 1000).astype(np.int64)
    compared = []
    monkeypatch.setattr("loanroll.llm.anchor_balls._nearest", lambda t, e, balls, left: (compared.append(t.count[balls].sum()), (np.zeros(0, int),) * 2)[1])
    entry_sums(build_tree(points), np.arange(4)[:, None] * np.full(4, 1000))
    assert sum(compared) == 0


def codes_by_hand(rows, parts, entries, rounds):
    kept = sorted((i, v) for i, v, *_ in rows if i is not None and v is not None)
    cube = np.array([v for _, v in kept]).astype(np.int64).reshape(len(kept), parts, -1)
    codes, errors, books = [], 0, []
    for part in range(parts):
        points, book = cube[:, part], cube[:entries, part].copy()
        for _ in range(rounds):
            entry, _ = nearest_by_hand(points, book)
            for e in set(entry.tolist()):
                book[e] = points[entry == e].sum(0) // (entry == e).sum()
        entry, square = nearest_by_hand(points, book)
        codes.append(entry)
        errors = errors + square
        books.append(book)
    return {i: (list(map(int, c)), int(e)) for (i, _), c, e in zip(kept, zip(*codes), errors)}, np.array(books)


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in np.floor(rng.normal(size=12) * 20 - 3)], None if i % 3 else "hot", 7) for i in rng.permutation(500)]
    rows += [(1000 + i, rows[0][1], "same", None) for i in range(40)] + [(2000, None, "null", 1), (None, rows[0][1], "no id", 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("codes", "other").repartition(5)
    found = compress_vectors(vectors, parts=4, entries=16)
    expected, books = codes_by_hand(rows, 4, 16, 2)
    assert found.rows.columns == ["vec_id", "label", "other", "codes", "code_error"]
    assert {r.vec_id: (r.codes, r.code_error) for r in found.rows.collect()} == expected
    assert (found.codebooks == books).all()
    labels = {r[0]: r[2] for r in rows if r[0] is not None and r[1]}
    assert {r.vec_id: r.label for r in found.rows.collect()} == labels


def test_few_vectors_and_none(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0, 3.0], None, None), (2, [], None, None)], SCHEMA).drop("codes")
    rows = {r.vec_id: (r.codes, r.code_error) for r in compress_vectors(two, parts=2).rows.collect()}
    assert rows == {1: ([0, 0], 0), 2: ([1, 1], 0)}
    assert compress_vectors(two.where(F.lit(False))).rows.count() == 0
