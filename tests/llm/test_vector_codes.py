"""Vector codes against Lloyd's rounds over all pairs of parts and entries."""

from __future__ import annotations

import numpy as np
import pytest

from wearline.llm import vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, code string"


def plain(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    x = np.floor(vectors.astype(np.float64) * 1024).astype(object).reshape(len(vectors), parts, -1)
    books = x[:entries].copy()

    def assign():
        apart = ((x[:, None] - books[None]) ** 2).sum(3)  # vector, entry, part
        return apart.argmin(1), apart.min(1).sum(1)

    for _ in range(rounds):
        chosen, _ = assign()
        for p in range(parts):
            for e in range(len(books)):
                own = x[chosen[:, p] == e, p]
                if len(own):
                    books[e, p] = [s // len(own) for s in own.sum(0)]
    return books, *assign()


@pytest.mark.parametrize(("size", "entries"), [(1.0, 12), (0.001, 5), (30_000.0, 8)])  # small values give many ties
def test_codes_equal_full_comparison(spark, size, entries, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_VALUES", 8 * 150)
    monkeypatch.setattr(vector_codes, "LEAF", 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8)) * size
    vectors = (centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 8)) * size / 20).astype(np.float32)
    vectors[100:200] = vectors[7]  # many copies of one vector
    rows = [(i, i % 3 or None, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [-float("inf")] * 8]
    rows += [(-1 - i, 0, v, "x") for i, v in enumerate(odd)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), 4, entries, 3)
    expected, chosen, errors = plain(vectors, 4, entries, 3)
    assert np.array_equal(np.stack(books, 1).astype(np.int64), expected.astype(np.int64))
    assert {r["vec_id"]: (r["label"], r["code"], r["error"]) for r in codes.collect()} == {
        i: (i % 3 or None, chosen[i].tolist(), errors[i]) for i in range(400)
    }


def test_bounds_settle_whole_nodes():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 4)) * 1000
    points = np.floor(centres[rng.integers(0, 8, 4000)] + rng.normal(size=(4000, 4)))
    points = points[vector_codes.tree_order(points, vector_codes.LEAF)]
    runs = list(vector_codes.match(points, vector_codes.EntryTree(np.floor(centres))))
    assert sorted(i for a, b, _ in runs for i in range(a, b)) == list(range(4000))
    assert sum(b - a for a, b, entries in runs if len(entries) == 1) > 3000


def test_odd_tables(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([(1, None, None, "x")], SCHEMA))
    assert codes.count() == 0 and books == []
    with pytest.raises(ValueError, match="components"):
        vector_codes.compress(spark.createDataFrame([(1, 1, [1.0] * 4, "x"), (2, 1, [1.0] * 8, "x")], SCHEMA))
    with pytest.raises(ValueError, match="too large"):
        vector_codes.compress(spark.createDataFrame([(1, 1, [1e30] * 4, "x")], SCHEMA))
