"""Near-duplicate vectors against all pairs. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from venturelens.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, kept string"


def _all_pairs(rows: list[tuple], similarity: float = 0.98) -> dict[int, tuple[int, int]]:
    """Links and the smallest id of the component of each vector, from all cosines."""
    sound = lambda v, label: (label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v))
    found = {i: [0, i] for i, _, _ in rows}
    good = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if sound(v, label)]
    linked = {i: [j for j, w, other in good if j != i and label == other and len(v) == len(w)
                  and v @ w >= similarity * np.linalg.norm(v) * np.linalg.norm(w)] for i, v, label in good}
    for i, near in linked.items():
        seen, left = {i}, [i]
        while left:
            new = set(linked[left.pop()]) - seen
            seen |= new
            left += new
        found[i] = [len(near), min(seen)]
    return {i: tuple(row) for i, row in found.items()}


def _rows(spark, rows: list[tuple]) -> dict[int, tuple[int, int]]:
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    out = vectors.near_vectors(docs).collect()
    assert len(out) == len(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in out)
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out}


def test_links_match_all_pairs(spark, monkeypatch):
    """Groups of near copies, more than a block of them, equal vectors, chains, and unusable vectors."""
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 24))
    found = [base[i % 30] + rng.normal(scale=0.09, size=24) for i in range(250)]
    found += [base[0] + rng.normal(scale=0.06, size=24) for _ in range(150)] + [base[1]] * 60 + [base[2] * 1e-20, base[2] * 1e15]
    angle = np.arange(30) * 0.15        # neighbours are linked, others aren't
    found += [np.r_[np.cos(a), np.sin(a), np.zeros(22)] for a in angle]
    rows = [(i, [float(x) for x in np.float32(v)], i % 7 // 6) for i, v in enumerate(found)]
    rows += [(900, None, 0), (901, [], 0), (902, [0.0] * 24, 0), (903, [None, *rows[0][1][1:]], 0), (904, rows[0][1], None),
             (905, [math.nan] * 24, 0), (906, [math.inf, *rows[0][1][1:]], 0), (907, rows[0][1][:23], 0), (908, rows[0][1][:23], 0)]
    got, expected = _rows(spark, rows), _all_pairs(rows)
    links = sum(n for n, _ in expected.values())
    assert all(got[i][0] <= expected[i][0] for i in expected)
    assert sum(n for n, _ in got.values()) >= 0.97 * links
    assert sum(got[i][1] == expected[i][1] for i in expected) >= 0.97 * len(expected)
    assert all(got[i] == (0, i) for i in range(900, 907))
    assert got[907] == got[908] == (1, 907)


def test_recall_at_the_threshold(spark):
    """Lone pairs just inside the threshold, which no other vector helps to find."""
    rng = np.random.default_rng(5)
    one = rng.normal(size=(1500, 32))
    one /= np.linalg.norm(one, axis=1)[:, None]
    away = rng.normal(size=one.shape)
    away -= (away * one).sum(axis=1)[:, None] * one
    away /= np.linalg.norm(away, axis=1)[:, None]
    two = 0.9805 * one + math.sqrt(1 - 0.9805 ** 2) * away
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([one, two]))]
    got = _rows(spark, rows)
    assert sum(n for n, _ in got.values()) >= 0.9 * 3000


def test_repeated_and_missing_ids(spark):
    same, other = [1.0, 0.0, 0.5], [0.0, 1.0, 0.0]
    rows = [(1, same, 0), (1, same, 0), (1, other, 0), (None, same, 0), (None, None, 0), (None, [0.0, 0.0, 1.0], 0)]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    found = sorted(tuple(row) for row in vectors.near_vectors(docs).na.fill(-1).collect())
    assert found == [(-1, 0, -1, True), (-1, 0, -1, True), (-1, 2, 1, False), (1, 0, 1, True), (1, 2, 1, True), (1, 2, 1, True)]


@pytest.mark.parametrize("rows", [[], [(1, None, None, "x", "y")]])
def test_tables_without_usable_vectors(spark, rows):
    assert vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)
