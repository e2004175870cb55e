"""Exact trees against a search of every split in plain Python."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from trackrecord.operators.trees import grow

NAMES = ["a", "b", "c"]


def tree_of(rows: list[tuple], depth: int, number: int = 1) -> dict[int, tuple]:
    n, pos = len(rows), sum(r[0] for r in rows)
    best = None
    if depth and 0 < pos < n:
        for k in range(len(NAMES)):
            values = sorted({r[k + 1] for r in rows})
            for low, high in zip(values, values[1:]):
                sides = [[r[0] for r in rows if (r[k + 1] <= low) == left] for left in (True, False)]
                impurity = sum(len(s) - Fraction(sum(s) ** 2 + (len(s) - sum(s)) ** 2, len(s)) for s in sides)
                if best is None or impurity < best[0]:
                    best = impurity, k, low, high
    if best is None:
        return {number: (None, None, n, pos)}
    _, k, low, high = best
    below, above = ([r for r in rows if (r[k + 1] <= low) == left] for left in (True, False))
    return {number: (NAMES[k], pytest.approx((low + high) / 2), n, pos)} | tree_of(below, depth - 1, 2 * number) | tree_of(above, depth - 1, 2 * number + 1)


def test_trees_equal_a_search_of_every_split(spark):
    rnd, data = random.Random(6), {}
    for t, size in ((0, 300), (55, 40), (100, 7)):
        rows = [(rnd.randrange(3), rnd.randrange(-4, 5) / 4, round(rnd.gauss(0, 1), 6)) for _ in range(size)]
        data[t] = [(int(rnd.random() < 0.3 + 0.2 * a), float(a), b, c) for a, b, c in rows]
    data[7] = [(1, 0.0, 0.0, 0.0)] * 5
    data[8] = [(0, 1.0, 2.0, 3.0), (1, 1.0, 2.0, 3.0)]
    frame = spark.createDataFrame([(t, *r) for t, rows in data.items() for r in rows], "roi_threshold int, success_flag int, a double, b double, c double").repartition(5)
    depth = {0: 4, 55: 3, 100: 2, 7: 2, 8: 2}
    got: dict[int, dict] = {t: {} for t in data}
    for v in grow(frame, NAMES, depth):
        got[v.threshold][v.number] = (v.predictor, v.cut, v.n, v.n_pos)
    assert got == {t: tree_of(rows, depth[t]) for t, rows in data.items()}
