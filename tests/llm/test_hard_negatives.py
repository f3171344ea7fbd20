"""Hard negatives against a plain search over all pairs, and exact products of odd shapes."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cadence.llm import hard_negatives as hn

ROWS = "vec_id long, label int, embedding array<float>, score int, tile string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 9), (33, 65, 40), (130, 64, 71)])
def test_products_are_exact_whatever_the_shape(shape):
    n, d, m = shape
    rng = np.random.default_rng(1)
    a, b = rng.integers(-10**8, 10**8, (n, d)), rng.integers(-10**8, 10**8, (m, d))
    assert (hn.strassen(a, b, smallest=4) == a @ b.T).all()


def test_window_equals_the_comparison_in_whole_numbers():
    for positive in [*range(-250, 250), 2**62 + 7, -(2**62) - 7]:
        low, high = (int(x[0]) for x in hn.window(np.array([positive]), 30, 90))
        assert 100 * (low - 1) < 30 * positive <= 100 * low and 100 * high <= 90 * positive < 100 * (high + 1)


def plain_negatives(rows, anchors, positives, negatives):
    rows = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    out = set()
    for a in anchors & set(rows):
        ranked = sorted(rows, key=lambda b: (-score(a, b), b))
        for p in [b for b in ranked if b != a and rows[b][0] == rows[a][0]][:positives]:
            near = [b for b in ranked if rows[b][0] != rows[a][0] and 30 * score(a, p) <= 100 * score(a, b) <= 90 * score(a, p)]
            out |= {(a, p, n + 1, b, score(a, p), score(a, b)) for n, b in enumerate(near[:negatives])}
    return out


def test_equals_a_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 5)) + 0.6).astype(np.float32)
    vectors[100:180] = vectors[100]  # many ties
    rows = [(i * 3, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows.append((2, 1, [1.0, 1.0]))  # shorter than the others
    unusable = [(5, None, [1.0] * 5), (6 + 1, 1, None), (8, 1, [1.0, None]), (None, 1, [1.0] * 5), (10, 1, [float("nan")]), (11, 1, [float("inf")]), (13, 1, [3e38])]
    table = spark.createDataFrame([(*r, 1, "x") for r in [*rows, *unusable, rows[0], rows[150]]], ROWS).repartition(3)
    anchors = {0, 2, 5, 30, 303, 306, 600, 999_999}
    monkeypatch.setattr(hn, "ANCHORS", 2)
    monkeypatch.setattr(hn, "CANDIDATES", 40)
    monkeypatch.setattr(hn, "CANDIDATE_TILES", 1)
    monkeypatch.setattr(hn, "ANCHOR_TILES", 1)
    found = hn.hard_negatives(table, spark.createDataFrame([(a,) for a in anchors], "vec_id long"), positives=3, negatives=4)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows, anchors, 3, 4)


def test_no_vectors(spark):
    none = spark.createDataFrame([], ROWS)
    assert hn.hard_negatives(none, none).collect() == []
