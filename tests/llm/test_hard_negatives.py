"""Mined negatives and packed scores, compared with plain searches; odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives
from quarry.llm.hard_negatives import mine_hard_negatives, packed_scores

ROWS = "vec_id long, label int, embedding array<float>, score string, block string"


@pytest.mark.parametrize(("largest", "length"), [(1, 3), (300, 64), (2**20, 700), (2**20, 5000)])
def test_packed_scores_are_inner_products(largest, length):
    rng = np.random.default_rng(largest)
    candidates, anchors = (rng.integers(-largest, largest + 1, (n, length)) for n in (101, 70))
    candidates[0], anchors[0] = largest, -largest
    assert (np.stack(list(packed_scores(candidates, anchors))) == anchors @ candidates.T).all()


def brute_force(rows: dict[int, tuple[int, np.ndarray]]) -> set[tuple[int, ...]]:
    found = set()
    for a, (label, vector) in rows.items():
        if a % 10:
            continue
        scores = sorted((-int(vector @ v), i, own == label) for i, (own, v) in rows.items() if i != a)
        for high, p, _ in [s for s in scores if s[2]][:5]:
            near = [(-s, i) for s, i, same in scores if not same and 80 * -high <= 100 * -s <= 100 * -high]
            found |= {(a, p, rank, i, -high, s) for rank, (s, i) in enumerate(near[:5], 1)}
    return found


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(3)
    # Few different values, so that many scores are equal.
    vectors = rng.integers(-2, 3, (300, 6)) / 4
    labels = rng.choice([1, 1, 1, 2, 3], 300)
    rows = [(i, int(label), v.tolist(), "x", "y") for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    odd = [(1000, None, [0.5] * 6), (1010, 1, None), (1020, 1, [None] * 6), (1030, 1, [float("nan")] * 6), (1040, 1, [0.5]), (1050, 1, [1e30] * 6), (None, 1, [0.5] * 6)]
    table = spark.createDataFrame([*rows, *rows[:3], *[(*r, "x", "y") for r in odd]], ROWS)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    want = brute_force({i: (int(labels[i]), np.floor(256 * vectors[i]).astype(int)) for i in range(300)})
    assert len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("rows", [[], [(10, 1, [1.0], "x", "y")], [(10, 1, [1.0], "x", "y"), (11, 2, [1.0], "x", "y")]])
def test_no_rows_without_positives(spark, rows):
    assert mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).count() == 0
