"""Hard negatives against a version that scores every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from fleetlake.llm import hard_negatives
from fleetlake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_brute_force(rows, anchors, positives=5, negatives=3):
    usable = {}
    for key, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    out = set()
    for anchor in anchors:
        if anchor not in usable:
            continue
        vector, label = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), key, other) for key, (v, other) in usable.items() if key != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            out |= {(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(fits, 1)}
    return out


def made_up_vectors(seed: int, count: int, width: int = 6):
    """Random vectors around a few centres, many of them repeated so that scores tie."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    vectors = (centres[rng.integers(0, 4, count)] + rng.normal(size=(count, width)).round(1)).astype(np.float32)
    vectors[rng.random(count) < 0.3] = vectors[0]
    return [(i * 3, vectors[i].tolist(), int(rng.integers(0, 3))) for i in range(count)]


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 15)
    rows = made_up_vectors(4, 300)
    rows += [(1, None, 1), (2, [1.0] * 6, None), (4, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (5, [float("nan")] * 6, 1), (7, [0.0] * 6, 1)]
    rows += [(8, [float("inf")] + [0.0] * 5, 2), (10, [2.0, 2.0], 0), (11, [], 2)]
    random.Random(2).shuffle(rows)
    anchors = [r[0] for r in rows if r[0] % 10 == 0 or r[0] in (1, 5, 7, 11)]
    asked = spark.createDataFrame([(a,) for a in anchors], "anchor_id long")
    got = {tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), asked).collect()}
    want = by_brute_force(rows, anchors)
    assert got == want and len(want) > 50


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, none.selectExpr("vec_id AS anchor_id")).count() == 0


def test_search_stops_early():
    """In one dimension the best rows stand at the end of the only list."""
    values = np.arange(100_000)[:, None]
    block = hard_negatives.Block(np.arange(100_000), np.zeros(100_000, int), values)
    scored = []
    block.scores = lambda rows, anchor: scored.append(len(rows)) or values[rows, 0] * anchor[0]
    best = hard_negatives.best_in_windows(block, np.array([2]), np.ones(100_000, bool), [(0, 1 << 40)], 3)
    assert best == [[(199_998, 99_999), (199_996, 99_998), (199_994, 99_997)]]
    assert sum(scored) < 100
