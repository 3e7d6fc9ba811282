"""Hard negatives against a plain search over all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from forecourt.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(vectors: np.ndarray, labels: np.ndarray, every: int = 100) -> set[tuple[int, ...]]:
    whole, out = np.floor(vectors * 256).astype("i8"), set()
    for anchor in range(0, len(vectors), every):
        scores = [int(s) for s in whole @ whole[anchor]]
        order = sorted((i for i in range(len(vectors)) if i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            top = scores[positive]
            fit = [i for i in order if labels[i] != labels[anchor] and 80 * top <= 100 * scores[i] <= 100 * top][:5]
            out |= {(anchor, positive, rank, i, top, scores[i]) for rank, i in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("stripe_numbers", [hard_negatives.STRIPE_NUMBERS, 1000])
def test_equals_brute_force(spark, monkeypatch, stripe_numbers):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 64)
    random = np.random.default_rng(4)
    labels = random.integers(0, 4, 700)
    vectors = random.normal(size=(4, 8))[labels] + random.normal(size=(700, 8)) * random.uniform(0.1, 2, (700, 1))
    vectors[100:160] = vectors[3]  # copies under several labels, so scores tie
    vectors[200] = 0
    odd = [(800, None, 1, "x"), (900, [1.0, None] * 4, 1, "x"), (901, [float("inf")] * 8, 1, "x"), (902, [], 1, "x"),
           (1000, [9.0] * 8, None, "x"), (None, [9.0] * 8, 1, "x"), (1100, [5.0] * 3, 1, "x")]
    rows = [(i, v.tolist(), int(y), "clash") for i, (v, y) in enumerate(zip(vectors, labels))]
    found = hard_negatives.mine(spark.createDataFrame(rows + odd, SCHEMA), stripe_numbers=stripe_numbers).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(vectors, labels)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 2, "")], SCHEMA)
    assert hard_negatives.mine(alone).count() == 0


def test_repeated_ids_never_meet_themselves(spark):
    rows = [(0, [2.0, 0.0], 1, "")] * 2 + [(1, [1.0, 0.0], 1, "")] * 2 + [(2, [0.9, 0.0], 2, "")]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.anchor_id, r.positive_id, r.negative_id) for r in found] == [(0, 1, 2)] * 2
