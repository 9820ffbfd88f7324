"""Hard negatives against a comparison of every pair, on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, vector string, score int"


def plain_negatives(rows):
    usable = {}
    for i, label, vector, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = label, [math.floor(256 * x) for x in vector]
    found = []
    for a in (i for i in usable if i % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(usable[a][1], v)), i, label == usable[a][0])
                        for i, (label, v) in usable.items() if i != a)
        for p, i in [(-s, i) for s, i, same in scored if same][:5]:
            hard = [(-s, j) for s, j, same in scored if not same and 50 * p <= -100 * s <= 95 * p][:3]
            found += [(a, i, rank, j, p, s) for rank, (s, j) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("size, scale", [(64, 1.0), (7, 1000.0)])
def test_negatives_match_a_comparison_of_all_pairs(spark, size, scale, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 100)  # several tasks on both sides
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rng = random.Random(size)
    centres = [[rng.gauss(0, scale) for _ in range(size)] for _ in range(9)]
    def vector(i):
        spread = rng.choice([0.0, 0.2, 3.0])  # copies, near ones and strangers
        made = [x / math.sqrt(size) + rng.gauss(0, spread * scale) / math.sqrt(size) for x in centres[i % 9]]
        return made[:rng.choice([size, size, size - 2])]
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), vector(i), "x", 1) for i in range(600)]
    odd = [None, [], [0.0] * size, [None] * size, [math.nan] * size, [math.inf] * size]
    rows += [(600 + 5 * i + k, k, v, None, None) for i, v in enumerate(odd) for k in range(2)]
    rows += [(700, None, vector(1), None, None), (710, 77, vector(1), None, None)]
    vectors = spark.createDataFrame([*rows, *rows[:20]], SCHEMA)
    found = hard_negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0)
    expected = plain_negatives(rows)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected


def test_no_vectors_give_no_negatives(spark):
    assert not hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count()
