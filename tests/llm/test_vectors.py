"""Hard negatives against plain Python over the same vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import hard_negatives
from cohortflow.llm.hard_negatives import look_up_scores, mine_hard_negatives

TYPES = "vec_id long, embedding array<float>, label int, id string, anchor int, score int, i int"


def _mined(rows):
    """(id, vector, label) rows mined by definition; anchors are those whose id ends in 0."""
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [[math.floor(256 * x) for x in np.float32(v).astype(float)] for _, v, _ in rows]
    result = []
    for (a, _, label), mine in zip(rows, whole, strict=True):
        if a % 10:
            continue
        ranked = sorted((-sum(map(int.__mul__, mine, v)), b, other) for (b, _, other), v in zip(rows, whole, strict=True))
        for p, positive, _ in [r for r in ranked if r[2] == label and r[1] != a][:5]:
            near = [r for r in ranked if r[2] != label and -80 * p <= -100 * r[0] <= -100 * p][:5]
            result += [(a, positive, i, b, -p, -n) for i, (n, b, _) in enumerate(near, 1)]
    return sorted(result)


def _found(spark, rows):
    vectors = spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], TYPES)
    return sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))


@pytest.mark.parametrize("dims, labels, values", [(12, 4, 60), (3, 2, 2), (8, 1, 60)])
def test_negatives_by_definition(spark, monkeypatch, dims, labels, values):
    # Small blocks, so that several of them meet; few values, so that many scores tie.
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "_CANDIDATES", 50)
    rng = random.Random(dims)
    rows = [(i, [rng.randint(-values, 2 * values) / values for _ in range(dims)], rng.randrange(labels)) for i in range(200)]
    found = _found(spark, rows)
    assert found == _mined(rows) and bool(found) == (labels > 1)


def test_odd_vectors(spark):
    good = [(i, [1.0, i / 100], i % 2) for i in range(15)]
    odd = [(20, None, 1), (21, [1.0, None], 1), (22, [1.0, math.nan], 0), (30, [math.inf, 1.0], 0), (40, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    assert _found(spark, good + odd) == _mined(good) != []
    assert _found(spark, []) == _found(spark, odd) == _found(spark, [(10, [], 1)]) == []
    with pytest.raises(Exception, match="too large"):
        _found(spark, [(10, [1e30], 1)])


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(0)
    for most in (1, 100, 1 << 24):
        a, b = rng.integers(-most, most + 1, (5, 64)), rng.integers(-most, most + 1, (300, 64))
        assert (look_up_scores(a, b) == b @ a.T).all()
