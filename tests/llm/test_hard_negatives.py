"""Hard negatives: equal to scoring every pair, with ties, repeated rows and odd vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from specnorm.llm import hard_negatives
from specnorm.llm.hard_negatives import encode, mine_hard_negatives, rotation


def by_scoring_all(rows, step, positives=5, negatives=5):
    whole = [(i, [math.floor(256 * float(np.float32(c))) for c in v], label) for i, v, label, *_ in rows
             if i is not None and label is not None and v and all(c is not None and math.isfinite(c) for c in v)]
    found = set()
    for a, x, label in whole:
        if a % step:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, y, other in whole if i != a)
        for lost, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 80 * -lost <= 100 * -s[0] <= 100 * -lost][:negatives]
            found |= {(a, positive, n + 1, i, -lost, -s) for n, (s, i, _) in enumerate(fit)}
    return found


@pytest.mark.parametrize("width", [7, 64, 70])
def test_equals_scoring_all_pairs(spark, monkeypatch, width):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width))
    rows = []
    for i in range(700):
        v = centres[i % 6] * (i % 2) + rng.normal(size=width)
        rows.append((i, (v / np.linalg.norm(v)).tolist(), int(rng.integers(4)), "x"))
    rows += [(700 + i, rows[10][1], i % 3, None) for i in range(120)]  # one vector many times
    rows += [(901, None, 1, ""), (902, [None] * width, 1, ""), (903, [math.nan] * width, 1, ""), (None, rows[0][1], 1, ""), (904, rows[0][1], None, ""), (910, [0.0] * width, 2, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, codes string").repartition(5)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == by_scoring_all(rows, 10)


def test_codes_bound_products():
    rng = np.random.default_rng(4)
    x = rng.normal(0, 40, (50, 64))
    _, aligned, rest = encode(x, rotation(64))
    assert np.allclose((aligned**2).sum(axis=1) + rest**2, (x**2).sum(axis=1))
    assert (rest < 0.2 * np.linalg.norm(x, axis=1)).all()


def test_no_anchors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], 1), (1, [0.5, 0.5], 1), (2, [0.5, 0.5], 2)], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0  # no anchor has a positive of another key
