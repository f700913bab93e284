"""Hard negatives against a plain search over all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.llm import hard_negatives
from lakeforge.llm.hard_negatives import MultiIndex, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, anchor string, block string"


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], SCHEMA)


def plain(rows, every, positives=5, negatives=3):
    fine = {}
    for vec_id, label, vector in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            entry = label, [math.floor(256 * float(np.float32(x))) for x in vector]
            fine[vec_id] = min(fine.get(vec_id, entry), entry)
    out = []
    for anchor, (label, vector) in fine.items():
        if anchor % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(vector, other)), vec_id, kind) for vec_id, (kind, other) in fine.items() if vec_id != anchor)
            for positive, positive_id, _ in [x for x in scored if x[2] == label][:positives]:
                window = [x for x in scored if x[2] != label and 50 * -positive <= 100 * -x[0] <= 95 * -positive]
                out += [(anchor, positive_id, i + 1, x[1], -positive, -x[0]) for i, x in enumerate(window[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 40])
def test_equals_a_search_of_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = random.Random(4)
    rows = [(i, rng.randrange(3), [rng.gauss(i % 4 == j, 0.4) for j in range(7)]) for i in range(240)]
    # Ties, repeated rows, one vec_id twice, short and empty vectors, and rows that take no part.
    rows += [(1000 + i, i % 3, [1.0, 0.5]) for i in range(30)] + rows[:9] + [(5, 0, [0.0] * 7), (2000, 1, []), (2010, None, [1.0]), (2020, 1, None),
             (2030, 1, [1.0, None]), (2040, 1, [math.nan]), (2050, 1, [math.inf])]
    found = mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)


def test_without_rows_or_anchors(spark):
    assert mine_hard_negatives(vectors(spark, []), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(vectors(spark, [(1, 0, [1.0]), (2, 1, [1.0])]), F.col("vec_id") % 10 == 0).count() == 0


def test_cells_come_with_bounds_that_hold():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(9000, 12)) + 3 * rng.normal(size=(6, 12))[rng.integers(0, 6, 9000)]
    index, anchor = MultiIndex(points), points[0]
    batches = list(index.visit(anchor))
    assert len(batches) > 3 and sorted(np.concatenate([rows for _, rows in batches])) == list(range(9000))
    scores = [(points[rows] @ anchor).max() for _, rows in batches]
    assert all(bound >= max(scores[i:]) for i, (bound, _) in enumerate(batches))
