"""Tables kept in parts, and column profiles, against plain Python."""

import random

from helpers import rows_of

from lakeforge.operators.aggregates import profile
from lakeforge.streaming import parts


def _batches(seed, n):
    rng = random.Random(seed)
    cards = [None, "", *map(str, range(20))]
    return [[(c, rng.choice([None, float(rng.randrange(100))]), 1.0) for c in rng.sample(cards, rng.randrange(1, 6))] for _ in range(n)]


def _names(spark, root):
    return {p["name"] for p in parts._latest(spark, root)["parts"]}


def test_profile_counts_exactly(spark):
    rng = random.Random(3)
    edges = [None, 0, 1, -1, 32767, 32768, 32769, -32767, -32768, -32769]
    rows = [(rng.choice(edges), rng.choice([None, -2**63, 2**63 - 1, 5]), rng.choice([None, "a", "b"]), None) for _ in range(3000)]
    rows += rows[:7]
    got = {r["column_name"]: r for r in profile(spark.createDataFrame(rows, "near INT, far BIGINT, word STRING, nothing INT")).collect()}
    for i, name in enumerate(["near", "far", "word", "nothing"]):
        values = [r[i] for r in rows if r[i] is not None]
        assert tuple(got[name])[1:] == (len(rows) - len(values), len(set(values)), str(min(values)) if values else None,
                                        str(max(values)) if values else None, len(rows) - len(set(rows)))


def test_profile_of_no_rows(spark):
    assert rows_of(profile(spark.createDataFrame([], "x INT, y STRING"))) == [("x", 0, 0, None, None, 0), ("y", 0, 0, None, None, 0)]
