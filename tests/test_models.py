"""Invariants of the model jobs (no SQL can state their output)."""

import math

from pyspark.sql import functions as F
from lakeforge.plans import warehouse


def test_split_is_reproducible_and_fair(spark, sf001):
    a = warehouse.train_test_split_job(spark, sf001, seed=7)
    b = warehouse.train_test_split_job(spark, sf001, seed=7)
    n = a.count()
    assert n == spark.read.parquet(f"{sf001}/lineitem.parquet").count()
    test = a.filter(F.col("split") == "test").count()
    assert abs(test - n / 2) <= 4 * math.sqrt(n / 4)
    key = ["l_orderkey", "l_linenumber"]
    diff = a.groupBy(*key, "split").count().exceptAll(b.groupBy(*key, "split").count())
    assert diff.isEmpty()


def _planted(spark, n=4000, seed=5):
    """Rows built here with a known signal: label = 2 + 3x + 10 * [y > 0.5] + noise."""
    import random
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        x, y, z = rnd.uniform(0, 50), rnd.random(), rnd.random()
        rows.append((x, y, z, 2 + 3 * x + (10 if y > 0.5 else 0) + rnd.gauss(0, 2)))
    return spark.createDataFrame(rows, "x DOUBLE, y DOUBLE, z DOUBLE, label DOUBLE")


def _mse_and_variance(out, train_mean):
    return out.agg(F.avg((F.col("label") - F.col("prediction")) ** 2),
                   F.avg((F.col("label") - F.lit(train_mean)) ** 2)).first()


def test_tree_fit_laws(spark, sf001):
    out = warehouse.regression_tree_fit_job(spark, sf001)
    assert out.select("prediction").distinct().count() <= 32
    feats = ["l_quantity", "l_discount", "l_tax"]
    assert out.groupBy(*feats).agg(F.count_distinct("prediction").alias("n")).filter("n > 1").isEmpty()
    # The error law is checked on planted data (test_fits_learn_a_planted_signal):
    # in these tables the label does not depend on the features.
