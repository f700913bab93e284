"""Trades behind the watermark, the salary rule on long texts, and listings as they come."""

import json
import re
import time

import pytest
from pyspark.sql import functions as F
from lakeforge.operators.joins import co_pairs
from lakeforge.operators.similarity import boost_same_category
from lakeforge.plans import listings


def test_a_hot_group_meets_in_blocks(spark):
    rows = [(0, i) for i in range(60)] + [(1, 3), (1, 4), (2, 5)]
    df = spark.createDataFrame(rows, "g int, m int").withColumn("v", F.col("m") * 2)
    pairs = co_pairs(df, "g", "m", ["v"], block=7)
    assert pairs.columns == ["g", "m1", "v1", "m2", "v2"]
    got = sorted(map(tuple, pairs.collect()))
    assert got == sorted([(0, a, 2 * a, b, 2 * b) for a in range(60) for b in range(a + 1, 60)] + [(1, 3, 6, 4, 8)])


def test_listings_that_moved_or_repeat(spark):
    columns = ["App", "Category", "Rating", "Reviews", "Size", "Installs", "Type", "Price"]
    rows = [("Maps", "TRAVEL", "4.1", "900", "5M", "1,000+", "Free", "0"), ("MAPS ", "TRAVEL", "4.1", "950", "5M", "1,000+", "Free", "0"),
            ("Maps", "TOOLS", "4.1", "900", "5M", "1,000+", "Free", "0"), ("Lost", "1.9", "19.0", "3.0M", "500+", "Free", "0", "Everyone")]
    catalog = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).withColumn("Rating", F.col("Rating").cast("double"))
    out = {(r["report"], r["rank"]): (r["app"], r["category"], r["value"]) for r in listings.listing_leaders(listings.restore_moved_fields(catalog)).collect()}
    assert out[("reviews", 1)] == ("MAPS", "TRAVEL", 950.0) and out[("reviews", 2)] == ("Lost", None, 19.0) and ("reviews", 3) not in out
    assert {out[("category_installs", i)][1:] for i in (1, 2, 3)} == {("TRAVEL", 1000.0), ("TOOLS", 1000.0), (None, 500.0)}


def test_shared_categories_keep_one_row_a_pair(spark):
    sims = spark.createDataFrame([(1, 2, 1.0, 5), (1, 3, 1.0, 5), (2, 4, 1.0, 5)], "movie1 long, movie2 long, score double, pairs long")
    genres = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "b"), (2, "b"), (3, "c"), (3, None), (1, None)], "item long, category string")
    out = boost_same_category(sims, genres)
    assert sorted(map(tuple, out.collect())) == [(1, 2, 1.1, 5), (1, 3, 1.0, 5), (2, 4, 1.0, 5)]
    # No step groups by both movies: pairs aren't multiplied by their categories and then counted once.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[movie1#\d+L, movie2#", plan)
