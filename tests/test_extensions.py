"""User-function extension points, partition refresh, listings and titles."""

from pyspark.sql import functions as F

from helpers import rows_of
from lakeforge.functions.udfs import apply_scalar, apply_struct, register
from lakeforge.operators import changes
from lakeforge.plans import history
from lakeforge.plans.listings import clean_catalog, listing_leaders
from lakeforge.session import work_dir
from lakeforge.sources.tables import table


def test_udf_extension_points(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, "c")], "id INT, s STRING")
    out = apply_scalar(df, lambda s: s.upper(), ["s"], "string", "u")
    assert rows_of(out.select("id", "u")) == [(1, "A B"), (2, None), (3, "C")]
    out = apply_struct(df.fillna(""), lambda i, s: {"n": len(s), "first": s[:1]}, ["id", "s"],
                       "n INT, first STRING", "st")
    assert [tuple(r) for r in out.orderBy("id").select("st.n", "st.first").collect()] == \
        [(3, "a"), (0, ""), (1, "c")]
    register(spark, "plus_one", lambda v: v + 1, "long")
    assert spark.sql("SELECT plus_one(41) AS v").first()["v"] == 42


def test_overwrite_and_refresh_only_touch_their_partitions(spark):
    path = work_dir(spark, "t-refresh")
    base = spark.createDataFrame([(2019, 1, 10.0), (2020, 1, 5.0), (2020, 2, 7.0)],
                                 "season BIGINT, driver INT, pts DOUBLE")
    changes.overwrite_partitions(spark, base, path, "season")
    changed = spark.createDataFrame([(2020,)], "season BIGINT")
    source = spark.createDataFrame([(2020, 1, 6.0), (2020, 2, 7.0), (2019, 1, 99.0)],
                                   "season BIGINT, driver INT, pts DOUBLE")
    out = changes.refresh_affected(spark, source, changed, "season", lambda d: d, path)
    assert out.schema["season"].dataType.simpleString() == "bigint"
    assert rows_of(out.select("season", "driver", "pts")) == [(2019, 1, 10.0), (2020, 1, 6.0),
                                                              (2020, 2, 7.0)]


def test_a_refreshed_key_without_rows_is_emptied(spark):
    path = work_dir(spark, "t-emptied")
    base = spark.createDataFrame([("a/b:1", 1), ("c", 2), (None, 3)], "k STRING, v INT")
    changes.overwrite_partitions(spark, base, path, "k")
    changed = spark.createDataFrame([("a/b:1",), (None,), ("new",), ("c",)], "k STRING")
    source = base.where("k = 'c'").withColumn("v", F.lit(9))
    assert rows_of(changes.refresh_affected(spark, source, changed, "k", lambda d: d, path)) == [(9, "c")]
    # All keys may be emptied, and again.
    for _ in range(2):
        assert changes.refresh_affected(spark, source.limit(0), changed, "k", lambda d: d, path).count() == 0


def test_snapshots_give_what_a_full_replay_gives(spark, sf0001):
    recorded = history.record_results_history(spark, table(spark, sf0001, "results"), work_dir(spark, "t-history"))
    every = spark.read.parquet(recorded.history_path)
    last = recorded.versions[-1][0]
    for version in {0, 7, 8, 13, last - 1, last}:
        want = changes.as_of(every, history.KEYS, version, history.VALUES)
        got = recorded.results_as_of(spark, version)
        assert got.count() > 0 and rows_of(got) == rows_of(want)


def test_listing_leaders_clean_and_rank(spark):
    # Made-up catalog rows with decorated numbers and one malformed value.
    apps = spark.createDataFrame([
        ("A", "GAME", "Paid", "1,200", "10,000+", "$4.99"),
        ("B", "GAME", "Free", "3,400", "1,000,000+", "0"),
        ("C", "TOOLS", "Paid", "bad", "500+", "$12.50"),
    ], "App STRING, Category STRING, Type STRING, Reviews STRING, Installs STRING, Price STRING")
    clean = rows_of(clean_catalog(apps).select("app", "reviews", "installs", "price"))
    assert [(a, r, i, float(p)) for a, r, i, p in clean] == [
        ("A", 1200, 10000, 4.99), ("B", 3400, 1000000, 0.0), ("C", None, 500, 12.5)]
    out = {(r["report"], r["rank"]): (r["app"] or r["category"], r["value"])
           for r in listing_leaders(apps).collect()}
    assert out[("reviews", 1)] == ("B", 3400.0) and ("reviews", 3) not in out
    assert out[("category_installs", 1)] == ("GAME", 1010000.0)
    assert out[("paid_price", 1)] == ("C", 12.5) and out[("paid_price", 2)] == ("A", 4.99)
