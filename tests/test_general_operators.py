"""The general-purpose operators on small rows built here (NULLs included)."""

from datetime import date

from pyspark.sql import functions as F

from helpers import rows_of
from lakeforge.operators import aggregates as A
from lakeforge.operators import ordering as O
from lakeforge.operators import relational as R


def _orders(spark):
    return spark.createDataFrame([
        (1, "a", 10.0, date(2024, 1, 1)), (2, "a", 5.5, date(2024, 1, 3)), (3, "b", None, date(2024, 2, 1)),
        (4, "b", 7.25, None), (5, None, 1.0, date(2024, 1, 2))], "id INT, cust STRING, amt DOUBLE, day DATE")


def test_aggregates(spark):
    df = _orders(spark)
    assert A.summarize(df, {"n": F.count(F.lit(1)), "total": F.sum("amt")}).first()[:] == (5, 23.75)
    assert rows_of(A.value_counts(df, ["cust"])) == [("a", 2), ("b", 2), (None, 1)]
    assert rows_of(A.value_counts(df, ["cust"], where=F.col("amt") > 6)) == [("a", 1), ("b", 1)]
    assert rows_of(A.total_by(df, ["cust"], "amt")) == [("a", 15.5), ("b", 7.25), (None, 1.0)]
    assert dict(rows_of(A.mean_by(df, ["cust"], ["amt"])))["a"] == 7.75
    assert dict(rows_of(A.extreme_by(df, "cust", "amt", "max")))["b"] == 7.25
    stats = {r["cust"]: r for r in A.group_stats(df, ["cust"], "amt", "day").collect()}
    assert (stats["a"]["n"], stats["a"]["first"], stats["a"]["last"]) == (2, date(2024, 1, 1), date(2024, 1, 3))
    assert A.distinct_count(df, "cust").first()[0] == 2
    cases = {"big": (F.col("amt") > 6, None), "big_amt": (F.col("amt") > 6, F.col("amt"))}
    assert {r["cust"]: (r["big"], r["big_amt"]) for r in A.conditional_totals(df, ["cust"], cases).collect()}["a"] == (1, 10.0)
    having = A.groups_having(df, ["cust"], {"n": F.count(F.lit(1))}, F.col("n") > 1)
    assert sorted(r["cust"] for r in having.collect()) == ["a", "b"]
    coll = {r["cust"]: [x["id"] for x in r["items"]] for r in A.collect_by(df, "cust", ["id", "amt"]).collect()}
    assert coll["a"] == [1, 2]
    assert dict(rows_of(A.product_of(df, "amt", ["cust"])))["a"] == 55.0


def test_projection_and_cleaning(spark):
    df = _orders(spark)
    assert R.project(df, {"id": "order_id"}).columns == ["order_id"]
    assert R.project(df, drop=["day"]).columns == ["id", "cust", "amt"]
    assert R.rename(df, {"cust": "customer"}).columns[1] == "customer"
    assert R.derive(df, one=F.lit(1)).select("one").distinct().count() == 1
    assert rows_of(R.cast_columns(spark.createDataFrame([("1",), ("x",)], "v STRING"), {"v": "int"})) == [(1,), (None,)]
    assert R.where_between(df, "amt", 5.5, 10.0).count() == 3
    assert R.where_in(df, "id", [1, 3]).count() == 2
    assert R.where_text(df, "cust", "^a$").count() == 2
    assert R.where_text(df, "cust", "b", regex=False, flag="has_b").filter("has_b").count() == 2
    assert R.where_null(df, "amt").count() == 1 and R.where_null(df, "amt", negate=True).count() == 4
    assert R.fill_nulls(df, {"cust": "?"}).filter(F.col("cust") == "?").count() == 1
    assert R.drop_nulls(df).count() == 2 and R.drop_nulls(df, subset=["day"]).count() == 4
    assert R.distinct_rows(df, ["cust"]).count() == 3
    nested = spark.createDataFrame([((1, "x"),)], "s STRUCT<a: INT, b: STRING>")
    assert R.flatten_struct(nested, ["s.a", "s.b"]).select("a", "b").first()[:] == (1, "x")
    ranges = spark.createDataFrame([(3,), (1,), (None,)], "n INT")
    assert sorted(r["value"] for r in R.expand_range(ranges, "n").collect()) == [1, 2]
    assert R.union_all(df, df).count() == 10
    dated = R.normalize_dates(df.withColumnRenamed("day", "OrderDate"))
    assert dated.schema["OrderDate"].dataType.simpleString() == "string"
    assert R.normalize_dates(df).schema["day"].dataType.simpleString() == "date"


def test_rows_are_numbered_in_order(spark):
    values = [None, None, *range(50, 0, -1), 7, 7]
    rows = O.number_rows(spark.createDataFrame([(v,) for v in values], "x INT"), "x", "n").orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(1, len(values) + 1))
    assert [r["x"] for r in rows] == [None, None, *sorted(values[2:])]
    assert O.number_rows(spark.createDataFrame([], "x INT"), "x").count() == 0
