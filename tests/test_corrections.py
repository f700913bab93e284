"""Corrected deliveries, very many partitions and values at the edge of a type."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from lakeforge.functions import scalars
from lakeforge.operators.geometry import convex_hulls
from lakeforge.plans import layers, racing, racing_queries
from lakeforge.sources.tables import table


@pytest.fixture(scope="module")
def moved(spark, sf0001):
    """One race delivered twice; the second time its first result belongs to another driver."""
    results = table(spark, sf0001, "results")
    race = results.agg(F.min("raceId")).first()[0]
    rows = results.where(F.col("raceId") == race).dropDuplicates(["resultId"]).withColumn("file_date", F.lit(date(2021, 3, 21)))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    first = rows.orderBy("resultId").first()
    free = table(spark, sf0001, "drivers").join(rows.select("driverId"), "driverId", "left_anti").agg(F.min("driverId")).first()[0]
    again = (rows.where(F.col("resultId") == first["resultId"]).withColumn("driverId", F.lit(free).cast("long"))
             .withColumn("file_date", F.lit(date(2021, 4, 1))))
    return rows.unionByName(again)


def test_one_result_id_with_two_drivers_leaves_one_row(spark, moved):
    both = moved.withColumn("file_date", F.lit(date(2021, 3, 21)))
    out = racing.process_fact(both, "results")
    assert out.count() == out.select("result_id", "race_id").distinct().count()


def test_hulls_ignore_points_without_a_group(spark):
    points = spark.createDataFrame([(None, 1, 1), (7, 1, 2)], "g long, x int, y int")
    assert [r["group_key"] for r in convex_hulls(points).collect()] == [7]


def test_numbers_too_large_for_a_decimal(spark):
    row = spark.createDataFrame([(1e30, 98.605)], "a double, b double").select(
        scalars.round_half_up("a").alias("a"), scalars.celsius_to_fahrenheit("a").alias("f"), scalars.round_half_up("b").alias("b")).first()
    assert row["a"] == 1e30 and row["f"] == pytest.approx(1.8e30) and row["b"] == 98.61


def test_evolved_schema_keeps_every_driver(spark, sf0001, tmp_dir):
    drivers = table(spark, sf0001, "drivers")
    drivers.withColumn("driverId", -F.col("driverId")).write.parquet(f"{tmp_dir}/drivers.parquet")
    assert racing_queries.evolve_driver_schema_job(spark, tmp_dir).count() == drivers.count()


def test_rows_that_fail_a_check_are_set_apart(spark, tmp_dir):
    spark.sql("SELECT 1L raceId, 2L driverId, 3 lap, '1:00.000' time, 60000 milliseconds UNION ALL "
              "SELECT 1L, 2L, 4, '1:00.000', 60001").write.parquet(f"{tmp_dir}/lap_times.parquet")
    found = racing_queries.lap_time_consistency_job(spark, tmp_dir, f"{tmp_dir}/bad")
    assert [r["lap"] for r in found.collect()] == [r["lap"] for r in spark.read.parquet(f"{tmp_dir}/bad").collect()] == [4]


def test_columnar_conversion_reports_its_rows(spark, tmp_dir, caplog):
    spark.range(5).write.csv(f"{tmp_dir}/in", header=True)
    with caplog.at_level("INFO", "lakeforge"):
        assert layers.convert_to_columnar(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", "id long")[1] == 5
    assert "wrote 5 rows" in caplog.text
