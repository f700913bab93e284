"""Delivery-by-delivery loads on small feeds written by the test."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from lakeforge.plans import racing
from lakeforge.session import work_dir
from lakeforge.sources import schemas

D1, D2 = "2021-03-21", "2021-03-28"


def _result(rid, race, drv, pts, pos=1):
    return (rid, race, drv, 1, 44, 1, pos, str(pos), pos, float(pts), 50, None, None, None, None, None,
            None, "1")


def _dims(spark, root, days):
    every = F.explode(F.array(*[F.lit(d).cast("date") for d in days]))
    circuits = spark.createDataFrame([(1, "c", " Ring ", "Loc", "Land", 1.0, 2.0, None, "u")], schemas.CIRCUITS)
    races = spark.createDataFrame([(r, 2021, r - 9, 1, f"GP{r}", date(2021, 3, 20 + r % 7), "\\N", "u")
                                   for r in (10, 11, 12, 13)], schemas.RACES)
    cons = spark.createDataFrame([(1, "t", "Team", "X", "u")], schemas.CONSTRUCTORS)
    drivers = spark.createDataFrame([(d, f"d{d}", None, None, ("A", "B"), date(1990, 1, 1), "X", "u")
                                     for d in (100, 101, 102)], schemas.DRIVERS)
    for name, df, kind in (("circuits", circuits, "csv"), ("races", races, "csv"),
                           ("constructors", cons, "json"), ("drivers", drivers, "json")):
        w = df.withColumn("file_date", every).write.mode("overwrite").partitionBy("file_date")
        if kind == "csv":
            w.option("header", True).option("ignoreLeadingWhiteSpace", False) \
                .option("ignoreTrailingWhiteSpace", False).csv(f"{root}/{name}")
        else:
            w.json(f"{root}/{name}")


def _files(spark, path):
    return {f for f in spark.read.parquet(path).inputFiles() if "races_from=0/" not in f}


@pytest.mark.parametrize("feed", racing.FACT_FEEDS)
def test_many_races_share_few_folders(spark, feed):
    schema = spark.createDataFrame([], getattr(schemas, feed.upper())).schema
    fixed = {"file_date": F.lit(D1).cast("date"), **dict.fromkeys(["raceId", "resultId", "qualifyId"], F.col("id"))}
    raw = spark.range(250).select(*[fixed.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in schema])
    path = work_dir(spark, "t-folders")
    racing.merge_fact_delivery(spark, raw, feed, path)
    before = _files(spark, path)
    assert len({f.rsplit("/", 1)[0] for f in before}) == 2
    out = racing.merge_fact_delivery(spark, raw.where("raceId = 7"), feed, path, file_date=D2)
    assert rows_of(out.groupBy("file_date").count()) == [(date(2021, 3, 21), 249), (date(2021, 3, 28), 1)]
    # Races far from the delivered one keep their files.
    assert _files(spark, path) == before


def test_scored_races_share_few_folders(spark):
    scored = spark.range(250).selectExpr("2021 race_year", "'Team' team_name", "1L driver_id", "'A B' driver_name", "id race_id",
                                         "2 position", "18f points", "9 calculated_points")
    path, known = work_dir(spark, "t-scored-folders"), set()
    racing.merge_calculated(spark, scored, path, known)
    before = _files(spark, path)
    assert len({f.rsplit("/", 1)[0] for f in before}) == 2
    out = racing.merge_calculated(spark, scored.where("race_id = 7").withColumn("points", F.lit(19).cast("float")), path, known)
    assert rows_of(out.where("updated_date IS NOT NULL").select("race_id", "points")) == [(7, 19.0)] and out.count() == 250
    assert _files(spark, path) == before
