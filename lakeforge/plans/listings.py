"""App-catalog leaders: clean decorated numbers, then rank apps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.scalars import clean_number
from lakeforge.operators import relational
from lakeforge.operators.ordering import top_k
from lakeforge.sources.tables import table

LEADER_COLUMNS = ["report", "rank", "app", "category", "value"]


def clean_catalog(apps: DataFrame) -> DataFrame:
    """Reviews, installs ('10,000+') and price ('$4.99') as numbers; bad text is NULL.

    Prices keep their cents (decimal), unlike an integer cast.
    """
    return apps.select(F.col("App").alias("app"), F.col("Category").alias("category"),
                       F.col("Type").alias("type"),
                       clean_number("Reviews", "bigint").alias("reviews"),
                       clean_number("Installs", "bigint").alias("installs"),
                       clean_number("Price", "decimal(12,2)").alias("price"))


def restore_moved_fields(apps: DataFrame) -> DataFrame:
    """Listings whose category was missing, so that all later fields stand one column to the left."""
    moved = F.col("Installs").isin("Free", "Paid")
    back = {"Category": F.lit(None).cast("string"), "Rating": F.col("Category").try_cast("double"), "Reviews": F.col("Rating").cast("bigint").cast("string"),
            "Size": F.col("Reviews"), "Installs": F.col("Size"), "Type": F.col("Installs"), "Price": F.col("Type")}
    return apps.withColumns({name: F.when(moved, value).otherwise(F.col(name)) for name, value in back.items()})


def one_per_app(apps: DataFrame, *more: str) -> DataFrame:
    """The most-reviewed listing of each app (and ``more``); names that differ in case or outer spaces are one app."""
    key = F.lower(F.trim("app")).alias("_key")
    return relational.dedupe(apps.withColumn("app", F.trim("app")).select("*", key), ["_key", *more], [F.coalesce("reviews", F.lit(-1))]).drop("_key")


def _report(df: DataFrame, name: str, value, k: int | None, tie: str = "app") -> DataFrame:
    """The first ``k`` rows by value; without ``k`` all, for tables of one row per category."""
    scored = df.select("app", "category", value.cast("double").alias("value")).filter(
        F.col("value").isNotNull())
    order = [F.col("value").desc(), F.col(tie).asc()]
    top = (scored.withColumn("rank", F.row_number().over(Window.orderBy(*order))) if k is None
           else top_k(scored, order, k, rank_name="rank"))
    return top.select(F.lit(name).alias("report"), F.col("rank").cast("int").alias("rank"),
                      "app", "category", "value")


def listing_leaders(catalog: DataFrame, k_reviews: int = 20, k_installs: int = 10,
                    k_paid: int = 20) -> DataFrame:
    """Most-reviewed apps, most-installed apps, installs per category, priciest paid apps.

    One row per (report, rank).  Each report is a bounded top-k; the
    category report ranks every category by summed installs.  An app counts
    once, or once in each category, however often it is listed.
    """
    listings = clean_catalog(catalog)
    apps = one_per_app(listings)
    by_category = (one_per_app(listings, "category").groupBy("category").agg(F.sum("installs").alias("installs"))
                   .withColumn("app", F.lit(None).cast("string")))
    return (_report(apps, "reviews", F.col("reviews"), k_reviews)
            .unionByName(_report(apps, "installs", F.col("installs"), k_installs))
            .unionByName(_report(by_category, "category_installs", F.col("installs"), None,
                                 tie="category"))
            .unionByName(_report(apps.filter(F.col("type") == "Paid"), "paid_price", F.col("price"),
                                 k_paid)))


def app_listing_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports over the app catalog."""
    return listing_leaders(restore_moved_fields(table(spark, tables_dir, "app_listings")))
