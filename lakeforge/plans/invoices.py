"""Invoice jobs: spend, store summaries, local times, line items, rewards, messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.scalars import epoch_ms_to_timestamp, round_half_up
from lakeforge.operators.ordering import order_statistics
from lakeforge.session import work_dir
from lakeforge.sources.tables import table

HEADER_FIELDS = ["InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType",
                 "PaymentMethod", "DeliveryType"]
ITEM_FIELDS = ["ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue"]
LINE_ITEM_COLUMNS = HEADER_FIELDS + ["City", "State", "PinCode"] + ITEM_FIELDS


def spend_by_card(invoices: DataFrame) -> DataFrame:
    """Spend per loyalty card (half up to 2 places) and invoice count, highest first."""
    agg = (invoices.filter(F.col("CustomerCardNo").isNotNull())
           .groupBy(F.col("CustomerCardNo").alias("card"))
           .agg(F.sum("TotalAmount").alias("spend"), F.count(F.lit(1)).alias("invoices")))
    return agg.withColumn("spend", round_half_up("spend", 2)).orderBy(F.col("spend").desc())


def store_payment_summary(invoices: DataFrame) -> DataFrame:
    """Per store and payment method: counts, item and amount totals, extremes, mean and time span."""
    return invoices.groupBy(F.col("StoreID").alias("store_id"),
                            F.col("PaymentMethod").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("NumberOfItems").alias("items"),
        F.sum("TotalAmount").alias("total"), F.min("TotalAmount").alias("min_amount"),
        F.max("TotalAmount").alias("max_amount"), F.avg("TotalAmount").alias("mean_amount"),
        epoch_ms_to_timestamp(F.min("CreatedTime")).alias("first_at"),
        epoch_ms_to_timestamp(F.max("CreatedTime")).alias("last_at"))


def invoice_local_dates(invoices: DataFrame, zone: str = "Asia/Kolkata") -> DataFrame:
    """Each invoice's epoch time as a UTC timestamp and a local day and hour in ``zone``."""
    utc = epoch_ms_to_timestamp("CreatedTime")
    local = F.from_utc_timestamp(utc, zone)
    return invoices.select("InvoiceNumber", utc.alias("created_utc"),
                           F.date_format(local, "yyyy-MM-dd").alias("local_day"),
                           F.hour(local).alias("local_hour"))


def line_items(invoices: DataFrame) -> DataFrame:
    """One row per line item with header and delivery-address fields.

    Empty or NULL item arrays give no row; works on streams as well.
    """
    rows = invoices.select(*HEADER_FIELDS, F.col("DeliveryAddress.City").alias("City"),
                           F.col("DeliveryAddress.State").alias("State"),
                           F.col("DeliveryAddress.PinCode").alias("PinCode"),
                           F.inline(F.col("InvoiceLineItems")))
    return rows.select(*LINE_ITEM_COLUMNS)


def rewards(invoices: DataFrame, rate: float = 0.02) -> DataFrame:
    """Spend and loyalty points per card (NULL card is one group)."""
    return invoices.groupBy("CustomerCardNo").agg(
        F.sum("TotalAmount").alias("TotalAmount"),
        F.sum(F.col("TotalAmount") * F.lit(rate)).alias("TotalPoints"))


def encode_messages(invoices: DataFrame, key: str = "StoreID") -> DataFrame:
    """Rows as JSON values keyed by ``key``; parsing a value gives the row back."""
    return invoices.select(F.col(key).cast("string").alias("key"),
                           F.to_json(F.struct(*[F.col(c) for c in invoices.columns])).alias("value"))


def once(invoices: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per invoice with the given columns and ``copies``, how often it was sent."""
    rows = invoices.select("InvoiceNumber", F.struct(*columns).alias("invoice"))
    return (rows.groupBy("InvoiceNumber").agg(F.first("invoice").alias("invoice"), F.count("*").alias("copies"))
            .select("InvoiceNumber", "invoice.*", "copies"))


def check_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice with ``copies`` and a flag for each fault; flags are never NULL.

    ``no_items``: the item array is NULL or empty.  ``count_differs``:
    NumberOfItems isn't its length.  ``total_differs``: TotalAmount is more
    than half a cent away from the sum of the items.
    """
    items = F.coalesce(F.size("InvoiceLineItems"), F.lit(0))
    items = F.when(items > 0, items).otherwise(0)
    total = F.aggregate("InvoiceLineItems", F.lit(0.0), lambda x, item: x + F.coalesce(item["TotalValue"], F.lit(0.0)))
    same_total = F.abs(F.col("TotalAmount") - F.coalesce(total, F.lit(0.0))) <= 0.005
    return once(invoices, *[c for c in invoices.columns if c != "InvoiceNumber"]).withColumns({
        "no_items": items == 0,
        "count_differs": ~F.coalesce(F.col("NumberOfItems") == items, F.lit(False)),
        "total_differs": ~F.coalesce(same_total, F.lit(False))})


def separate_faulty_invoices(invoices: DataFrame, quarantine_path: str, clean_path: str) -> DataFrame:
    """Write faulty invoices with their faults to one table and all others to another; return the faulty ones."""
    checked = check_invoices(invoices).checkpoint()
    faulty = F.col("no_items") | F.col("count_differs") | F.col("total_differs")
    checked.where(faulty).write.parquet(quarantine_path)
    checked.where(~faulty).select(*invoices.columns).write.parquet(clean_path)
    return invoices.sparkSession.read.schema(checked.schema).parquet(quarantine_path)


def items_bought_together(invoices: DataFrame) -> DataFrame:
    """Each pair of items on one invoice, with support, confidence both ways, and lift.

    Copies of an invoice, and an item listed twice on it, count once.
    """
    codes = F.array_distinct(F.filter(F.transform("InvoiceLineItems", lambda x: x["ItemCode"]), lambda x: x.isNotNull()))
    baskets = once(invoices, codes.alias("items")).where(F.size("items") > 0).select("items").checkpoint()
    n = baskets.count()
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("invoices"))
    pairs = (baskets.select("items", F.explode("items").alias("item1"))
             .select("item1", F.explode(F.filter("items", lambda x: x > F.col("item1"))).alias("item2"))
             .groupBy("item1", "item2").agg(F.count("*").alias("together")))
    first, second = (counts.select(F.col("item").alias(f"item{i}"), F.col("invoices").alias(f"n{i}")) for i in (1, 2))
    together = F.col("together")
    return pairs.join(first, "item1").join(second, "item2").select(
        "item1", "item2", "together", (together / n).alias("support"), (together / F.col("n1")).alias("confidence"),
        (together / F.col("n2")).alias("reverse_confidence"),
        (together * F.lit(float(n)) / (F.col("n1") * F.col("n2"))).alias("lift"))


def customer_segments(invoices: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every loyalty card, each scored from 1 to 5.

    A score is 1 and one more for each fifth of the cards that have a smaller
    value; equal values get equal scores.  Copies of an invoice count once.
    """
    cards = (once(invoices.where(F.col("CustomerCardNo").isNotNull()), "CustomerCardNo", "CreatedTime", "TotalAmount")
             .groupBy("CustomerCardNo")
             .agg(epoch_ms_to_timestamp(F.max("CreatedTime")).alias("last_purchase"), F.count("*").alias("purchases"),
                  round_half_up(F.sum("TotalAmount"), 2).alias("spend"))).checkpoint()
    scores = {"recency_score": "last_purchase", "frequency_score": "purchases", "spend_score": "spend"}
    for name, measure in scores.items():
        above = [(F.col(measure) > F.lit(x)).cast("int") for x in order_statistics(cards, measure, 5)]
        cards = cards.withColumn(name, sum(above, F.lit(1)))
    return cards


def spend_by_card_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per card over the invoice table."""
    return spend_by_card(table(spark, tables_dir, "invoices"))


def store_payment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and payment-method summary over the invoice table."""
    return store_payment_summary(table(spark, tables_dir, "invoices"))


def invoice_local_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local dates of every invoice in Asia/Kolkata."""
    return invoice_local_dates(table(spark, tables_dir, "invoices"))


def encode_invoice_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice as a JSON message keyed by store."""
    return encode_messages(table(spark, tables_dir, "invoices"))


def invoice_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices that fail a check, set apart from the clean ones, with the reasons."""
    root = work_dir(spark, "checked-invoices")
    return separate_faulty_invoices(table(spark, tables_dir, "invoices"), f"{root}/quarantine", f"{root}/clean").select(
        "InvoiceNumber", "copies", "no_items", "count_differs", "total_differs")


def items_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs over the invoice table."""
    return items_bought_together(table(spark, tables_dir, "invoices"))


def customer_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every loyalty card in the invoice table."""
    return customer_segments(table(spark, tables_dir, "invoices"))
