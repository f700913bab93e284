"""Jobs over the order-entry tables (customer, orders, lineitem, part, region,
nation) and the event log: bands, joins, reduces, primes, hulls, the part
graph, model fits and day-split exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.scalars import band
from lakeforge.operators import graph, ml
from lakeforge.operators.aggregates import product_of
from lakeforge.operators.geometry import convex_hulls
from lakeforge.operators.joins import filtered_join, lookup
from lakeforge.operators.ordering import rows_at_extreme, top_k
from lakeforge.operators.primes import filter_primes
from lakeforge.session import work_dir
from lakeforge.sinks.files import split_by_key
from lakeforge.sources.tables import table

#: Balance bands, highest first: (strictly above, label).
BALANCE_BANDS = [(5000, "high"), (3000, "medium"), (1000, "low")]


def balance_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's balance band: high, medium, low or invalid."""
    c = table(spark, tables_dir, "customer")
    return c.select("c_custkey", "c_acctbal", band("c_acctbal", BALANCE_BANDS, "invalid").alias("level"))


def region_nation_pairs(region: DataFrame, nation: DataFrame) -> DataFrame:
    """Cartesian product of two small dimensions (the pairing is the result)."""
    pairs = region.select("r_regionkey", "r_name").crossJoin(nation.select("n_nationkey", "n_name", "n_regionkey"))
    return pairs.select("r_regionkey", "r_name", "n_nationkey", "n_name",
                        F.coalesce(F.col("n_regionkey") == F.col("r_regionkey"), F.lit(False))
                        .alias("same_region"))


def region_nation_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region paired with every nation."""
    return region_nation_pairs(table(spark, tables_dir, "region"), table(spark, tables_dir, "nation"))


def filtered_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders over 5000 joined to customers with non-positive balance."""
    o = table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    c = table(spark, tables_dir, "customer").select("c_custkey", "c_acctbal")
    j = filtered_join(o, c, o["o_custkey"] == c["c_custkey"], F.col("o_totalprice") > 5000,
                      F.col("c_acctbal") <= 0)
    return j.select("o_orderkey", "c_custkey", "c_acctbal", "o_totalprice")


def quantity_product_by_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product of line quantities per order."""
    li = table(spark, tables_dir, "lineitem").filter(F.col("l_orderkey").isNotNull())
    return product_of(li, "l_quantity", ["l_orderkey"])


def prime_order_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose key is prime."""
    o = table(spark, tables_dir, "orders").select("o_orderkey", "o_totalprice")
    return filter_primes(o, "o_orderkey")


def convex_hulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hull of each supplier's (quantity, part key mod 1000) points."""
    li = table(spark, tables_dir, "lineitem").filter(F.col("l_partkey").isNotNull())
    pts = li.select(F.col("l_suppkey").alias("g"), F.col("l_quantity").cast("int").alias("x"),
                    F.pmod(F.col("l_partkey"), F.lit(1000)).cast("int").alias("y"))
    return convex_hulls(pts)


# ---------------------------------------------------------------------------
# Part graph: parts are neighbours when an order holds both


def part_edges(lineitem: DataFrame) -> DataFrame:
    """Edges between parts that share an order."""
    return graph.co_membership_edges(lineitem, "l_orderkey", "l_partkey")


def part_vertices(lineitem: DataFrame) -> DataFrame:
    """Every part that appears with an order."""
    return (lineitem.filter(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull())
            .select(F.col("l_partkey").alias("vertex")).distinct())


def part_degrees(lineitem: DataFrame) -> DataFrame:
    """Distinct neighbours of every part (0 when it shares no order)."""
    d = graph.degrees(part_edges(lineitem), part_vertices(lineitem), distinct_edges=True)
    return d.select(F.col("vertex").alias("part_key"), F.col("degree").cast("bigint").alias("degree"))


def _named(spark: SparkSession, tables_dir: str, degs: DataFrame) -> DataFrame:
    part = table(spark, tables_dir, "part").select(F.col("p_partkey").alias("part_key"),
                                                   F.col("p_name").alias("name"))
    return lookup(degs, part, "part_key", "left").select("part_key", "name", "degree")


def part_graph_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree of every vertex of the part graph."""
    return part_degrees(table(spark, tables_dir, "lineitem"))


def most_connected_part_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-degree part (smallest key on ties) with its name."""
    degs = part_degrees(table(spark, tables_dir, "lineitem"))
    best = top_k(degs, [F.col("degree").desc(), F.col("part_key").asc()], 1)
    return _named(spark, tables_dir, best)


def least_connected_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every part at the lowest degree, with names."""
    degs = part_degrees(table(spark, tables_dir, "lineitem"))
    return _named(spark, tables_dir, rows_at_extreme(degs, "degree", "min"))


def _part_steps(lineitem: DataFrame) -> graph.Neighbours:
    return graph.through_groups(lineitem, "l_orderkey", "l_partkey")


def part_graph_bfs_job(spark: SparkSession, tables_dir: str, source: int | None = None,
                       max_depth: int = 10) -> DataFrame:
    """Fewest hops from a source part to every part within a depth limit."""
    li = table(spark, tables_dir, "lineitem")
    if source is None:
        source = li.agg(F.min("l_partkey")).first()[0]
    out = graph.bfs(spark, _part_steps(li), source, max_depth)
    return out.select(F.col("vertex").alias("part_key"), "hops")


def degrees_of_separation_job(spark: SparkSession, tables_dir: str, source: int | None = None,
                              target: int | None = None, max_depth: int = 10) -> DataFrame:
    """Hops between two parts and the frontier edges into the target."""
    li = table(spark, tables_dir, "lineitem")
    if source is None or target is None:
        lo, hi = li.agg(F.min("l_partkey"), F.max("l_partkey")).first()
        source = lo if source is None else source
        target = hi if target is None else target
    return graph.separation(spark, _part_steps(li), source, target, max_depth)


# ---------------------------------------------------------------------------
# Models


def train_test_split_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every line item labelled train or test, reproducibly from a seed."""
    li = table(spark, tables_dir, "lineitem")
    return ml.split(li, (0.5, 0.5), seed).select("l_orderkey", "l_linenumber", "split")


def _with_split(df: DataFrame, seed: int) -> DataFrame:
    """Keep an existing ``split`` column, else split whole rows 50/50 by seed."""
    return df if "split" in df.columns else ml.split(df, (0.5, 0.5), seed)


def fit_and_score_linear(df: DataFrame, label: str, feature: str, seed: int = 42) -> DataFrame:
    """Fit elastic net on the train rows (10 iterations, reg 0.3, mix 0.8), score the test rows."""
    data = _with_split(df, seed).select(F.col(label).cast("double").alias("label"),
                                        F.col(feature).cast("double").alias("feature"),
                                        "split").dropna()
    vec = ml.assemble(data, ["feature"], "label")
    model = ml.fit_linear(vec.filter(F.col("split") == "train"))
    return ml.score(model, vec.filter(F.col("split") == "test"), ["label", "feature"])


def fit_and_score_tree(df: DataFrame, label: str, features: list[str], seed: int = 42) -> DataFrame:
    """Fit a regression tree (depth 5, 32 bins) on the train rows, score the test rows."""
    data = _with_split(df, seed).select(*[F.col(c).cast("double").alias(c) for c in features],
                                        F.col(label).cast("double").alias("label"),
                                        "split").dropna()
    vec = ml.assemble(data, features, "label")
    model = ml.fit_tree(vec.filter(F.col("split") == "train"), max_depth=5, max_bins=32)
    return ml.score(model, vec.filter(F.col("split") == "test"), [*features, "label"])


def _value() -> Column:
    return F.col("l_quantity") * F.col("l_extendedprice")


def linear_regression_fit_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A line's value (quantity times price) on its quantity, split exactly as :func:`train_test_split_job`."""
    li = ml.split(table(spark, tables_dir, "lineitem"), (0.5, 0.5), seed)
    return fit_and_score_linear(li.withColumn("value", _value()), "value", "l_quantity", seed)


def regression_tree_fit_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """What a line costs in the end on its quantity, discount and tax, split as :func:`train_test_split_job`."""
    li = ml.split(table(spark, tables_dir, "lineitem"), (0.5, 0.5), seed)
    charge = _value() * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))
    return fit_and_score_tree(li.withColumn("charge", charge), "charge", ["l_quantity", "l_discount", "l_tax"], seed)


# ---------------------------------------------------------------------------
# Event log


def split_events_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one CSV folder per event day in one pass; report rows per folder.

    The counts are read back from the written folders.
    """
    ev = table(spark, tables_dir, "events")
    out = work_dir(spark, "events-by-day")
    split_by_key(ev, F.to_date("ts"), out, key_name="day")
    written = spark.read.option("header", True).csv(out)
    return (written.groupBy(F.col("day").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows")))


def frequent_transfer_recipients(events: DataFrame, min_count: int = 2) -> DataFrame:
    """Recipients with at least ``min_count`` transfers, most first."""
    counts = events.groupBy(F.col("user_id").alias("recipient")).agg(F.count(F.lit(1)).alias("transfers"))
    return counts.filter(F.col("transfers") >= min_count).orderBy(F.col("transfers").desc())
