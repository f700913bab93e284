"""Sorting, top-k and extreme-row operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Mixed-direction sort."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = None) -> DataFrame:
    """First ``k`` rows under ``order``; planned as a bounded top-k, not a full sort.

    With ``rank_name`` the rows are numbered 1..k in order (the numbering
    runs over at most ``k`` rows).
    """
    top = df.orderBy(*order).limit(k)
    if rank_name:
        top = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return top


def top_groups(df: DataFrame, keys: Sequence[str], measure: Column, k: int,
               where: Column | None = None, name: str = "measure",
               tie_break: Sequence[Column] = ()) -> DataFrame:
    """Aggregate per key, then keep the ``k`` largest groups."""
    src = df.filter(where) if where is not None else df
    agg = src.groupBy(*keys).agg(measure.alias(name))
    return top_k(agg, [F.col(name).desc(), *tie_break], k)


def order_statistics(df: DataFrame, col: str, parts: int) -> list:
    """The values that cut ``df`` into ``parts`` groups of equal size when sorted by ``col``.

    The k-th of them is the smallest value that at least k of ``parts`` rows
    don't exceed.  Values are counted first, then numbered within ranges, so
    no task sorts the whole column.  NULLs are left out.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count("*").alias("n"))
    dealt = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("part").agg(F.sum("n").alias("size"))
    # One row for each range.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    rows = df.where(F.col(col).isNotNull()).count()
    cuts = F.array(*[F.lit(-(-k * rows // parts)) for k in range(1, parts)])
    found = (dealt.join(ranges, "part").withColumn("upto", upto)
             .select("value", F.explode(F.filter(cuts, lambda k: (k > F.col("upto") - F.col("n")) & (k <= F.col("upto"))))))
    return sorted(r["value"] for r in found.collect())


def rows_at_extreme(df: DataFrame, col: str, kind: str = "min",
                    partition: Sequence[str] = ()) -> DataFrame:
    """Every row tied at the min or max of ``col`` (globally or per partition).

    The extreme is computed by an aggregate and joined back, so no group is
    ever sorted or gathered in one task.
    """
    fn = F.min if kind == "min" else F.max
    if not partition:
        # A scalar subquery: the extreme is computed once, then used as a literal.
        return df.filter(F.col(col) == df.select(fn(col)).scalar())
    ext = df.groupBy(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(partition)]).agg(
        fn(col).alias("__ext"))
    cond = None
    for i, p in enumerate(partition):
        c = df[p].eqNullSafe(ext[f"__p{i}"])  # a NULL partition key is a group of its own
        cond = c if cond is None else cond & c
    joined = df.join(ext, cond, "inner")
    return joined.filter(F.col(col) == F.col("__ext")).select(*df.columns)


def rank_top(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank",
             partition: Sequence[str] = ()) -> DataFrame:
    """Keep the best ``k`` rows (per partition) numbered 1..k."""
    from pyspark.sql import Window
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def with_literals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant columns."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def number_rows(df: DataFrame, col: str, name: str = "row_number") -> DataFrame:
    """Rows numbered from 1 in order of ``col``, without sorting them all in one task.

    Ranges of ``col`` are numbered apart; one row for each range then tells how
    many rows come before it.  NULLs come first, and ties in any order.
    """
    ranges = df.repartitionByRange(col).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = (ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
             .select("__range", F.coalesce(earlier, F.lit(0)).alias("__before")))
    within = F.row_number().over(Window.partitionBy("__range").orderBy(col))
    return (ranges.withColumn(name, within).join(F.broadcast(sizes), "__range")
            .withColumn(name, F.col(name) + F.col("__before")).drop("__range", "__before"))
