"""Join operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most members of a group, on average, that one side of a pairing task holds.
BLOCK = 1000


def join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join by shared column names or an expression; any join type."""
    if how == "cross":
        return left.crossJoin(right)
    return left.join(right, on, how)


def lookup(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Attach attributes from a dimension.

    Spark broadcasts a dimension whose size in bytes allows it and else splits
    skewed keys.  A missing key gives NULL attributes with the default left join.
    """
    return fact.join(dim, on, how)


def filtered_join(left: DataFrame, right: DataFrame, on, left_pred: Column,
                  right_pred: Column, how: str = "inner") -> DataFrame:
    """Predicates on each side; Catalyst pushes them below the join."""
    return left.filter(left_pred).join(right.filter(right_pred), on, how)


def denormalize(fact: DataFrame, dims: Sequence[tuple[DataFrame, object]],
                how: str = "inner") -> DataFrame:
    """Chain lookups of several dimensions onto a fact table."""
    out = fact
    for dim, on in dims:
        out = lookup(out, dim, on, how)
    return out


def co_pairs(df: DataFrame, group: str, member: str, values: Sequence[str] = (), block: int = BLOCK) -> DataFrame:
    """Each pair of different members of one group, once, as ``<member>1 < <member>2``.

    ``df`` has one row per group and member, whose ``values`` go with it (also
    with 1 and 2 at the end).  A group is dealt into blocks by its own count, and
    every two of its blocks meet in a task of their own, so a hot group is spread
    over the more tasks the larger it is.  Small groups are one block.
    """
    blocks = df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    dealt = df.join(blocks, group).withColumn("_own", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))

    def side(n: int, first: Column | str, second: Column | str) -> DataFrame:
        named = [F.col(c).alias(f"{c}{n}") for c in (member, *values)]
        return dealt.select(group, *named, "_own", every.alias("_other")).select(
            group, *[f"{c}{n}" for c in (member, *values)], F.col(first).alias("_a"), F.col(second).alias("_b"))

    return (side(1, "_own", "_other").join(side(2, "_other", "_own"), [group, "_a", "_b"])
            .where(F.col(f"{member}1") < F.col(f"{member}2")).drop("_a", "_b"))
