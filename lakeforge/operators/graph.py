"""Graph operators on edge tables ``(src, dst)``: degrees, extremes, BFS."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.joins import BLOCK, co_pairs
from lakeforge.session import ensure_checkpoint_dir

#: Leads from a table of vertices (``vertex``) to the distinct ones next to them.
Neighbours = Callable[[DataFrame], DataFrame]


def co_membership_edges(df: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """Symmetric, distinct edges between different members sharing a group."""
    m = df.select(F.col(group).alias("g"), F.col(member).alias("v")).dropna().distinct()
    once = co_pairs(m, "g", "v", block=block).select("v1", "v2").distinct()
    ends = F.explode(F.array(F.struct(F.col("v1").alias("src"), F.col("v2").alias("dst")), F.struct(F.col("v2").alias("src"), F.col("v1").alias("dst"))))
    return once.select(ends.alias("e")).select("e.src", "e.dst")


def along_edges(edges: DataFrame) -> Neighbours:
    """Steps along the edges (``src``, ``dst``)."""
    return lambda vertices: vertices.join(edges, vertices["vertex"] == edges["src"]).select(F.col("dst").alias("vertex")).distinct()


def through_groups(df: DataFrame, group: str, member: str) -> Neighbours:
    """Steps from members to all members of their groups, by way of the groups.

    Each step reads the memberships twice, so its work grows with them and not
    with the pairs of members.  A vertex may be next to itself.
    """
    m = df.select(F.col(group).alias("group"), F.col(member).alias("vertex")).dropna()
    return lambda vertices: m.join(m.join(vertices, "vertex", "left_semi").select("group").distinct(), "group", "left_semi").select("vertex").distinct()


def edges_from_adjacency(df: DataFrame, col: str = "value", sep: str = r"\s+") -> DataFrame:
    """Adjacency lines: the first token is the vertex, the rest its neighbours."""
    toks = F.split(F.trim(F.col(col)), sep)
    return (df.select(toks[0].cast("bigint").alias("src"),
                      F.explode(F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))).alias("dst"))
            .select("src", F.col("dst").cast("bigint").alias("dst")))


def adjacency_degrees(df: DataFrame, col: str = "value") -> DataFrame:
    """Neighbour tokens summed over each vertex's adjacency lines.

    A vertex may span several lines; repeated neighbours count again; a
    line holding only its vertex adds 0.  Lines are trimmed first, so a
    trailing space is not a neighbour.
    """
    toks = F.split(F.trim(F.col(col)), r"\s+")
    return (df.filter(F.trim(F.col(col)) != "")
            .select(toks[0].cast("bigint").alias("vertex"), (F.size(toks) - 1).alias("n"))
            .groupBy("vertex").agg(F.sum("n").cast("bigint").alias("degree")))


def degrees(edges: DataFrame, vertices: DataFrame | None = None, distinct_edges: bool = False) -> DataFrame:
    """Distinct neighbours per vertex; vertices without edges get 0.

    Where no edge comes twice, ``distinct_edges`` saves telling them apart again:
    they are counted where they lie, and only the counts are shuffled.
    """
    neighbours = F.count("dst") if distinct_edges else F.count_distinct("dst")
    deg = edges.groupBy(F.col("src").alias("vertex")).agg(neighbours.alias("degree"))
    if vertices is None:
        return deg
    return (vertices.select(F.col(vertices.columns[0]).alias("vertex")).distinct()
            .join(deg, "vertex", "left").fillna(0, subset=["degree"]))


def _vertex(spark: SparkSession, value) -> DataFrame:
    return spark.range(1).select(F.lit(int(value)).cast("bigint").alias("vertex"))


def bfs(spark: SparkSession, neighbours: Neighbours, source, max_depth: int = 10) -> DataFrame:
    """Fewest hops from ``source`` to every vertex reachable within ``max_depth``.

    Each level steps from the last one and drops vertices seen before.  The
    levels are checkpointed, so the plan does not grow with the depth.  Stops at
    an empty level or the depth limit.
    """
    ensure_checkpoint_dir(spark)
    level = _vertex(spark, source)
    visited = level.withColumn("hops", F.lit(0))
    for hops in range(1, max_depth + 1):
        level = neighbours(level).join(visited.select("vertex"), "vertex", "left_anti").checkpoint(eager=True)
        if level.isEmpty():
            break
        visited = visited.unionByName(level.withColumn("hops", F.lit(hops)))
    return visited


def separation(spark: SparkSession, neighbours: Neighbours, source, target, max_depth: int = 10) -> DataFrame:
    """Hops from ``source`` to ``target`` by a search from both ends that meets in the middle.

    Each turn takes one more level on the side whose last one is smaller.
    ``hits`` counts the vertices one hop short of the target on a shortest way:
    from where the searches meet, the way back to the target is followed through
    its own levels.  Edges must lead both ways.  Same vertex: 0 hops;
    unreachable within ``max_depth``: NULL hops, 0 hits.
    """
    ensure_checkpoint_dir(spark)
    hops, hits = (0, 0) if int(source) == int(target) else (None, 0)
    sides = [[_vertex(spark, source)], [_vertex(spark, target)]]
    sizes = [math.inf, 1]
    while hops is None and 0 not in sizes and len(sides[0]) + len(sides[1]) - 2 < max_depth:
        near = 0 if sizes[0] < sizes[1] else 1
        levels, other = sides[near], sides[1 - near]
        level = neighbours(levels[-1])
        for seen in levels[-2:]:
            level = level.join(seen, "vertex", "left_anti")
        levels.append(level.checkpoint(eager=True))
        sizes[near] = levels[-1].count()
        if sizes[0] == math.inf:
            sizes[0] = 1
        met = levels[-1].join(other[-1], "vertex", "left_semi")
        if not met.isEmpty():
            hops = len(sides[0]) + len(sides[1]) - 2
            for level in sides[1][-2:0:-1]:
                met = level.join(neighbours(met), "vertex", "left_semi")
            hits = met.count()
    return spark.range(1).select(F.lit(int(source)).cast("bigint").alias("source"), F.lit(int(target)).cast("bigint").alias("target"),
                                 F.lit(hops).cast("int").alias("hops"), F.lit(hits).cast("bigint").alias("hits"))
