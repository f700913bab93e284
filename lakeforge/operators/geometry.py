"""Convex hulls per group.

Points are reduced natively first (per group and x, only the lowest and
highest y can be hull vertices).  Hulls are then computed with Andrew's
monotone chain in ``mapInPandas`` over rows clustered and sorted by group,
so one Python call solves every group of a batch.  The work runs in two
levels, partial hulls per (group, bucket of x) and then the hull of those
vertices per group, so one large group is never solved by one task from
all of its points.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HULL_BUCKETS = 16

# Ship this module's functions to Python workers by value, so the hull step
# runs even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def monotone_chain(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Hull vertices counter-clockwise from the least (x, y); collinear points dropped.

    One or two distinct points come back sorted; a collinear set gives its
    two end points.
    """
    pts = sorted(set(points))
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower: list[tuple[int, int]] = []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list[tuple[int, int]] = []
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    hull = lower[:-1] + upper[:-1]
    if len(hull) < 2:
        return [pts[0], pts[-1]]
    return hull


KEY_COLUMNS = ["gv", "gnull", "b"]
HULL_SCHEMA = "gv BIGINT, gnull BOOLEAN, i INT, x INT, y INT"


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """Hulls of the complete groups in ``pdf`` (sorted by gv, gnull, b)."""
    keys = [pdf[c].to_numpy() for c in KEY_COLUMNS]
    x = pdf["x"].to_numpy(dtype="int64")
    y = pdf["y"].to_numpy(dtype="int64")
    change = np.zeros(max(len(pdf) - 1, 0), dtype=bool)
    for k in keys:
        change |= k[1:] != k[:-1]
    bounds = np.concatenate(([0], np.flatnonzero(change) + 1, [len(pdf)]))
    cols = {"gv": [], "gnull": [], "i": [], "x": [], "y": []}
    for a, b in zip(bounds[:-1], bounds[1:]):
        hull = monotone_chain(list(zip(x[a:b].tolist(), y[a:b].tolist())))
        cols["gv"] += [int(keys[0][a])] * len(hull)
        cols["gnull"] += [bool(keys[1][a])] * len(hull)
        cols["i"] += list(range(len(hull)))
        cols["x"] += [p[0] for p in hull]
        cols["y"] += [p[1] for p in hull]
    return pd.DataFrame({"gv": pd.array(cols["gv"], dtype="int64"),
                         "gnull": pd.array(cols["gnull"], dtype="bool"),
                         "i": pd.array(cols["i"], dtype="int32"),
                         "x": pd.array(cols["x"], dtype="int32"),
                         "y": pd.array(cols["y"], dtype="int32")})


def _hulls_of_sorted(batches):
    """Solve each group once, carrying a group split across batches forward."""
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if len(pdf) == 0:
            continue
        last = pdf.iloc[-1]
        tail = np.ones(len(pdf), dtype=bool)
        for c in KEY_COLUMNS:
            tail &= (pdf[c] == last[c]).to_numpy()
        carry = pdf[tail]
        done = pdf[~tail]
        if len(done):
            yield _solve(done)
    if carry is not None and len(carry):
        yield _solve(carry)


def _hull_pass(points: DataFrame) -> DataFrame:
    """One pass: the hull of every (gv, gnull, b) group of ``points``."""
    clustered = points.repartition(*KEY_COLUMNS).sortWithinPartitions(*KEY_COLUMNS, "x", "y")
    return clustered.select(*KEY_COLUMNS, "x", "y").mapInPandas(_hulls_of_sorted, HULL_SCHEMA)


def convex_hulls(points: DataFrame, group: str = "g", x: str = "x", y: str = "y",
                 buckets: int = HULL_BUCKETS) -> DataFrame:
    """(group_key, hull array<struct<x, y>>) per group of integer points.

    Points with a NULL coordinate or group key are skipped.
    """
    p = points.select(F.col(group).alias("g"), F.col(x).cast("int").alias("x"),
                      F.col(y).cast("int").alias("y")).dropna(subset=["g", "x", "y"])
    ext = p.groupBy("g", "x").agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    cand = ext.select(F.coalesce(F.col("g"), F.lit(0)).cast("bigint").alias("gv"),
                      F.col("g").isNull().alias("gnull"),
                      F.pmod(F.xxhash64("x"), F.lit(buckets)).alias("b"), "x",
                      F.explode(F.array_distinct(F.array("lo", "hi"))).alias("y"))
    partial = _hull_pass(cand)
    final = _hull_pass(partial.select("gv", "gnull", F.lit(0).cast("bigint").alias("b"), "x", "y"))
    return final.groupBy(F.when(~F.col("gnull"), F.col("gv")).alias("group_key")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "x", "y"))),
                    lambda s: F.struct(s["x"].alias("x"), s["y"].alias("y"))).alias("hull"))
