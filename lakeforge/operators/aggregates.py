"""Keyed aggregates, profiles and statistics.

Everything here is a single ``groupBy().agg()`` (partial aggregation on the
map side, one shuffle on the keys) or a global aggregate; nothing gathers
a group's rows into one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def summarize(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Whole-table aggregates: ``{"n": F.count("*"), "total": F.sum("x")}``."""
    return df.agg(*[e.alias(n) for n, e in measures.items()])


def value_counts(df: DataFrame, cols: Sequence[str], where: Column | None = None,
                 name: str = "count") -> DataFrame:
    """Histogram of value combinations; NULL is its own group."""
    src = df.filter(where) if where is not None else df
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def total_by(df: DataFrame, keys: Sequence[str], col: str, scale: int | None = 2,
             name: str = "total") -> DataFrame:
    """Sum per key, rounded half up to ``scale`` places."""
    s = F.sum(col)
    if scale is not None:
        s = F.round(s.cast("decimal(38,10)"), scale).cast("double")
    return df.groupBy(*keys).agg(s.alias(name))


def mean_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Mean per key of the given (default: all numeric) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"avg_{c}") for c in cols])


def extreme_by(df: DataFrame, key: str, col: str, kind: str = "min",
               where: Column | None = None) -> DataFrame:
    """Min or max of ``col`` per key, optionally over filtered rows."""
    src = df.filter(where) if where is not None else df
    fn = F.min if kind == "min" else F.max
    return src.groupBy(key).agg(fn(col).alias(f"{kind}_{col}"))


def group_stats(df: DataFrame, keys: Sequence[str], col: str,
                date_col: str | None = None) -> DataFrame:
    """Count, sum, min, max and mean of ``col`` plus the span of ``date_col``."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(col).alias("total"),
            F.min(col).alias("min"), F.max(col).alias("max"), F.avg(col).alias("mean")]
    if date_col:
        aggs += [F.min(date_col).alias("first"), F.max(date_col).alias("last")]
    return df.groupBy(*keys).agg(*aggs)


def distinct_count(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Exact count of distinct non-NULL values, global or per key."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(f"distinct_{col}"))


def conditional_totals(df: DataFrame, keys: Sequence[str],
                       cases: Mapping[str, tuple[Column, Column | None]]) -> DataFrame:
    """``{"wins": (pos == 1, None), "buy": (type == 'BUY', amount)}``.

    A case with no value column counts matching rows; otherwise it sums the
    value over matching rows (other rows add 0).
    """
    aggs = []
    for name, (cond, value) in cases.items():
        if value is None:
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))
        else:
            aggs.append(F.sum(F.when(cond, value).otherwise(F.lit(0))).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def groups_having(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column],
                  predicate: Column) -> DataFrame:
    """Aggregate, then filter on an aggregate."""
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()]).filter(predicate)


def collect_by(df: DataFrame, key: str, cols: Sequence[str], name: str = "items") -> DataFrame:
    """Gather values (as sorted structs) per key.

    Only for groups whose size is bounded by the caller's domain (e.g. a
    point set per group); prefer an aggregate otherwise.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))


def product_of(df: DataFrame, col: str, keys: Sequence[str] = (), name: str = "product") -> DataFrame:
    """Multiplicative reduce as a double; NULLs ignored, overflow is infinity."""
    return df.groupBy(*keys).agg(F.product(F.col(col).cast("double")).alias(name))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Typed count, mean, sample stddev, min and max per column (one row each).

    One pass computes all statistics; the result is unpivoted to one row
    per column.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def _render(c: str, typ: T.DataType) -> Column:
    """Text form of a value for profiles: dates as yyyy-MM-dd, floats shortest."""
    if isinstance(typ, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    if isinstance(typ, T.FloatType):
        return F.col(c).cast("string")
    return F.col(c).cast("string")


def _count_bits(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name`` and ``n``: exact distinct non-NULL values of integer columns.

    Values set bits of bitmaps, which are combined before the shuffle.  Each
    column is read by a scan of its own, and no other column with it.
    """
    places = [df.where(F.col(c).isNotNull()).select(
        F.lit(c).alias("column_name"), F.bitmap_bucket_number(F.col(c).cast("long")).alias("bucket"),
        F.bitmap_bit_position(F.col(c).cast("long")).alias("bit")) for c in cols]
    maps = reduce(DataFrame.union, places).groupBy("column_name", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    return maps.groupBy("column_name").agg(F.sum(F.bitmap_count("bits")).alias("n"))


def profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count, distinct non-NULL count, min and max as text.

    Also ``duplicate_rows``: row count minus distinct whole rows.  Distinct
    counts are exact.  Those of an integer column come from bitmaps wherever
    these take no more room than the values would; a first pass over the
    ranges tells.  The other columns are counted value by value.  Columns that
    can't be ordered (maps, for one) are not supported.
    """
    fields = df.schema.fields
    ranges = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        ranges += [F.count_if(F.col(f.name).isNull()).alias(f"nulls{i}"), F.min(f.name).alias(f"min{i}"), F.max(f.name).alias(f"max{i}")]
    texts = [_render(f"{end}{i}", f.dataType).alias(f"{end}{i}") for i, f in enumerate(fields) for end in ("min", "max")]
    seen = df.agg(*ranges).select("rows", *[f"nulls{i}" for i in range(len(fields))], *texts).first()

    integers = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    # A bitmap spends a bit on every number of the range, a value 64 bits.
    dense = [f.name for i, f in enumerate(fields) if isinstance(f.dataType, integers) and seen[f"min{i}"] is not None
             and int(seen[f"max{i}"]) - int(seen[f"min{i}"]) < 64 * seen["rows"]]
    others = [f.name for f in fields if f.name not in dense]
    counted = df.agg(F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
                     *[F.count_distinct(c).alias(f"distinct{i}") for i, c in enumerate(others)])
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"distinct{i}").alias("n")) for i, c in enumerate(others)],
                     F.struct(F.lit(None).cast("string").alias("column_name"), F.col("distinct_rows").alias("n")))
    counts = counted.select(F.inline(values))
    if dense:
        counts = counts.union(_count_bits(df, dense))
    n = {r["column_name"]: r["n"] for r in counts.collect()}
    rows = [(f.name, seen[f"nulls{i}"], n[f.name], seen[f"min{i}"], seen[f"max{i}"], seen["rows"] - n[None]) for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(
        rows, "column_name STRING, nulls BIGINT, distinct BIGINT, min_value STRING, max_value STRING, duplicate_rows BIGINT")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample Pearson correlation for every ordered pair of ``cols``.

    Rows with a NULL in any column are skipped.  A pair is NULL when either
    side has zero variance or fewer than two rows remain.
    """
    src = df.dropna(subset=list(cols))
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        aggs.append(F.var_samp(c).alias(f"v__{c}"))
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"c__{a}__{b}"))
    wide = src.agg(*aggs)
    rows = []
    for a in cols:
        for b in cols:
            x, y = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            cov = F.col(f"c__{x}__{y}")
            denom = F.sqrt(F.col(f"v__{a}")) * F.sqrt(F.col(f"v__{b}"))
            r = F.when((F.col("__n") >= 2) & (F.col(f"v__{a}") > 0) & (F.col(f"v__{b}") > 0),
                       F.lit(1.0) if a == b else cov / denom)
            rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                 r.cast("double").alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Keys held by two or more rows (NULL keys compare equal)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .filter(F.col(name) > 1))


def partition_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Row count per partition value (NULL is its own partition)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
