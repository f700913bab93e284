"""Projection, filtering, cleaning and reshaping operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: Sequence[str] | Mapping[str, str] | None = None,
            drop: Iterable[str] = ()) -> DataFrame:
    """Keep (optionally renaming ``{old: new}``) or drop columns."""
    out = df
    if keep is not None:
        if isinstance(keep, Mapping):
            out = out.select(*[F.col(k).alias(v) for k, v in keep.items()])
        else:
            out = out.select(*keep)
    drop = list(drop)
    return out.drop(*drop) if drop else out


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Bulk rename; dotted source names are taken literally."""
    return df.withColumnsRenamed(dict(mapping))


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add computed or constant columns in one projection."""
    return df.withColumns(exprs)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Retype columns; values that do not convert become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Filter by a column predicate or SQL text."""
    return df.filter(predicate)


def where_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range."""
    return df.filter(F.col(col).between(lo, hi))


def where_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose column is in the list."""
    return df.filter(F.col(col).isin(list(values)))


def where_text(df: DataFrame, col: str, pattern: str, regex: bool = True,
               flag: str | None = None) -> DataFrame:
    """Filter on a substring or regex, or add it as a boolean ``flag`` column."""
    cond = F.col(col).rlike(pattern) if regex else F.col(col).contains(pattern)
    if flag:
        return df.withColumn(flag, F.coalesce(cond, F.lit(False)))
    return df.filter(cond)


def where_null(df: DataFrame, col: str, negate: bool = False) -> DataFrame:
    """Keep rows whose column is NULL (or not NULL with ``negate``)."""
    return df.filter(F.col(col).isNotNull() if negate else F.col(col).isNull())


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with a constant per column."""
    return df.fillna(dict(values))


def drop_nulls(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULLs in any, all or chosen columns."""
    return df.dropna(how=how, subset=list(subset) if subset else None)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or distinct values of the chosen columns."""
    return (df.select(*cols) if cols else df).distinct()


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per business key: the row with the greatest ``order_by`` values.

    Implemented as a grouped ``max`` over a struct whose leading fields are
    the ordering values, so the reduction is partially aggregated before the
    shuffle and a hot key never has to be sorted in one task.  Ties on the
    ordering fall back to the remaining column values, which makes the
    result deterministic.  To prefer the smallest value, pass its negation.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = []
    for i, o in enumerate(order_by):
        ordering.append(o.alias(f"_o{i}"))
    packed = F.struct(*ordering, *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def flatten_struct(df: DataFrame, paths: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Lift nested fields to top-level columns (``{"a.b": "b"}`` or ``["a.b"]``)."""
    if not isinstance(paths, Mapping):
        paths = {p: p.split(".")[-1] for p in paths}
    return df.withColumns({alias: F.col(path) for path, alias in paths.items()})


def explode_items(df: DataFrame, array_col: str, keep: Sequence[str],
                  item_fields: Sequence[str] | None = None) -> DataFrame:
    """One row per array element with chosen header columns.

    Empty and NULL arrays give no row; the element's struct fields become
    columns.
    """
    exploded = df.select(*keep, F.inline(F.col(array_col)))
    if item_fields is not None:
        exploded = exploded.select(*keep, *item_fields)
    return exploded


def expand_range(df: DataFrame, col: str, out: str = "value") -> DataFrame:
    """Emit 1..n-1 for each n (nothing for n < 2)."""
    seq = F.when(F.col(col) >= 2, F.sequence(F.lit(1), F.col(col) - 1))
    return df.select("*", F.explode(seq).alias(out))


def union_all(*dfs: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Bag union by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=allow_missing)
    return out


_CAMEL = re.compile(r"(?<=[^A-Z_])(?=[A-Z])")


def snake_name(name: str) -> str:
    """Underscore before each capital that follows a non-capital; case kept.

    Idempotent: a capital already preceded by an underscore is left alone.
    """
    return _CAMEL.sub("_", name)


def normalize_names(df: DataFrame) -> DataFrame:
    """Apply :func:`snake_name` to every column name."""
    return df.toDF(*[snake_name(c) for c in df.columns])


def normalize_dates(df: DataFrame, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Columns named like a date and typed date/timestamp become text."""
    cols = []
    for f in df.schema.fields:
        typ = f.dataType.typeName()
        if "date" in f.name.lower() and typ in ("date", "timestamp", "timestamp_ntz"):
            cols.append(F.date_format(F.col(f.name), pattern).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
