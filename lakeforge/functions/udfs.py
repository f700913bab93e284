"""Extension points for a user's own per-row logic.

Built-in operators never use these; they exist so a user can plug in a
Python function where no native expression fits.  All of them run
vectorised over Arrow batches (pandas UDFs), never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def vectorized(fn: Callable, return_type) -> Callable[..., Column]:
    """Wrap a per-value function as a pandas UDF applied to whole batches.

    ``fn`` receives one value per input column; NULL inputs give NULL.
    """
    def batch(*series: pd.Series) -> pd.Series:
        frame = pd.concat(series, axis=1)
        out = [None if any(pd.isna(v) for v in row) else fn(*row)
               for row in frame.itertuples(index=False, name=None)]
        return pd.Series(out, dtype="object")
    return F.pandas_udf(batch, return_type)


def apply_scalar(df: DataFrame, fn: Callable, cols: Sequence[str], return_type,
                 out: str) -> DataFrame:
    """Add ``out = fn(*cols)`` computed by a pandas UDF (a string, date, number...)."""
    return df.withColumn(out, vectorized(fn, return_type)(*[F.col(c) for c in cols]))


def apply_struct(df: DataFrame, fn: Callable, cols: Sequence[str], schema: str,
                 out: str) -> DataFrame:
    """Add a struct column ``out`` from a function returning a dict of fields."""
    def batch(*series: pd.Series) -> pd.DataFrame:
        frame = pd.concat(series, axis=1)
        rows = [fn(*row) for row in frame.itertuples(index=False, name=None)]
        return pd.DataFrame(rows)
    udf = F.pandas_udf(batch, schema)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def register(spark: SparkSession, name: str, fn: Callable, return_type) -> None:
    """Make ``fn`` callable from SQL as ``name(...)`` (vectorised)."""
    spark.udf.register(name, vectorized(fn, return_type))
