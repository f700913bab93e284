"""Prime filter by a deterministic Miller-Rabin test."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

#: Bases that together expose every composite below 2**64.
WITNESSES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)


def is_prime(n: int) -> bool:
    """Whether ``n`` (below 2**64) is a prime number."""
    if n < 2:
        return False
    for p in WITNESSES:
        if n % p == 0:
            return n == p
    twos = ((n - 1) & -(n - 1)).bit_length() - 1
    for base in WITNESSES:
        x = pow(base, (n - 1) >> twos, n)
        if x != 1 and not any(pow(x, 1 << i, n) == n - 1 for i in range(twos)):
            return False
    return True


@pandas_udf(BooleanType())
def _tested(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for numbers in batches:
        yield numbers.map(is_prime).astype(bool)


def _undivided(key: Column) -> Column:
    """Numbers that no witness divides, and the witnesses themselves: cheap to tell, and few remain."""
    divided = F.lit(False)
    for p in WITNESSES:
        divided = divided | (key % p == 0)
    return (key > 1) & (~divided | key.isin(*WITNESSES))


def filter_primes(df: DataFrame, col: str) -> DataFrame:
    """Rows whose integer ``col`` is a prime number; nulls and numbers below 2 are not.

    Each row is judged by itself, so the work grows with the rows and hardly with
    the size of the numbers.
    """
    key = F.col(col).cast("long")
    return df.where(_undivided(key)).where(_tested(key))
