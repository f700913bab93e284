"""Scalar column helpers: numbers, dates and banding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c, cutoffs: Sequence[tuple[float, str]], default: str) -> Column:
    """First matching threshold wins: ``[(5000, 'high'), (3000, 'medium')]``.

    A value must be strictly greater than a cutoff to take its label; NULL
    takes the default.
    """
    expr = None
    for cutoff, label in cutoffs:
        cond = _col(c) > F.lit(cutoff)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def clean_number(c, to_type: str = "decimal(20,2)") -> Column:
    """Strip thousands separators, '+' and '$', then cast; bad text is NULL."""
    stripped = F.regexp_replace(F.trim(_col(c)), r"[,+$]", "")
    return stripped.try_cast("decimal(38,6)").try_cast(to_type)


def combine_timestamp(date_col, time_col, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Date plus time-of-day text as a timestamp; NULL when either is unusable."""
    text = F.concat(F.date_format(_col(date_col), "yyyy-MM-dd"), F.lit(" "), _col(time_col))
    return F.try_to_timestamp(text, F.lit(fmt))


def format_date(c, pattern: str = "yyyy-MM-dd", tz: str | None = None) -> Column:
    """Optionally shift a UTC timestamp to ``tz``, then format it."""
    v = _col(c)
    if tz:
        v = F.from_utc_timestamp(v, tz)
    return F.date_format(v, pattern)


def shift_days(c, n: int) -> Column:
    """Date arithmetic: ``c`` plus ``n`` days."""
    return F.date_add(_col(c), n)


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds as a timestamp (UTC instant)."""
    return F.timestamp_millis(_col(c))


def convert_units(c, scale: float = 1.0, offset: float = 0.0, places: int | None = 2) -> Column:
    """``c * scale + offset``, rounded half up to ``places`` when given."""
    v = _col(c) * F.lit(scale) + F.lit(offset)
    return F.round(v, places) if places is not None else v


def celsius_to_fahrenheit(c, places: int = 2) -> Column:
    """°C to °F, rounded half up (through a decimal, so 98.605 rounds up)."""
    f = _col(c).try_cast("decimal(38,10)") * F.lit(9).cast("decimal(2,0)") / F.lit(5).cast("decimal(2,0)") + F.lit(32)
    return F.coalesce(F.round(f, places).cast("double"), F.round(_col(c) * 1.8 + 32, places))


def round_half_up(c, places: int = 2) -> Column:
    """Round a double half up on its decimal value; one too large for a decimal as it is."""
    return F.coalesce(F.round(_col(c).try_cast("decimal(38,10)"), places).cast("double"), F.round(_col(c), places))
