"""Reusable column expressions. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The one status text that means a disruption; case and spaces matter.
DISRUPTED_STATUS = "DISRUPTED"

_MICROS_PER_DAY = 86_400_000_000
_EPOCH = _dt.datetime(1970, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def disrupted_flag(status="status") -> Column:
    """1 when status is exactly ``DISRUPTED``, else 0 (NULL included)."""
    return F.when(_col(status) == F.lit(DISRUPTED_STATUS), F.lit(1)).otherwise(F.lit(0))


def clean_double(c) -> Column:
    """The value with NaN turned into NULL, so aggregates skip it."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def rounded_ratio(numerator, denominator, places: int = 4) -> Column:
    """k / n rounded half up to ``places`` decimals, exactly, in integer arithmetic.

    round(k/n, p) = floor((2 * 10^p * k + n) / (2 * n)) / 10^p, computed on longs
    so that no floating error can move a value across a rounding boundary.
    """
    k = _col(numerator).cast("long")
    n = _col(denominator).cast("long")
    scale = 10 ** places
    whole = F.when(n > 0, _floor_div(F.lit(2 * scale) * k + n, F.lit(2) * n))
    return whole.cast("double") / F.lit(float(scale))


def _floor_div(a: Column, b: Column) -> Column:
    """Integer floor division of longs for b > 0 (``div`` truncates toward zero)."""
    return F.call_function("div", a - F.pmod(a, b), b)


def round_half_up(c, places: int = 4) -> Column:
    """Decimal half-up rounding of a double (Spark's ``round``)."""
    return F.round(_col(c), places)


def calendar_day_diff(start="ship_date", end="expected_delivery") -> Column:
    """Calendar-date boundaries crossed from start to end (23:00 -> 01:00 is 1)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(c))


def elapsed_days(start="ship_date", end="expected_delivery") -> Column:
    """Whole 24-hour days from start to end, floored (+2h is 0, -2h is -1)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return _floor_div(micros, F.lit(_MICROS_PER_DAY)).cast("int")


def weekday_monday0(c="ship_date") -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    return F.weekday(_col(c)).cast("int")
