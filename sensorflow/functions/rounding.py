"""Exact rounded means.

A rounded ``avg`` of doubles is not portable between engines.  Whole numbers are
summed as longs and doubles as the decimals they print as, both exactly and with
partial aggregation, and the mean is rounded once with exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Doubles are summed in units of 10^-15, which holds every digit of a latitude or a temperature.
UNIT_DIGITS = 15


def exact_parts(column: str, name: str, times: Column | None = None) -> list[Column]:
    """Aggregates of a double column from which :func:`exact_mean` takes its mean; partial sums can be merged.

    With ``times`` each value counts so many times; -1 takes it back.
    """
    value = F.col(column)
    # A double is cast to the decimal it prints as.  Values too large for it leave the exact sum incomplete.
    units = (value.try_cast(f"decimal(33,{UNIT_DIGITS})") * F.lit(10**UNIT_DIGITS).cast("decimal(16,0)")).cast("decimal(38,0)")
    if times is not None:
        return [
            F.try_sum(units * times).alias(f"_{name}_sum"),
            F.coalesce(F.sum(F.when(units.isNotNull(), times)), F.lit(0)).alias(f"_{name}_exact"),
            F.coalesce(F.sum(F.when(value.isNotNull(), times)), F.lit(0)).alias(f"_{name}_n"),
            F.sum(value * times).alias(f"_{name}_total"),
        ]
    return [
        F.try_sum(units).alias(f"_{name}_sum"),
        F.count(units).alias(f"_{name}_exact"),
        F.count(value).alias(f"_{name}_n"),
        F.sum(value).alias(f"_{name}_total"),
    ]


def exact_mean(name: str, digits: int) -> Column:
    """The mean of :func:`exact_parts`, rounded half away from zero; of values beyond 10^18 a mean of doubles."""
    total, exact, count = (F.col(f"_{name}_{part}") for part in ("sum", "exact", "n"))
    rounded = half_away_mean(total, count, 10**UNIT_DIGITS, digits)
    return F.when((exact == count) & total.isNotNull(), rounded).otherwise(F.col(f"_{name}_total") / count)


def _exact_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for decimals with ``b > 0``, computed without rounding."""
    r = F.pmod(a, b)
    return ((a - r) / b).cast("decimal(38,0)")


def half_away_mean(total: Column, count: Column, scale: int, digits: int) -> Column:
    """Mean of values given as ``total`` of scaled longs over ``count``, rounded half away from zero.

    The result is a double with ``digits`` decimals; ``count`` of 0 gives NULL.
    """
    unit = 10**digits
    if unit % scale == 0:
        mult, div = unit // scale, 1
    else:
        mult, div = 1, scale // unit
    num = total.cast("decimal(38,0)") * F.lit(mult).cast("decimal(20,0)")
    den = count.cast("decimal(38,0)") * F.lit(div).cast("decimal(20,0)")
    q = _exact_div(F.abs(num) * F.lit(2) + den, den * F.lit(2))
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(count > 0, signed.cast("double") / F.lit(float(unit)))


def half_even_mean(total: Column, count: Column, digits: int) -> Column:
    """Mean of integer values rounded half to even, as a double; ``count`` of 0 gives NULL."""
    unit = 10**digits
    num = total.cast("decimal(38,0)") * F.lit(unit).cast("decimal(20,0)")
    den = count.cast("decimal(38,0)")
    r = F.pmod(num, den)
    q = ((num - r) / den).cast("decimal(38,0)")
    rem2 = r * F.lit(2)
    rounded = (
        F.when(rem2 > den, q + 1)
        .when(rem2 < den, q)
        .otherwise(F.when(F.pmod(q, F.lit(2)) == 0, q).otherwise(q + 1))
    )
    return F.when(count > 0, rounded.cast("double") / F.lit(float(unit)))
