"""Device-time parsing and UTC date derivation.

Accepted device-time text is either all digits, read as an epoch, or an
ISO-like ``yyyy-MM-dd[T ]HH:mm:ss[.f{1,9}][Z|+hh:mm|-hh:mm]``.  Text without a
zone is UTC.  Anything else - surrounding white space, clock times alone,
words such as ``now``, impossible dates - gives NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO-like layout; the whole text must match.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
DIGITS_PATTERN = r"^[0-9]+\z"

# Epoch magnitude limits: below the first is seconds, then millis, micros; nanos beyond.
EPOCH_SECONDS_LIMIT = 31_536_000_000
EPOCH_MILLIS_LIMIT = EPOCH_SECONDS_LIMIT * 1000
EPOCH_MICROS_LIMIT = EPOCH_MILLIS_LIMIT * 1000

# The years 1 to 9999 in epoch milliseconds.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _epoch_to_ts(digits: Column) -> Column:
    n = digits.try_cast("bigint")
    return (
        F.when(n < F.lit(EPOCH_SECONDS_LIMIT), F.timestamp_seconds(n))
        .when(n < F.lit(EPOCH_MILLIS_LIMIT), F.timestamp_millis(n))
        .when(n < F.lit(EPOCH_MICROS_LIMIT), F.timestamp_micros(n))
        .otherwise(F.timestamp_micros(floor_div(n, 1000)))
    )


def _iso_to_ts(text: Column) -> Column:
    # Sub-microsecond digits are cut, not rounded; text without a zone is UTC.
    micro = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")
    zoned = F.when(micro.rlike(ZONE_SUFFIX_PATTERN), micro).otherwise(F.concat(micro, F.lit("Z")))
    return zoned.try_cast("timestamp")


def parse_device_time(text: Column | str) -> Column:
    """UTC instant of device-time text, or NULL when it is not accepted."""
    t = F.col(text) if isinstance(text, str) else text
    return (
        F.when(t.rlike(DIGITS_PATTERN), _epoch_to_ts(t))
        .when(t.rlike(ISO_TIME_PATTERN), _iso_to_ts(t))
        .otherwise(F.lit(None).cast("timestamp"))
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Exact ``floor(value / divisor)`` of a long as a long (decimal arithmetic, no double rounding)."""
    return F.floor(value.cast("decimal(20,0)") / F.lit(divisor)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros_per_day = 86_400_000_000
    # Exact division keeps the date right for instants beyond 2^53 microseconds (far-future epochs).
    return F.date_from_unix_date(floor_div(F.unix_micros(t), micros_per_day).cast("int"))


def epoch_millis_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC instant, milliseconds kept; instants outside the years 1 to 9999 give NULL."""
    m = F.col(ms) if isinstance(ms, str) else ms
    return F.when(m.between(*EPOCH_MILLIS_RANGE), F.timestamp_millis(m))
