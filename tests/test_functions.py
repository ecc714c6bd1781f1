import datetime as dt

from pyspark.sql import functions as F

from sensorflow.functions.codecs import base64_decimal
from sensorflow.functions.rounding import half_away_mean, half_even_mean
from sensorflow.functions.severity import aqi_severity, temp_severity
from sensorflow.functions.times import parse_device_time


def test_aqi_bands(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 50, 51, 100, 101, 150, 151, 200, 201, None]], "a int")
    got = [r[0] for r in df.select(aqi_severity("a")).collect()]
    assert got == ["Good", "Good", "Moderate", "Moderate", "Unhealthy for Sensitive Groups",
                   "Unhealthy for Sensitive Groups", "Unhealthy", "Unhealthy", "Hazardous", "Unknown"]


def test_temperature_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [-0.01, 0.0, 35.0, 35.01, None]], "t double")
    got = [r[0] for r in df.select(temp_severity("t")).collect()]
    assert got == ["Extreme Cold", "Normal", "Normal", "Extreme Heat", "Normal"]


def test_device_time_forms(spark):
    texts = ["nope", "now", "2024-02-30T00:00:00Z", "1704067200", "1704067200000", "2024-01-01T23:30:00-05:00",
             "2024-01-01 10:00:00", " 2024-01-01T10:00:00Z", "12:30:00", "2024", "", None,
             "2024-01-01T10:00:00.123456789Z", "1704067200000000", "1704067200000000000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_device_time("t")).collect()]
    utc = dt.datetime(2024, 1, 1)
    assert got[:3] == [None, None, None]
    assert got[3] == utc and got[4] == utc
    assert got[5] == dt.datetime(2024, 1, 2, 4, 30)
    assert got[6] == dt.datetime(2024, 1, 1, 10)
    assert got[7:9] == [None, None]
    assert got[9] == dt.datetime(1970, 1, 1, 0, 33, 44)  # all digits is an epoch in seconds
    assert got[10:12] == [None, None]
    assert got[12] == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert got[13] == utc and got[14] == utc


def test_base64_decimals(spark):
    df = spark.createDataFrame([(v,) for v in ["CGY=", "/gw=", "AA==", "AYaf", "/w==", "!!", "", None, "AYag"]], "b string")
    got = [r[0] for r in df.select(base64_decimal(F.col("b"))).collect()]
    assert [None if g is None else str(g) for g in got] == ["21.50", "-5.00", "0.00", "999.99", "-0.01", None, None, None, None]


def test_rounding_ties(spark):
    df = spark.createDataFrame([(1, 4), (-1, 4), (5, 2), (0, 0), (25, 10)], "s long, n long")
    away = [r[0] for r in df.select(half_away_mean(F.col("s"), F.col("n"), 1, 1)).collect()]
    even = [r[0] for r in df.select(half_even_mean(F.col("s"), F.col("n"), 1)).collect()]
    assert away == [0.3, -0.3, 2.5, None, 2.5]
    assert even == [0.2, -0.2, 2.5, None, 2.5]


def test_rounded_means_match_exact_fractions(spark):
    import random
    from fractions import Fraction

    rng = random.Random(7)
    cases = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(400)]
    cases += [(1, 4), (-1, 4), (5, 10), (-5, 10), (15, 100), (0, 3)]
    df = spark.createDataFrame(cases, "s long, n long")
    got = df.select(
        "s",
        "n",
        half_away_mean(F.col("s"), F.col("n"), 1, 1).alias("away"),
        half_away_mean(F.col("s"), F.col("n"), 1_000_000, 6).alias("away_micro"),
        half_even_mean(F.col("s"), F.col("n"), 1).alias("even"),
    ).collect()

    def away(x: Fraction, unit: int) -> float:
        q = abs(x) * unit
        r = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
        return (r if x >= 0 else -r) / unit

    def even(x: Fraction, unit: int) -> float:
        q = x * unit
        f = q.numerator // q.denominator
        rest = q - f
        r = f + 1 if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and f % 2) else f
        return r / unit

    for row in got:
        mean = Fraction(row["s"], row["n"])
        assert row["away"] == away(mean, 10)
        assert row["away_micro"] == away(mean / 1_000_000, 10**6)
        assert row["even"] == even(mean, 10)


def test_epoch_digits_match_python(spark):
    import random

    rng = random.Random(11)
    seconds = [rng.randint(0, 31_535_999_999) for _ in range(100)]
    cases = []
    for s in seconds:
        us = rng.randint(0, 999_999)
        cases.append((str(s), dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)))
        ms = s * 1000 + us // 1000
        if ms >= 31_536_000_000:
            cases.append((str(ms), dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)))
        micros = s * 1_000_000 + us
        if micros >= 31_536_000_000_000:
            cases.append((str(micros), dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)))
            nanos = micros * 1000 + rng.randint(0, 999)
            if nanos >= 31_536_000_000_000_000 and nanos < 2**63:
                cases.append((str(nanos), dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)))
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_device_time("t")).collect()]
    assert got == [want for _, want in cases]


def test_utc_date_is_exact_far_from_epoch(spark):
    from sensorflow.functions.times import utc_date

    texts = ["31535999999", "31536000000", "2969-05-03T00:00:00Z", "1970-01-01T00:00:00Z", "2026-03-01T23:59:59.999999Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(utc_date(parse_device_time("t")).alias("d"))
    got = [r["d"] for r in df.collect()]
    # 31535999999 s is 2969-05-02 23:59:59; 31536000000 is read as milliseconds, 1971-01-01.
    assert got == [dt.date(2969, 5, 2), dt.date(1971, 1, 1), dt.date(2969, 5, 3), dt.date(1970, 1, 1), dt.date(2026, 3, 1)]


def test_floor_div_is_exact_for_large_and_negative_values(spark):
    from sensorflow.functions import floor_div

    values = [2**63 - 1, -(2**63), 9_007_199_254_740_993, -1, 0, 999, -1000, -1001]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(floor_div(F.col("v"), 1000)).collect()]
    assert got == [v // 1000 for v in values]
