"""Regular hourly series from irregular readings, and forecasts made from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.times import floor_div, utc_date
from sensorflow.operators.silver import as_of_literal

MEASURES = ("aqi", "temperature")
MICROS_PER_HOUR = 3_600_000_000
MAX_GAP_HOURS = 6.0


def _points(readings: DataFrame, measure: str) -> DataFrame:
    """Distinct times of a measure in microseconds, with the mean of its finite values at that time."""
    value = F.col(measure).cast("double")
    known = readings.where(F.col("event_timestamp").isNotNull() & value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    return known.groupBy("device_id", F.unix_micros("event_timestamp").alias("at")).agg(F.avg(value).alias("value"))


def _with_next(points: DataFrame) -> DataFrame:
    """Each point with the one after it.  A day's last point takes it from the device's next day, so no device has to fit one task."""
    dated = points.withColumn("day", utc_date(F.timestamp_micros("at")))
    following = F.lead(F.struct("at", "value"))
    days = dated.groupBy("device_id", "day").agg(F.min(F.struct("at", "value")).alias("first"))
    days = days.select("device_id", "day", F.lead("first").over(Window.partitionBy("device_id").orderBy("day")).alias("later"))
    inside = dated.withColumn("next", following.over(Window.partitionBy("device_id", "day").orderBy("at")))
    return inside.join(days, ["device_id", "day"]).select("device_id", "at", "value", F.coalesce("next", "later").alias("next"))


def hourly_values(readings: DataFrame, measure: str, max_gap: float = MAX_GAP_HOURS) -> DataFrame:
    """The measure at every full hour (``hour``, counted from 1970) on a point, or on the straight line between two at most ``max_gap`` hours apart."""
    points = _with_next(_points(readings, measure))
    hour, next_at = F.lit(MICROS_PER_HOUR), F.col("next.at")
    near = next_at - F.col("at") <= int(max_gap * MICROS_PER_HOUR)
    first = -floor_div(-F.col("at"), MICROS_PER_HOUR)
    last = F.when(near, floor_div(next_at - 1, MICROS_PER_HOUR)).otherwise(floor_div(F.col("at"), MICROS_PER_HOUR))
    spread = points.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("hour"))
    share = (F.col("hour") * hour - F.col("at")) / (next_at - F.col("at"))
    line = F.col("value") + share * (F.col("next.value") - F.col("value"))
    ends = F.least("value", "next.value"), F.greatest("value", "next.value")
    filled = F.greatest(ends[0], F.least(ends[1], line))  # rounding must not lead beyond the two points
    return spread.select("device_id", "hour", F.when(F.col("hour") * hour == F.col("at"), F.col("value")).otherwise(filled).alias(measure))


def hour_time(hour: Column) -> Column:
    return F.timestamp_micros(hour * MICROS_PER_HOUR)


def hourly_series(readings: DataFrame, max_gap: float = MAX_GAP_HOURS) -> DataFrame:
    """AQI and temperature of every device at full hours; short gaps are filled along straight lines, and nothing goes beyond a device's points."""
    aqi, temperature = (hourly_values(readings, measure, max_gap) for measure in MEASURES)
    both = aqi.join(temperature, ["device_id", "hour"], "full_outer")
    return both.select("device_id", hour_time(F.col("hour")).alias("hour"), *MEASURES)


def forecast_next_day(readings: DataFrame, start: dt.datetime) -> DataFrame:
    """AQI and temperature that each device is expected to have in the 24 hours from ``start``, from its readings before.

    A forecast is the device's own mean, shifted by how much the whole fleet usually differs from its means at that hour of the day.
    Devices without any value of a measure get none.
    """
    earlier = readings.where(F.col("event_timestamp") < as_of_literal(start))
    values = [F.when(F.abs(F.col(measure).cast("double")) < float("inf"), F.col(measure).cast("double")).alias(measure) for measure in MEASURES]
    known = earlier.select("device_id", F.hour("event_timestamp").alias("of_day"), *values)
    means = known.groupBy("device_id").agg(*[F.avg(measure).alias(f"mean_{measure}") for measure in MEASURES])
    shifts = [F.avg(F.col(measure) - F.col(f"mean_{measure}")).alias(f"shift_{measure}") for measure in MEASURES]
    fleet = known.join(means, "device_id").groupBy("of_day").agg(*shifts)
    hours = means.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("ahead"))
    hours = hours.withColumn("hour", as_of_literal(start) + F.make_dt_interval(hours="ahead")).withColumn("of_day", F.hour("hour"))
    expected = [(F.col(f"mean_{measure}") + F.coalesce(f"shift_{measure}", F.lit(0.0))).alias(measure) for measure in MEASURES]
    return hours.join(F.broadcast(fleet), "of_day", "left").select("device_id", "hour", *expected)  # one row for each hour of the day
