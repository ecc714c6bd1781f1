"""Hourly series on made-up readings, and forecasts measured against what came."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sensorflow.operators import series
from sensorflow.operators.gold import latest_row_per_id
from sensorflow.plans.series import FORECAST_START, forecast_next_day
from sensorflow.sources.tables import CLEAN_EVENTS, read_table

DDL = "device_id string, event_timestamp timestamp, aqi int, temperature double"


def _at(hours):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)


def test_short_gaps_are_filled_and_long_ones_not(spark):
    rows = [("a", _at(0.5), 10, 1.0), ("a", _at(2.5), 30, None), ("a", _at(2.5), 50, float("nan")), ("a", _at(9), 60, 3.0), ("a", _at(22.5), 0, None), ("a", _at(25.5), 30, None), ("a", None, 7, 7.0)]
    found = {row["hour"]: (row["aqi"], row["temperature"]) for row in series.hourly_series(spark.createDataFrame(rows, DDL)).collect()}
    assert found == {_at(1): (17.5, None), _at(2): (32.5, None), _at(9): (60.0, 3.0), _at(23): (5.0, None), _at(24): (15.0, None), _at(25): (25.0, None)}


def test_forecasts_beat_the_mean_of_each_device(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    forecast = forecast_next_day(spark, folder)
    readings = latest_row_per_id(read_table(spark, folder, CLEAN_EVENTS))
    end = FORECAST_START + dt.timedelta(days=1)
    came = readings.where((F.col("event_timestamp") >= F.lit(FORECAST_START)) & (F.col("event_timestamp") < F.lit(end)))
    earlier = readings.where(F.col("event_timestamp") < F.lit(FORECAST_START)).groupBy("device_id").agg(F.avg("aqi").alias("mean_aqi"), F.avg("temperature").alias("mean_temperature"))
    expected = forecast.select("device_id", "hour", F.col("aqi").alias("next_aqi"), F.col("temperature").alias("next_temperature"))
    scored = came.withColumn("hour", F.date_trunc("hour", "event_timestamp")).join(expected, ["device_id", "hour"]).join(earlier, "device_id")
    for measure, limit in (("aqi", 1.1), ("temperature", 0.75)):
        errors = [F.avg(F.abs(F.col(measure) - F.col(f"{kind}_{measure}"))) for kind in ("next", "mean")]
        own, plain = scored.agg(*errors).first()
        assert own <= limit * plain, (measure, own, plain)
    assert forecast.count() == 24 * earlier.count()


def test_later_readings_do_not_change_a_forecast(spark):
    rows = [("a", _at(k), 10 + k, None) for k in range(30)] + [("b", _at(3), None, None)]
    start = _at(24).replace(tzinfo=dt.timezone.utc)
    whole, early = (sorted(map(tuple, series.forecast_next_day(spark.createDataFrame(some, DDL), start).collect())) for some in (rows, rows[:24] + rows[-1:]))
    assert whole == early and len(whole) == 48
    assert all((row[2] is None) == (row[0] == "b") and row[3] is None for row in whole)
