"""Hourly series and forecasts over the stored silver change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import series
from sensorflow.operators.gold import latest_row_per_id
from sensorflow.plans.registry import LATEST_READINGS_SQL
from sensorflow.session import use_utc
from sensorflow.sources.tables import CLEAN_EVENTS, read_table

FORECAST_START = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)


def hourly_series(spark: SparkSession, folder: str, max_gap: float = series.MAX_GAP_HOURS) -> DataFrame:
    """Each device's AQI and temperature at every full hour, with gaps of up to six hours filled along straight lines."""
    use_utc(spark)
    return series.hourly_series(latest_row_per_id(read_table(spark, folder, CLEAN_EVENTS)), max_gap)


def forecast_next_day(spark: SparkSession, folder: str, start: dt.datetime = FORECAST_START) -> DataFrame:
    """The AQI and temperature each device is expected to have in every hour of the next day."""
    use_utc(spark)
    return series.forecast_next_day(latest_row_per_id(read_table(spark, folder, CLEAN_EVENTS)), start)


def _line(measure: str) -> str:
    return f"""{measure}_points AS (SELECT device_id, t AS p, avg({measure}) AS v FROM latest
    WHERE t IS NOT NULL AND isfinite(CAST({measure} AS DOUBLE)) GROUP BY ALL),
{measure}_next AS (SELECT *, lead(p) OVER w AS next_p, lead(v) OVER w AS next_v FROM {measure}_points WINDOW w AS (PARTITION BY device_id ORDER BY p)),
{measure}_hours AS (SELECT device_id, hour, CASE WHEN p = hour THEN v
        ELSE v + (next_v - v) * (epoch_us(hour) - epoch_us(p)) / (epoch_us(next_p) - epoch_us(p)) END AS {measure}
    FROM {measure}_next JOIN hours ON hour = p OR (hour > p AND hour < next_p AND next_p - p <= INTERVAL 6 HOURS))"""


HOURLY_SERIES_SQL = f"""WITH {LATEST_READINGS_SQL.replace("device_id, aqi,", "device_id, aqi, temperature,")},
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(t)), max(t), INTERVAL 1 HOUR)) AS hour FROM latest),
{_line("aqi")}, {_line("temperature")}
SELECT device_id, hour, aqi, temperature FROM aqi_hours FULL JOIN temperature_hours USING (device_id, hour)"""
