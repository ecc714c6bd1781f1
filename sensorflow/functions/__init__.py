"""Column expressions shared by the pipeline stages (all JVM-side, no UDFs)."""

from sensorflow.functions.json import json_double, json_int, json_long, json_string, parse_json_text
from sensorflow.functions.rounding import half_away_mean, half_even_mean
from sensorflow.functions.severity import AQI_BANDS, aqi_severity, temp_severity
from sensorflow.functions.times import epoch_millis_to_ts, floor_div, parse_device_time, utc_date

__all__ = [
    "AQI_BANDS",
    "aqi_severity",
    "epoch_millis_to_ts",
    "floor_div",
    "half_away_mean",
    "half_even_mean",
    "json_double",
    "json_int",
    "json_long",
    "json_string",
    "parse_device_time",
    "parse_json_text",
    "temp_severity",
    "utc_date",
]
