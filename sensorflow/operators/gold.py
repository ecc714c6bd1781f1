"""Gold layer: per device and UTC day statistics.

One hash aggregate on ``(device_id, event_date)`` with map-side partial
aggregation; a NULL date forms its own group.  Means are exact: values are
summed as they are and rounded once, half away from zero.  A busy device
only makes its own groups larger; partial aggregation bounds what each map
task sends for it to one row per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.rounding import exact_mean, exact_parts, half_away_mean
from sensorflow.operators.silver import DEFAULT_AS_OF, as_of_literal

GROUP_KEYS = ("device_id", "event_date")

# Decimals of the rounded means.
AQI_DIGITS, TEMPERATURE_DIGITS, POSITION_DIGITS = 1, 2, 6

GOLD_COLUMNS = (
    "device_id",
    "event_date",
    "total_readings",
    "avg_aqi",
    "max_aqi",
    "min_aqi",
    "avg_temperature",
    "max_temperature",
    "min_temperature",
    "center_latitude",
    "center_longitude",
    "last_aggregated_at",
)


def gold_parts(silver: DataFrame) -> DataFrame:
    """Counts, sums and extremes per device and day, from which :func:`gold_from_parts` makes the gold model."""
    return silver.groupBy(*GROUP_KEYS).agg(
        F.count("event_id").alias("total_readings"),
        F.sum(F.col("aqi").cast("bigint")).alias("_aqi_sum"),
        F.count("aqi").alias("_aqi_n"),
        F.max("aqi").alias("max_aqi"),
        F.min("aqi").alias("min_aqi"),
        *exact_parts("temperature", "temp"),
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        *exact_parts("latitude", "lat"),
        *exact_parts("longitude", "lon"),
    )


def finish(p: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """The gold model from merged parts: means are rounded here, once."""
    cols = [
        "device_id",
        "event_date",
        "total_readings",
        half_away_mean(F.col("_aqi_sum"), F.col("_aqi_n"), 1, AQI_DIGITS).alias("avg_aqi"),
        "max_aqi",
        "min_aqi",
        exact_mean("temp", TEMPERATURE_DIGITS).alias("avg_temperature"),
        "max_temperature",
        "min_temperature",
        exact_mean("lat", POSITION_DIGITS).alias("center_latitude"),
        exact_mean("lon", POSITION_DIGITS).alias("center_longitude"),
    ]
    if as_of is not None:
        cols.append(as_of_literal(as_of).alias("last_aggregated_at"))
    return p.select(*cols)


def gold_from_parts(parts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The gold model from parts of separate batches, merged without their readings."""
    merge = {"max": F.max, "min": F.min}
    columns = [c for c in parts.columns if c not in GROUP_KEYS]
    merged = parts.groupBy(*GROUP_KEYS).agg(*[merge.get(c[:3], F.try_sum)(c).alias(c) for c in columns])
    return finish(merged, as_of)


def gold_daily_device(silver: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The twelve-column gold model: counts, AQI and temperature statistics and mean position."""
    return finish(gold_parts(silver), as_of)


def gold_reading_counts(silver: DataFrame) -> DataFrame:
    """Readings with a non-NULL id per device and day, repeats included."""
    return silver.groupBy(*GROUP_KEYS).agg(F.count("event_id").alias("total_readings"))


def gold_aqi_stats(silver: DataFrame) -> DataFrame:
    """Mean (1 decimal, half away from zero), highest and lowest AQI per device and day."""
    p = silver.groupBy(*GROUP_KEYS).agg(
        F.sum(F.col("aqi").cast("bigint")).alias("_s"),
        F.count("aqi").alias("_n"),
        F.max("aqi").alias("max_aqi"),
        F.min("aqi").alias("min_aqi"),
    )
    return p.select(*GROUP_KEYS, half_away_mean(F.col("_s"), F.col("_n"), 1, AQI_DIGITS).alias("avg_aqi"), "max_aqi", "min_aqi")


def gold_temp_stats(silver: DataFrame) -> DataFrame:
    """Mean (2 decimals), highest and lowest temperature per device and day."""
    p = silver.groupBy(*GROUP_KEYS).agg(
        *exact_parts("temperature", "temp"),
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
    )
    return p.select(
        *GROUP_KEYS,
        exact_mean("temp", TEMPERATURE_DIGITS).alias("avg_temperature"),
        "max_temperature",
        "min_temperature",
    )


def gold_centroid(silver: DataFrame) -> DataFrame:
    """Arithmetic mean position per device and day, to 6 decimals."""
    p = silver.groupBy(*GROUP_KEYS).agg(
        *exact_parts("latitude", "lat"),
        *exact_parts("longitude", "lon"),
    )
    return p.select(
        *GROUP_KEYS,
        exact_mean("lat", POSITION_DIGITS).alias("center_latitude"),
        exact_mean("lon", POSITION_DIGITS).alias("center_longitude"),
    )


def latest_row_per_id(silver: DataFrame) -> DataFrame:
    """One row per non-NULL ``event_id``: latest capture time, then broker time, then highest AQI.

    Rows with a NULL id are kept, each in a group of its own (a per-row tag,
    not one hot NULL key), so the table is scanned once.  Ties left after the
    three keys are copies.
    """
    cols = [c for c in silver.columns if c not in ("event_id", "cdc_processed_at", "kafka_ingest_at", "aqi")]
    solo = F.when(F.col("event_id").isNull(), F.monotonically_increasing_id())
    best = silver.groupBy("event_id", solo.alias("_solo")).agg(
        F.max(F.struct("cdc_processed_at", "kafka_ingest_at", "aqi", *cols)).alias("_b")
    )
    return best.select("event_id", "_b.*").select(silver.columns)


def gold_daily_latest_only(silver: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gold statistics after keeping only the latest row of each reading id."""
    read = (*GROUP_KEYS, "event_id", "aqi", "temperature", "latitude", "longitude", "cdc_processed_at", "kafka_ingest_at")
    return gold_daily_device(latest_row_per_id(silver.select(*read)), as_of)
