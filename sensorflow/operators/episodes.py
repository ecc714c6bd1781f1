"""Stretches of unhealthy air per device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.times import utc_date
from sensorflow.operators.registry import periods_by_day

UNHEALTHY_ABOVE = 150


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Joins successive rows with the same ``high`` within ``keys`` into one."""
    by_time = Window.partitionBy(*keys).orderBy("first")
    starts = (~F.col("high").eqNullSafe(F.lag("high").over(by_time))).cast("int")
    numbered = rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_time))
    return numbered.groupBy(*keys, "run", "high").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings"), F.max("peak").alias("peak")
    )


def unhealthy_air_episodes(readings: DataFrame, limit: int = UNHEALTHY_ABOVE) -> DataFrame:
    """Every longest run of readings above ``limit``, with its start, end, next reading, length and peak.

    Runs are found within days first and then joined across them, so a busy
    device's readings are spread over its days.
    """
    at: Column = F.col("event_timestamp")
    known = readings.where("aqi is not null and event_timestamp is not null")
    times = known.groupBy("device_id", at.alias("first")).agg(F.max("aqi").alias("peak"))
    times = times.select("*", F.col("first").alias("last"), F.lit(1).cast("bigint").alias("readings"), (F.col("peak") > limit).alias("high"))
    daily = _runs(times.withColumn("day", utc_date("first")), ["device_id", "day"]).drop("day", "run")
    runs = _runs(daily, ["device_id"])
    recovered = F.lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    return runs.withColumn("recovered_at", recovered).where("high").select(
        "device_id", F.col("first").alias("started_at"), F.col("last").alias("last_unhealthy_at"), "recovered_at", "readings", F.col("peak").alias("peak_aqi")
    )


def _joined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Joins stretches of time within ``keys`` that overlap or touch into one.  An ``ended`` of NULL has no end."""
    earlier = Window.partitionBy(*keys).orderBy("started_at", F.desc_nulls_first("ended")).rowsBetween(Window.unboundedPreceding, -1)
    reached, is_open = F.max("ended").over(earlier), F.coalesce(F.max(F.col("ended").isNull()).over(earlier), F.lit(False))
    apart = F.when(is_open | (F.col("started_at") <= reached), 0).otherwise(1)
    running = Window.partitionBy(*keys).orderBy("started_at", F.desc_nulls_first("ended")).rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("apart", apart).withColumn("incident", F.sum("apart").over(running))
    return numbered.groupBy(*keys, "incident").agg(
        F.min("started_at").alias("started_at"),
        F.when(F.count_if(F.col("ended").isNull()) == 0, F.max("ended")).alias("ended"),
        F.array_distinct(F.flatten(F.collect_set("devices"))).alias("devices"),
        F.sum("episodes").alias("episodes"),
        F.max("peak_aqi").alias("peak_aqi"),
    )


def site_air_incidents(episodes: DataFrame, periods: DataFrame) -> DataFrame:
    """Episodes of devices at the same site that overlap or touch, joined into incidents.

    A device counts for the site where it was registered when its episode began.  Incidents are joined within days first and then
    across them.  The devices of an incident are listed while it is built, as a site has few.
    """
    begun = episodes.withColumn("day", utc_date("started_at"))
    held = periods_by_day(periods, begun.select("device_id", "day").distinct())
    held = held.select(F.col("device_id").alias("_device"), F.col("day").alias("_day"), "period").where("period.site is not null")
    covers = F.expr("device_id = _device and day = _day and started_at >= period.valid_from and (period.valid_to is null or started_at < period.valid_to)")
    placed = begun.join(held, covers).select(
        F.col("period.site").alias("site"), "day", "started_at", F.col("recovered_at").alias("ended"),
        F.array("device_id").alias("devices"), F.lit(1).cast("long").alias("episodes"), "peak_aqi",
    )
    daily = _joined(placed, ["site", "day"]).drop("day", "incident")
    return _joined(daily, ["site"]).select(
        "site", "started_at", F.col("ended").alias("recovered_at"), F.size("devices").cast("long").alias("devices"), "episodes", "peak_aqi"
    )
