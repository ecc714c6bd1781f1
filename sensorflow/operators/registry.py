"""The device registry as a dimension: which firmware and site each device had, and when.

Registry changes arrive as messages keyed by device.  Windows and joins work
on single days of a device: what holds at the start of a day is carried in from a
table with one row for each device and day.  So neither a device with very many
changes nor one with very many readings ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.json import json_string, parse_json_text
from sensorflow.functions.rounding import half_away_mean
from sensorflow.functions.times import epoch_millis_to_ts, utc_date
from sensorflow.operators.bronze import is_json_object_text

REGISTRY_TOPIC = "cdc.public.device_registry"
ENRICHED_COLUMNS = (
    "event_id", "device_id", "latitude", "longitude", "aqi", "temperature", "event_timestamp", "event_date", "aqi_severity",
)


def registry_changes(messages: DataFrame, topic: str = REGISTRY_TOPIC) -> DataFrame:
    """Each device's state from ``at`` on: registered or not, firmware, site.  The latest message of a time wins."""
    text = F.col("value").cast("string")
    key, value = parse_json_text(F.col("key").cast("string")), parse_json_text(text)
    time = F.try_variant_get(value, "$.ts_ms", "variant")
    exact = F.try_variant_get(time, "$", "decimal(38,9)")
    is_whole = F.schema_of_variant(time).rlike("^(BIGINT|DECIMAL|DOUBLE)") & (exact == F.floor(exact))
    registered = F.coalesce(json_string(value, "$.op") != "d", F.lit(True))
    state = F.struct(
        registered.alias("registered"),
        F.when(registered, json_string(value, "$.after.firmware")).alias("firmware"),
        F.when(registered, json_string(value, "$.after.site")).alias("site"),
    )
    changes = messages.where((F.col("topic") == topic) & is_json_object_text(text)).select(
        json_string(key, "$.device_id").alias("device_id"),
        F.when(is_whole, epoch_millis_to_ts(exact.try_cast("bigint"))).alias("at"),
        state.alias("state"),
        F.struct("offset", "partition").alias("order"),
    )
    known = changes.where("device_id is not null and at is not null")
    return known.groupBy("device_id", "at").agg(F.max_by("state", "order").alias("state"))


def _with_neighbour(rows: DataFrame, time: str, value: str, name: str, later: bool = False) -> DataFrame:
    """Adds ``name``: the ``value`` of the device's row before (or after) this one in order of ``time``.

    Within a day a window finds it; the first row of a day takes it from the last row of an earlier day.
    """
    way = F.desc if later else F.asc
    dated = rows.withColumn("_day", utc_date(time))
    edge = (F.min_by if later else F.max_by)(F.struct(value), time)
    days = dated.groupBy("device_id", "_day").agg(edge.alias("_edge"))
    days = days.select("device_id", "_day", F.lag("_edge").over(Window.partitionBy("device_id").orderBy(way("_day"))).alias("_carried"))
    own = F.lag(F.struct(value)).over(Window.partitionBy("device_id", "_day").orderBy(way(time)))
    joined = dated.withColumn("_own", own).join(days, ["device_id", "_day"])
    return joined.withColumn(name, F.coalesce("_own", "_carried")[value]).drop("_day", "_own", "_carried")


def registry_periods(changes: DataFrame) -> DataFrame:
    """Unbroken periods of the same firmware and site; ``valid_to`` is NULL for those still in force."""
    starts = _with_neighbour(changes, "at", "state", "before").where("not (state <=> before)").drop("before")
    ended = _with_neighbour(starts, "at", "at", "valid_to", later=True).where("state.registered")
    return ended.select("device_id", F.col("at").alias("valid_from"), "valid_to", "state.firmware", "state.site")


def periods_by_day(periods: DataFrame, days: DataFrame) -> DataFrame:
    """For each of ``days`` (``device_id``, ``day``), the ``period`` in force when it begins; and each period on the day it begins."""
    begun = periods.select("device_id", utc_date("valid_from").alias("day"), F.struct("valid_from", "valid_to", "firmware", "site").alias("period"))
    last = begun.groupBy("device_id", "day").agg(F.max_by("period", "period.valid_from").alias("last"), F.lit(False).alias("wanted"))
    asked = days.select("device_id", "day", F.lit(None).cast(last.schema["last"].dataType).alias("last"), F.lit(True).alias("wanted"))
    each = last.unionByName(asked).groupBy("device_id", "day").agg(F.max("last").alias("last"), F.max("wanted").alias("wanted"))
    earlier = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = each.withColumn("period", F.last("last", ignorenulls=True).over(earlier)).where("wanted and period is not null")
    holds = F.col("period.valid_to").isNull() | (F.col("period.valid_to") > F.col("day").cast("timestamp"))
    return opened.where(holds).select("device_id", "day", "period").unionByName(begun)


def with_registry(silver: DataFrame, periods: DataFrame) -> DataFrame:
    """Readings with the firmware and site their device had at their time."""
    readings = silver.select(*ENRICHED_COLUMNS, utc_date("event_timestamp").alias("day"))
    held = periods_by_day(periods, readings.select("device_id", "day").where("day is not null").distinct())
    held = held.select(F.col("device_id").alias("_device"), F.col("day").alias("_day"), "period")
    covers = F.expr("device_id = _device and day = _day and event_timestamp >= period.valid_from and (period.valid_to is null or event_timestamp < period.valid_to)")
    return readings.join(held, covers, "left").select(*ENRICHED_COLUMNS, "period.firmware", "period.site")


def firmware_update_effect(readings: DataFrame, periods: DataFrame, hours: int = 24) -> DataFrame:
    """Readings, missing AQI and mean AQI in the ``hours`` before and after each firmware update."""
    by_time = Window.partitionBy("device_id").orderBy("valid_from")
    follows = periods.withColumn("last", F.lag(F.struct("valid_to", "firmware")).over(by_time))
    updates = follows.where("last.valid_to = valid_from and not (last.firmware <=> firmware)").select(
        "device_id", F.col("valid_from").alias("updated_at"), F.col("last.firmware").alias("old_firmware"), F.col("firmware").alias("new_firmware")
    )
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    # Both sides meet by device and day, so a busy device's readings are compared only with updates close to them.
    days = F.sequence(utc_date(F.col("updated_at") - span), utc_date(F.col("updated_at") + span))
    near = updates.select("device_id", "updated_at", F.explode(days).alias("day"))
    rows = readings.select("device_id", "event_timestamp", "aqi", utc_date("event_timestamp").alias("day"))
    at, update = F.col("event_timestamp"), F.col("updated_at")
    inside = rows.join(near, ["device_id", "day"]).where((at >= update - span) & (at < update + span))
    sides = {"before": at < update, "after": at >= update}
    counts = inside.groupBy("device_id", "updated_at").agg(
        *[F.count_if(side).alias(f"readings_{name}") for name, side in sides.items()],
        *[F.count_if(side & F.col("aqi").isNull()).alias(f"missing_aqi_{name}") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("aqi").cast("bigint"))).alias(f"_sum_{name}") for name, side in sides.items()],
    )
    joined = updates.join(counts, ["device_id", "updated_at"], "left")
    whole = [F.coalesce(f"{kind}_{name}", F.lit(0)).alias(f"{kind}_{name}") for kind in ("readings", "missing_aqi") for name in sides]
    means = [
        half_away_mean(F.col(f"_sum_{name}"), F.col(f"readings_{name}") - F.col(f"missing_aqi_{name}"), 1, 1).alias(f"avg_aqi_{name}")
        for name in sides
    ]
    return joined.select("device_id", "updated_at", "old_firmware", "new_firmware", *whole, *means)
