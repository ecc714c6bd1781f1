"""Dashboard queries over the silver change log and the gold summary.

Every panel reads the look-back feed: silver rows whose device time is at or
after ``as_of - hours`` (no upper bound; NULL times drop out).  Panels run on
the executors and only their results leave the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.rounding import half_even_mean
from sensorflow.operators.ranking import global_rank
from sensorflow.operators.silver import DEFAULT_AS_OF, as_of_literal

FEED_COLUMNS = (
    "event_id",
    "device_id",
    "latitude",
    "longitude",
    "aqi",
    "temperature",
    "event_timestamp",
    "event_date",
    "aqi_severity",
)

LONG_MAX = 9_223_372_036_854_775_807


# Columns that order readings with the same time and id (updates of one reading): the later change wins.
CHANGE_ORDER_COLUMNS = ("cdc_processed_at", "kafka_ingest_at")


# Remaining feed columns, in the order that settles rows still tied, so equal ranks only go to copies.
SETTLE_COLUMNS = ("device_id", "aqi", "temperature", "latitude", "longitude", "aqi_severity")


def newest_first() -> list[Column]:
    """Newest reading first: device time, then id (NULL last), then the later change of the same reading."""
    return [
        F.col("event_timestamp").desc(),
        F.col("event_id").desc_nulls_last(),
        F.col("cdc_processed_at").desc_nulls_last(),
        F.col("kafka_ingest_at").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in SETTLE_COLUMNS],
    ]


def since(silver: DataFrame, as_of: dt.datetime, delta: dt.timedelta, prune_dates: bool = False) -> DataFrame:
    """Rows with ``event_timestamp >= as_of - delta`` (no upper bound), the filter pushed into the scan.

    With ``prune_dates`` the implied ``event_date`` bound is added too, so a
    silver table partitioned by date reads only the partitions of the window.
    That is only right where ``event_date`` is the UTC date of
    ``event_timestamp``, as in the layers this package writes.
    """
    value = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    bound = value - delta
    rows = silver.filter(F.col("event_timestamp") >= as_of_literal(bound))
    if prune_dates:
        rows = rows.filter(F.col("event_date") >= F.lit(bound.astimezone(dt.timezone.utc).date()))
    return rows


def recent_feed(
    silver: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, hours: float = 24, prune_dates: bool = False
) -> DataFrame:
    """Silver rows of the look-back window: the nine feed columns plus the change times that order updates.

    The time filter is pushed into the Parquet scan; see :func:`since` for ``prune_dates``.
    """
    window = since(silver, as_of, dt.timedelta(hours=hours), prune_dates)
    return window.select(*FEED_COLUMNS, *CHANGE_ORDER_COLUMNS)


def recent_readings(silver: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """The feed with ``rank``: newest first, then highest id (NULL last)."""
    ranked = global_rank(recent_feed(silver, as_of, hours), newest_first())
    return ranked.select(*FEED_COLUMNS, "rank")


def daily_report(gold: DataFrame) -> DataFrame:
    """Gold rows without the build stamp, ranked by date descending (NULL first), then device."""
    cols = [c for c in gold.columns if c != "last_aggregated_at"]
    return global_rank(gold.select(*cols), [F.col("event_date").desc_nulls_first(), F.col("device_id").asc()])


def _peak_key() -> Column:
    """Smallest key wins: highest AQI, then newest time, then highest id (NULL lowest), then smallest device."""
    return F.when(
        F.col("aqi").isNotNull(),
        F.struct(
            (-F.col("aqi").cast("bigint")).alias("a"),
            (-F.unix_micros(F.col("event_timestamp"))).alias("t"),
            F.when(F.col("event_id").isNull(), F.lit(LONG_MAX)).otherwise(-F.col("event_id")).alias("i"),
            F.col("device_id").alias("d"),
        ),
    )


def _kpi_aggs() -> list[Column]:
    return [
        F.count_distinct("device_id").alias("active_devices"),
        F.sum(F.col("aqi").cast("bigint")).alias("_aqi_sum"),
        F.count("aqi").alias("_aqi_n"),
        F.min(_peak_key()).alias("_peak"),
        F.count(F.lit(1)).alias("event_count"),
    ]


def dashboard_kpis(feed: DataFrame) -> DataFrame:
    """The four cards in one row and one pass: active devices, mean AQI, peak AQI and device, readings."""
    k = feed.agg(*_kpi_aggs())
    return k.select(
        "active_devices",
        half_even_mean(F.col("_aqi_sum"), F.col("_aqi_n"), 1).alias("avg_aqi"),
        (-F.col("_peak.a")).cast("int").alias("peak_aqi"),
        F.col("_peak.d").alias("peak_device"),
        "event_count",
    )


def kpi_active_devices(feed: DataFrame) -> DataFrame:
    """Exact number of distinct device ids."""
    return feed.agg(F.count_distinct("device_id").alias("active_devices"))


def kpi_avg_aqi(feed: DataFrame) -> DataFrame:
    """Mean AQI over rows, rounded half to even to 1 decimal."""
    k = feed.agg(F.sum(F.col("aqi").cast("bigint")).alias("s"), F.count("aqi").alias("n"))
    return k.select(half_even_mean(F.col("s"), F.col("n"), 1).alias("avg_aqi"))


def kpi_peak_aqi(feed: DataFrame) -> DataFrame:
    """Highest AQI and its device; ties go to the newest reading, then the smallest device id."""
    k = feed.agg(F.min(_peak_key()).alias("_peak"))
    return k.select((-F.col("_peak.a")).cast("int").alias("peak_aqi"), F.col("_peak.d").alias("peak_device"))


def kpi_event_count(feed: DataFrame) -> DataFrame:
    """Number of rows, repeats included."""
    return feed.agg(F.count(F.lit(1)).alias("event_count"))


def latest_per_device(feed: DataFrame) -> DataFrame:
    """Per device, the newest non-NULL value of each column separately (rows can mix)."""
    order = F.struct(*[F.col(c) for c in ("event_timestamp", "event_id", *CHANGE_ORDER_COLUMNS)])
    cols = [c for c in FEED_COLUMNS if c != "device_id"]
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in cols]
    return feed.groupBy("device_id").agg(*aggs).select(*FEED_COLUMNS)


def device_positions(feed: DataFrame) -> DataFrame:
    """Each device's newest known latitude and longitude."""
    return latest_per_device(feed).select("device_id", "latitude", "longitude")


def top_devices(feed: DataFrame, n: int | None = None) -> DataFrame:
    """Devices by highest AQI (NULL last), then device id, with ``rank``; all devices unless ``n`` is set."""
    per_device = feed.groupBy("device_id").agg(F.max("aqi").alias("max_aqi"))
    order = [F.col("max_aqi").desc_nulls_last(), F.col("device_id").asc()]
    if n is not None:
        top = per_device.orderBy(*order).limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return global_rank(per_device, order)


def aqi_trend(feed: DataFrame) -> DataFrame:
    """The unaggregated (device, time, AQI) series, sorted by device then time."""
    return feed.select("device_id", "event_timestamp", "aqi").orderBy("device_id", "event_timestamp")


def latest_events(feed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows with device, AQI, temperature, severity, time and rank (a distributed top-n)."""
    top = feed.orderBy(*newest_first()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())).cast("bigint"))
    return ranked.select("device_id", "aqi", "temperature", "aqi_severity", "event_timestamp", "rank")
