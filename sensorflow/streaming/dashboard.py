"""The dashboard's picture of every device over the last hours, kept fresh as readings arrive.

Readings are stored by the hour of their device time, and each device's hour is summed up beside them.  A micro-batch sums up only the
hours it touched.  The picture then merges one small row for each device and hour, and reads single readings only
of the hour in which the window begins.  Rows that leave the window drop out by themselves, and late rows inside it count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.times import floor_div
from sensorflow.operators.serving import CHANGE_ORDER_COLUMNS
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.streaming.common import run
from sensorflow.streaming.medallion import committed

KNOWN = {"latitude": "double", "longitude": "double", "aqi": "int", "temperature": "double", "aqi_severity": "string"}
ORDER = ("event_timestamp", "event_id", *CHANGE_ORDER_COLUMNS)
FEED = ("device_id", *ORDER, *KNOWN)
_ORDER_DDL = "event_timestamp: timestamp, event_id: bigint, cdc_processed_at: timestamp, kafka_ingest_at: timestamp"
FEED_DDL = f"device_id string, {_ORDER_DDL.replace(':', '')}, {', '.join(f'{name} {kind}' for name, kind in KNOWN.items())}, hour bigint"
HOURS_DDL = (
    "device_id string, readings bigint, peak_aqi int, event_timestamp timestamp, "
    + ", ".join(f"_{name} struct<{_ORDER_DDL}, value: {kind}>" for name, kind in KNOWN.items())
    + ", hour bigint"
)


def _hour(micros):
    return floor_div(micros, 3_600_000_000)


def device_hours(feed: DataFrame) -> DataFrame:
    """Per device and hour: readings, highest AQI, latest time, and the newest known value of each column with what orders it."""
    newest = [
        F.max(F.when(F.col(name).isNotNull(), F.struct(*ORDER, F.col(name).alias("value")))).alias(f"_{name}") for name in KNOWN
    ]
    latest = F.max("event_timestamp").alias("event_timestamp")
    return feed.groupBy("device_id", "hour").agg(F.count(F.lit(1)).alias("readings"), F.max("aqi").alias("peak_aqi"), latest, *newest)


def merged_picture(hours: DataFrame) -> DataFrame:
    """One row per device from its hours."""
    merged = hours.groupBy("device_id").agg(
        F.max("event_timestamp").alias("event_timestamp"),
        *[F.max(f"_{name}")["value"].alias(name) for name in KNOWN],
        F.sum("readings").alias("readings"),
        F.max("peak_aqi").alias("peak_aqi"),
    )
    return merged.select("device_id", "event_timestamp", *KNOWN, "readings", "peak_aqi")


def refresh_picture(spark: SparkSession, root: str, number: int, as_of: dt.datetime, hours: float = 24) -> None:
    """Stores the picture at ``as_of`` as refresh ``number``; readers take the one with the highest number."""
    start = (as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)) - dt.timedelta(hours=hours)
    micros = int(start.timestamp()) * 1_000_000 + start.microsecond
    first = micros // 3_600_000_000
    whole = spark.read.schema(HOURS_DDL).parquet(f"{root}/hours").where(F.col("hour") > first)
    feed = spark.read.schema(FEED_DDL).parquet(f"{root}/feed").where((F.col("hour") == first) & (F.unix_micros("event_timestamp") >= micros))
    merged_picture(whole.unionByName(device_hours(feed))).write.mode("overwrite").parquet(f"{root}/picture/refresh={number}")


def read_picture(spark: SparkSession, root: str) -> DataFrame:
    """The latest stored picture."""
    return spark.read.parquet(f"{root}/picture/refresh={committed(spark, f'{root}/picture', 'refresh=')[-1]}")


def dashboard_batch(spark: SparkSession, root: str, clock: Callable[[], dt.datetime], hours: float):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("event_timestamp is not null").select(*FEED, _hour(F.unix_micros("event_timestamp")).alias("hour"))
        rows.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{root}/feed/batch_id={batch_id}")
        own = spark.read.schema(FEED_DDL).parquet(f"{root}/feed/batch_id={batch_id}")
        touched = [row["hour"] for row in own.select("hour").distinct().collect()]
        stored = spark.read.schema(FEED_DDL).parquet(f"{root}/feed").where(F.col("hour").isin(touched))
        writer = device_hours(stored).hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("hour").parquet(f"{root}/hours")
        refresh_picture(spark, root, batch_id, clock(), hours)

    return handle


def stream_dashboard(
    silver_stream: DataFrame,
    root: str,
    checkpoint: str,
    clock: Callable[[], dt.datetime] = lambda: DEFAULT_AS_OF,
    hours: float = 24,
    continuous: bool = False,
):
    """Refreshes the stored picture with every micro-batch, up to the moment that ``clock`` gives, which never goes back."""
    spark = silver_stream.sparkSession
    return run(silver_stream, dashboard_batch(spark, root, clock, hours), checkpoint, continuous)
