"""Erases one device's data from every store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import erase
from sensorflow.session import new_run_dir, use_utc
from sensorflow.sources import archive
from sensorflow.sources import tables as tb

DEVICE = "device_000007"
MESSAGE_KEYS = {tb.RAW_EVENTS: erase.landed_key, tb.CDC_MESSAGES: erase.column_key}
TABLES = (tb.RAW_EVENTS, tb.CDC_MESSAGES, tb.READING_MESSAGES, tb.SNAPSHOT_ROWS, tb.CLEAN_EVENTS, tb.DEVICE_DAY_STATS)


def erase_from_archive(spark: SparkSession, source: str, target: str, topic: str, device: str = DEVICE) -> None:
    """Writes the hourly archive at ``source`` anew to ``target``, without the device's messages."""
    kept = erase.without_device(archive.read_hourly_archive(spark, source), device)
    hour = F.to_timestamp(F.concat_ws(" ", F.concat_ws("-", "year", "month", "day"), "hour"), "yyyy-MM-dd HH")
    messages = kept.select(F.lit(topic).alias("topic"), "partition", "offset", hour.alias("timestamp"), F.col("payload").alias("value"))
    archive.write_hourly_archive(messages, target).agg(F.sum("records")).collect()


def erase_device(spark: SparkSession, folder: str, device: str = DEVICE, root: str | None = None) -> DataFrame:
    """All six tables and the hourly archive written without one device's data; returns the rows removed and kept per table.

    The cleaned tables lie below ``root``, by default a fresh folder.  Nothing is deleted where it stood: once the new tables
    are in use, the old ones can go.
    """
    use_utc(spark)
    root, counts = root or new_run_dir(spark, "erased"), []
    for name in TABLES:
        rows = tb.read_table(spark, folder, name)
        key = MESSAGE_KEYS[name](rows) if name in MESSAGE_KEYS else None
        erase.without_device(rows, device, key).write.parquet(tb.table_path(root, name))
        before, kept = rows.count(), tb.read_table(spark, root, name).count()
        counts.append((name, before - kept, kept))
    readings = tb.read_table(spark, folder, tb.READING_MESSAGES)
    archive.write_hourly_archive(readings, f"{root}/archive_before").agg(F.sum("records")).collect()
    erase_from_archive(spark, f"{root}/archive_before", f"{root}/archive", "iot-events", device)
    return spark.createDataFrame(counts, "table_name string, rows_removed long, rows_kept long")
