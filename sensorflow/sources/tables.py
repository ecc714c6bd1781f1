"""Readers for the pipeline's tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder.
Readers only declare the scan; Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_EVENTS = "raw_iot_events"
CDC_MESSAGES = "cdc_messages"
READING_MESSAGES = "reading_messages"
SNAPSHOT_ROWS = "snapshot_rows"
CLEAN_EVENTS = "clean_events"
DEVICE_DAY_STATS = "device_day_stats"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one table."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one table, be it a single file or a folder of files; new files become new micro-batches."""
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
