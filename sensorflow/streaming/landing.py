"""Continuous landing of the change topic into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import cdc
from sensorflow.streaming.common import FLUSH_BYTES, FLUSH_RECORDS, run


def land_batch(raw_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = cdc.raw_landing_rows(cdc.land_changes(batch))
        longest = rows.agg(F.max(F.octet_length("record_metadata") + F.coalesce(F.octet_length("record_content"), F.lit(0)))).first()[0]
        records = max(1, min(FLUSH_RECORDS, FLUSH_BYTES // max(1, longest or 0)))
        rows.write.mode("overwrite").option("maxRecordsPerFile", records).parquet(f"{raw_path}/batch_id={batch_id}")

    return handle


def stream_land_changes(messages: DataFrame, raw_path: str, checkpoint: str, continuous: bool = False):
    """Lands each micro-batch of change messages exactly once per (partition, offset).

    No landed file exceeds the flush limits of records and bytes.  A Kafka source
    starts a batch at the limits of records and time (``sources.topics``).
    """
    return run(messages, land_batch(raw_path), checkpoint, continuous)


def read_landed(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table as landing columns."""
    raw = spark.read.parquet(raw_path).select("record_metadata", "record_content")
    return cdc.landed_from_raw(raw)
