"""Current-state readings table maintained by merging change batches.

The stored state holds, per reading id, the change with the highest offset
seen so far, deletes included as tombstones, so a replayed or out-of-order
older record never overwrites a newer one and never brings a deleted id
back.  A batch only appends its own latest change per id.  Readers take the one
with the highest offset over all batches, without a shuffle, as the table is bucketed by
id, and compaction now and then folds the batches into one, so that reads stay cheap.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import bronze as bz
from sensorflow.operators import silver as sv
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.streaming.medallion import committed

# Fixed for the life of a table; a bucket should fit a task.
BUCKETS = 16
STATE_FIELDS = (
    "kafka_offset",
    "op_type",
    "cdc_timestamp_ms",
    "kafka_ingest_timestamp_ms",
    "after_device_id",
    "after_latitude",
    "after_longitude",
    "after_aqi",
    "after_temperature",
    "after_event_timestamp_raw",
)
STATE_DDL = (
    "event_id bigint, kafka_offset bigint, op_type string, cdc_timestamp_ms bigint, kafka_ingest_timestamp_ms bigint, "
    "after_device_id string, after_latitude double, after_longitude double, after_aqi int, after_temperature double, "
    "after_event_timestamp_raw string"
)


def latest_changes(raw_batch: DataFrame) -> DataFrame:
    """The batch's changes with a non-NULL id, in the state's columns."""
    b = bz.bronze_events(raw_batch, with_after_image=True).filter(F.col("event_id").isNotNull())
    return b.select("event_id", *STATE_FIELDS)


def latest_per_id(changes: DataFrame) -> DataFrame:
    """Per id the change with the highest offset; copies and updates collapse before the shuffle."""
    best = changes.groupBy("event_id").agg(F.max(F.struct(*STATE_FIELDS)).alias("_c"))
    return best.select("event_id", "_c.*")


def current_rows(state: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The readings table: live ids (latest change not a delete) in silver's columns and validity filter."""
    live = state.filter(sv.not_delete_condition()).select(
        "event_id",
        F.col("after_device_id").alias("device_id"),
        F.col("after_latitude").alias("latitude"),
        F.col("after_longitude").alias("longitude"),
        F.col("after_aqi").alias("aqi"),
        F.col("after_temperature").alias("temperature"),
        F.col("after_event_timestamp_raw").alias("event_timestamp_raw"),
        "op_type",
        "cdc_timestamp_ms",
        "kafka_ingest_timestamp_ms",
    )
    return sv.silver_events_log(live, as_of)


class CurrentStateTable:
    """A current-state table below ``root``, bucketed by reading id.

    A batch is appended to the buckets of its ids, so reading the state shuffles none of it.  A batch that dies half-way or
    comes again changes nothing, as the change with the highest offset counts.  Compaction writes a new
    generation of the table, which takes over once Spark has committed it.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root, buckets
        self._use(max(committed(spark, root, "generation="), default=1))

    def _use(self, generation: int) -> None:
        self.generation = generation
        path = f"{self.root}/generation={generation}"
        self.name = f"current_readings_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({STATE_DDL}) USING parquet CLUSTERED BY (event_id) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def changes(self) -> DataFrame:
        """All changes applied since the last compaction, and what it left."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def state(self) -> DataFrame:
        """Per id the change with the highest offset, deletes included."""
        return latest_per_id(self.changes())

    def apply(self, raw_batch: DataFrame) -> None:
        """Appends the latest changes of one batch of landed records."""
        latest_per_id(latest_changes(raw_batch)).repartition(self.buckets, "event_id").write.insertInto(self.name)

    def compact(self) -> None:
        """Folds all changes so far into a new generation, one for each id."""
        state = self.state()
        self._use(self.generation + 1)
        state.write.insertInto(self.name)

    def rows(self, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
        return current_rows(self.state(), as_of)
