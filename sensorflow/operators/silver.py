"""Silver layer: the cleaned change log, or current state per reading id.

Log form keeps every valid non-delete change record (updates and
redeliveries stay as extra rows, as the gold counts expect).  Current form
keeps the latest change per id and removes deleted ids; it ranks before the
validity filter so that a delete can win over the insert it removes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.severity import aqi_severity, temp_severity
from sensorflow.functions.times import epoch_millis_to_ts, parse_device_time, utc_date

DELETE_OP = "d"
DEFAULT_AS_OF = dt.datetime(2026, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)

SILVER_COLUMNS = (
    "event_id",
    "device_id",
    "latitude",
    "longitude",
    "aqi",
    "temperature",
    "event_timestamp",
    "event_date",
    "aqi_severity",
    "temp_severity",
    "op_type",
    "cdc_processed_at",
    "kafka_ingest_at",
    "dbt_processed_at",
)


def as_of_literal(as_of: dt.datetime | None = None):
    """A timestamp literal for ``as_of`` (default: the current instant)."""
    value = as_of or dt.datetime.now(dt.timezone.utc)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def as_of_millis(as_of: dt.datetime) -> int:
    value = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp()) * 1000 + value.microsecond // 1000


def silver_parse_time(bronze: DataFrame) -> DataFrame:
    """Adds ``event_timestamp``: the device time text parsed as a UTC instant (bad text gives NULL)."""
    return bronze.withColumn("event_timestamp", parse_device_time(F.col("event_timestamp_raw")))


def silver_event_date(df: DataFrame) -> DataFrame:
    """Adds ``event_date``: the UTC date of ``event_timestamp``."""
    return df.withColumn("event_date", utc_date(F.col("event_timestamp")))


def silver_aqi_severity(df: DataFrame, column: str = "aqi") -> DataFrame:
    """Adds ``aqi_severity`` from the AQI bands."""
    return df.withColumn("aqi_severity", aqi_severity(F.col(column)))


def silver_temp_severity(df: DataFrame, column: str = "temperature", cold: float = 0.0, hot: float = 35.0) -> DataFrame:
    """Adds ``temp_severity``: Extreme Heat above ``hot``, Extreme Cold below ``cold``, else Normal."""
    return df.withColumn("temp_severity", temp_severity(F.col(column), cold, hot))


def silver_audit_times(bronze: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Capture and broker times as UTC instants (milliseconds kept) plus the build stamp."""
    return bronze.select(
        "kafka_partition",
        "kafka_offset",
        epoch_millis_to_ts(F.col("cdc_timestamp_ms")).alias("cdc_processed_at"),
        epoch_millis_to_ts(F.col("kafka_ingest_timestamp_ms")).alias("kafka_ingest_at"),
        as_of_literal(as_of).alias("dbt_processed_at"),
    )


def require_fields_condition():
    return F.col("device_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def not_delete_condition():
    return ~F.col("op_type").eqNullSafe(F.lit(DELETE_OP))


def silver_require_fields(bronze: DataFrame) -> DataFrame:
    """Rows with device, latitude and longitude present; nothing else is checked."""
    return bronze.filter(require_fields_condition())


def silver_drop_deletes(bronze: DataFrame) -> DataFrame:
    """Rows whose op code is not exactly ``d``; a missing op code stays."""
    return bronze.filter(not_delete_condition())


def _silver_projection(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    ts = parse_device_time(F.col("event_timestamp_raw"))
    return df.select(
        "event_id",
        "device_id",
        "latitude",
        "longitude",
        "aqi",
        "temperature",
        ts.alias("event_timestamp"),
        utc_date(ts).alias("event_date"),
        aqi_severity(F.col("aqi")).alias("aqi_severity"),
        temp_severity(F.col("temperature")).alias("temp_severity"),
        "op_type",
        epoch_millis_to_ts(F.col("cdc_timestamp_ms")).alias("cdc_processed_at"),
        epoch_millis_to_ts(F.col("kafka_ingest_timestamp_ms")).alias("kafka_ingest_at"),
        as_of_literal(as_of).alias("dbt_processed_at"),
    )


def silver_events_log(bronze: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver in change-log form: valid, non-delete change records; no deduplication.

    A map-only stage: parse, label and filter with no shuffle.
    """
    return _silver_projection(bronze.filter(require_fields_condition() & not_delete_condition()), as_of)


def latest_change_per_id(bronze_with_after: DataFrame) -> DataFrame:
    """Per non-NULL ``event_id`` the change with the highest offset, its fields from the after image.

    One aggregate on ``event_id`` with partial aggregation first, so
    redelivered copies collapse map-side.  Ids whose latest change is a delete
    are removed.  Rows with a NULL id have no identity: each gets a group of
    its own (a per-row tag, never one hot NULL key) and keeps its bronze
    fields, so the landed records are scanned and parsed once.
    """
    fields = ("device_id", "latitude", "longitude", "aqi", "temperature", "event_timestamp_raw")
    keyed = F.col("event_id").isNotNull()
    image = [F.when(keyed, F.col(f"after_{c}")).otherwise(F.col(c)).alias(c) for c in fields]
    change = F.struct("kafka_offset", "op_type", "cdc_timestamp_ms", "kafka_ingest_timestamp_ms", *image)
    solo = F.when(~keyed, F.monotonically_increasing_id())
    latest = bronze_with_after.groupBy("event_id", solo.alias("_solo")).agg(F.max(change).alias("_l"))
    current = latest.select(
        "event_id", *[f"_l.{c}" for c in (*fields, "op_type", "cdc_timestamp_ms", "kafka_ingest_timestamp_ms")]
    )
    return current.filter(~keyed | not_delete_condition())


def silver_current_state(bronze_with_after: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver in current-state form: latest change per id, deletes removed, then the validity filter.

    Takes bronze built with ``with_after_image=True``.
    """
    current = latest_change_per_id(bronze_with_after)
    return _silver_projection(current.filter(require_fields_condition() & not_delete_condition()), as_of)


def silver_events(bronze_with_after: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, mode: str = "log") -> DataFrame:
    """Silver in ``log`` (default) or ``current`` form."""
    if mode == "log":
        return silver_events_log(bronze_with_after, as_of)
    if mode == "current":
        return silver_current_state(bronze_with_after, as_of)
    raise ValueError(f"unknown silver mode {mode!r}")
