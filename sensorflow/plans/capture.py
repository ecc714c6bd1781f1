"""Change-capture jobs: snapshot and diff of the operational table, replay, routing and landing."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import cdc
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.session import new_run_dir, path_exists, use_utc
from sensorflow.sources.offsets import LandedOffsets
from sensorflow.sources.tables import CDC_MESSAGES, RAW_EVENTS, SNAPSHOT_ROWS, read_table
from sensorflow.sources.topics import publish, read_topic

AS_OF_MS_SQL = "1774915200000"
_IMAGE_SQL = "device_id, latitude, longitude, aqi, temperature, make_timestamp(epoch_us(timestamp)) AS timestamp"


def _published(spark: SparkSession, changes: DataFrame, label: str) -> DataFrame:
    """Publishes change envelopes to a topic folder and returns the records read back from it."""
    path = new_run_dir(spark, label)
    publish(cdc.change_envelopes(changes), path)
    return cdc.parse_envelopes(read_topic(spark, path))


def cdc_initial_snapshot(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Snapshot records of the earlier export, published as envelopes and read back."""
    use_utc(spark)
    rows = cdc.export_rows(read_table(spark, folder, SNAPSHOT_ROWS), 1)
    return _published(spark, cdc.cdc_snapshot(rows, as_of), "cdc-snapshot")


CDC_INITIAL_SNAPSHOT_SQL = f"""SELECT id, 'r' AS op, {AS_OF_MS_SQL} AS ts_ms, CAST(NULL AS BIGINT) AS before_id, {_IMAGE_SQL}
FROM snapshot_rows WHERE snapshot = 1"""


def cdc_snapshot_diff(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Net change records from the earlier to the later export, published and read back."""
    use_utc(spark)
    t = read_table(spark, folder, SNAPSHOT_ROWS)
    changes = cdc.cdc_diff(cdc.export_rows(t, 1), cdc.export_rows(t, 2), as_of)
    return _published(spark, changes, "cdc-diff")


CDC_SNAPSHOT_DIFF_SQL = f"""WITH o AS (SELECT * FROM snapshot_rows WHERE snapshot = 1),
n AS (SELECT * FROM snapshot_rows WHERE snapshot = 2),
j AS (SELECT o.id AS o_id, n.id AS n_id, n.device_id, n.latitude, n.longitude, n.aqi, n.temperature, n.timestamp,
             (o.device_id, o.latitude, o.longitude, o.aqi, o.temperature, o.timestamp) IS NOT DISTINCT FROM
             (n.device_id, n.latitude, n.longitude, n.aqi, n.temperature, n.timestamp) AS same
      FROM o FULL OUTER JOIN n ON o.id = n.id)
SELECT coalesce(n_id, o_id) AS id,
       CASE WHEN o_id IS NULL THEN 'c' WHEN n_id IS NULL THEN 'd' ELSE 'u' END AS op,
       {AS_OF_MS_SQL} AS ts_ms,
       CASE WHEN n_id IS NULL THEN o_id END AS before_id, {_IMAGE_SQL}
FROM j WHERE NOT (o_id IS NOT NULL AND n_id IS NOT NULL AND same)"""


def replay_changes_to_state(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The operational table rebuilt from snapshot then diff records; equals the later export."""
    use_utc(spark)
    t = read_table(spark, folder, SNAPSHOT_ROWS)
    old, new = cdc.export_rows(t, 1), cdc.export_rows(t, 2)
    log = cdc.cdc_snapshot(old, as_of).withColumn("seq", F.lit(0)).unionByName(
        cdc.cdc_diff(old, new, as_of).withColumn("seq", F.lit(1))
    )
    return cdc.replay_changes(log)


REPLAY_CHANGES_TO_STATE_SQL = f"""SELECT id, {_IMAGE_SQL} FROM snapshot_rows WHERE snapshot = 2"""


def cdc_route_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages of the readings table with their landing table; other topics dropped."""
    use_utc(spark)
    return cdc.cdc_route(read_table(spark, folder, CDC_MESSAGES))


CDC_ROUTE_CHANGES_SQL = """SELECT topic, partition, "offset", 'IOT_EVENTS' AS target_table
FROM cdc_messages WHERE topic = 'cdc.public.iot_events'"""


def land_raw_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings change messages appended to a raw landing table, read back as landing columns."""
    use_utc(spark)
    path = new_run_dir(spark, "raw-landing")
    land_into(spark, read_table(spark, folder, CDC_MESSAGES), path)
    return cdc.landed_from_raw(spark.read.parquet(path))


LANDING_DDL = "record_metadata string, record_content string"

LAND_RAW_CHANGES_SQL = """SELECT partition AS kafka_partition, "offset" AS kafka_offset,
       epoch_us(timestamp) // 1000 AS create_time_ms, topic,
       CASE WHEN json_valid(decode(key)) THEN json(decode(key)) END AS key_json,
       CASE WHEN json_valid(decode(value)) THEN decode(value) END AS record_content
FROM cdc_messages WHERE topic = 'cdc.public.iot_events'"""


def land_into(spark: SparkSession, messages: DataFrame, raw_path: str) -> None:
    """Appends the readings change messages not yet in the raw table at ``raw_path``.

    The set of landed offsets beside the table tells them apart, so the table itself isn't read.  The messages of one call hold
    each offset once, as a read of a topic does.
    """
    landed = LandedOffsets(spark, f"{raw_path}_offsets")
    open_entries = landed.unconfirmed() if path_exists(spark, landed.root) else ["earlier"]
    if open_entries and path_exists(spark, raw_path):
        table = cdc.landed_from_raw(spark.read.schema(LANDING_DDL).parquet(raw_path))
        there = table.select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
        for entry in open_entries:
            landed.confirm(entry, there)
    new = landed.not_landed(messages.where(F.col("topic") == cdc.READINGS_TOPIC), "partition", "offset")
    landed.plan(entry := uuid.uuid4().hex, new)
    cdc.raw_landing_rows(cdc.land_changes(new)).write.mode("append").parquet(raw_path)
    landed.confirm(entry)


def raw_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Ten rows of the raw landing table."""
    use_utc(spark)
    return cdc.raw_preview(read_table(spark, folder, RAW_EVENTS), n)
