"""Migration of a live operational readings table to the warehouse, without downtime."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import cdc
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.plans.capture import LANDING_DDL, land_into
from sensorflow.plans.duckdb_sql import gold_select
from sensorflow.plans.ingest import TYPED_ROW, VALIDATED_CTE, append_readings
from sensorflow.plans.layers import AS_OF_SQL
from sensorflow.plans.medallion import materialize
from sensorflow.session import new_run_dir, use_utc
from sensorflow.sources import layers as st
from sensorflow.sources.tables import READING_MESSAGES, SNAPSHOT_ROWS, read_table
from sensorflow.sources.topics import publish, read_topic
from sensorflow.sources.warehouse import append_to_existing, create_readings_table, last_id


def migrate(spark: SparkSession, table: str, arriving: DataFrame, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Brings the readings table at ``table`` into a warehouse at ``root`` while ``arriving`` messages are still ingested.

    The table's last id divides its rows: those up to it are published as the snapshot, later ones as inserts.
    So each row reaches the warehouse once, whenever the snapshot is taken.  Returns the daily statistics; raises if
    the warehouse's readings differ from the table's.
    """
    topic, raw = f"{root}/change_topic", f"{root}/landed"
    last = last_id(spark, table)
    publish(cdc.change_envelopes(cdc.cdc_snapshot(spark.read.parquet(table).where(F.col("id") <= last), as_of)), topic)
    append_readings(spark, arriving, table, f"{root}/quarantine", as_of)
    inserted = spark.read.parquet(table).where(F.col("id") > last)
    publish(cdc.change_envelopes(cdc.cdc_snapshot(inserted, as_of, cdc.INSERT_OP)), topic)
    land_into(spark, read_topic(spark, topic), raw)
    gold = materialize(spark, spark.read.schema(LANDING_DDL).parquet(raw), root, as_of, raw_path=raw)
    stored = st.read_silver(spark, st.silver_path(root)).withColumnsRenamed({"event_id": "id", "event_timestamp": "timestamp"})
    there, here = (rows.select("id", *cdc.IMAGE_COLUMNS).withColumn("temperature", F.col("temperature").cast("double")) for rows in (spark.read.parquet(table), stored))
    cdc.require_equal(there, here, "the warehouse")
    return gold


def migrate_to_warehouse(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily device statistics of a warehouse built from the standing readings table while new readings arrive.

    The later export stands for the operational table; it is copied once, as the migration appends to it.
    """
    use_utc(spark)
    root = new_run_dir(spark, "migration")
    table = f"{root}/iot_events"
    create_readings_table(spark, table)
    append_to_existing(spark, cdc.export_rows(read_table(spark, folder, SNAPSHOT_ROWS), 2), table)
    return migrate(spark, table, read_table(spark, folder, READING_MESSAGES), root, as_of)


MIGRATE_TO_WAREHOUSE_SQL = f"""WITH {VALIDATED_CTE},
readings AS (
    SELECT id AS event_id, device_id, latitude, longitude, aqi, temperature, make_timestamp(epoch_us(timestamp)) AS timestamp
    FROM snapshot_rows WHERE snapshot = 2
    UNION ALL SELECT 0, {TYPED_ROW} FROM validated WHERE reject_reason IS NULL),
dated AS (SELECT * REPLACE (CAST(temperature AS DOUBLE) AS temperature), CAST(timestamp AS DATE) AS event_date FROM readings)
{gold_select("dated", AS_OF_SQL)}"""
