"""Reading-ingest jobs: decode, contract, rejects, ids, the operational table and the hourly archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import ingest as ig
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.plans import duckdb_sql as q
from sensorflow.session import checkpointed, new_run_dir, use_utc
from sensorflow.sources import archive
from sensorflow.sources.tables import READING_MESSAGES, read_table
from sensorflow.sources.warehouse import append_to_existing, create_readings_table, last_id

AS_OF_SQL = "TIMESTAMP '2026-03-31 00:00:00'"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, READING_MESSAGES)


def telemetry_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Readings-topic messages decoded into six typed fields, nothing dropped."""
    return ig.telemetry_decode(_messages(spark, folder))


_DECODED = """decoded AS (
    SELECT partition, "offset", make_timestamp(epoch_us(timestamp)) AS broker_time, decode(key) AS key_text,
           decode(value) AS payload,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT' THEN decode(value)::JSON END AS v
    FROM reading_messages),
typed AS (
    SELECT *, json_type(v, '$.device_id') AS k_dev, json_type(v, '$.latitude') AS k_lat, json_type(v, '$.longitude') AS k_lon,
           json_type(v, '$.aqi') AS k_aqi, json_type(v, '$.temperature') AS k_temp, json_type(v, '$.timestamp') AS k_ts
    FROM decoded)"""

_NUM = "IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
_WHOLE_AQI = f"(k_aqi {_NUM} AND {q.jdouble('v', '$.aqi')} = round({q.jdouble('v', '$.aqi')}))"

TELEMETRY_DECODE_SQL = f"""WITH {_DECODED}
SELECT partition, "offset", broker_time, key_text, payload,
       CASE WHEN k_dev = 'VARCHAR' THEN json_extract_string(v, '$.device_id') END AS device_id,
       CASE WHEN k_lat {_NUM} THEN {q.jdouble('v', '$.latitude')} END AS latitude,
       CASE WHEN k_lon {_NUM} THEN {q.jdouble('v', '$.longitude')} END AS longitude,
       CASE WHEN {_WHOLE_AQI} THEN try_cast(json_extract_string(v, '$.aqi') AS INTEGER) END AS aqi,
       CASE WHEN k_temp {_NUM} THEN {q.jdouble('v', '$.temperature')} END AS temperature,
       CASE WHEN k_ts = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS timestamp_text,
       v IS NULL AS corrupt
FROM typed"""

VALIDATED_CTE = f"""{_DECODED},
validated AS (
    SELECT *, {q.parse_time("json_extract_string(v, '$.timestamp')")} AS ts_parsed,
        CASE WHEN v IS NULL THEN 'not_json'
             WHEN k_dev IS DISTINCT FROM 'VARCHAR' OR length(json_extract_string(v, '$.device_id')) > 50 THEN 'device_id'
             WHEN NOT coalesce(k_lat {_NUM}, false) THEN 'latitude'
             WHEN NOT coalesce(k_lon {_NUM}, false) THEN 'longitude'
             WHEN k_aqi IS NOT NULL AND k_aqi <> 'NULL'
                  AND NOT ({_WHOLE_AQI} AND try_cast(json_extract_string(v, '$.aqi') AS INTEGER) IS NOT NULL) THEN 'aqi'
             WHEN k_temp IS NOT NULL AND k_temp <> 'NULL'
                  AND NOT (k_temp {_NUM} AND abs({q.jdouble('v', '$.temperature')}) < 999.995) THEN 'temperature'
             WHEN k_ts IS NOT NULL AND k_ts <> 'NULL'
                  AND NOT (k_ts = 'VARCHAR' AND {q.parse_time("json_extract_string(v, '$.timestamp')")} IS NOT NULL) THEN 'timestamp'
        END AS reject_reason
    FROM typed)"""

TYPED_ROW = f"""json_extract_string(v, '$.device_id') AS device_id, {q.jdouble('v', '$.latitude')} AS latitude,
       {q.jdouble('v', '$.longitude')} AS longitude, try_cast(json_extract_string(v, '$.aqi') AS INTEGER) AS aqi,
       try_cast(round(try_cast(json_extract_string(v, '$.temperature') AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) AS temperature,
       CASE WHEN k_ts IS NULL THEN {AS_OF_SQL} WHEN k_ts = 'NULL' THEN NULL ELSE ts_parsed END AS timestamp"""


def ingest_contract(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each reading message with its reject reason or its typed, rounded row."""
    return ig.ingest_contract(_messages(spark, folder), as_of)


INGEST_CONTRACT_SQL = f"""WITH {VALIDATED_CTE},
typed_rows AS (SELECT partition, "offset", reject_reason, {TYPED_ROW} FROM validated)
SELECT partition, "offset",
       CASE WHEN reject_reason IS NULL THEN device_id END AS device_id,
       CASE WHEN reject_reason IS NULL THEN latitude END AS latitude,
       CASE WHEN reject_reason IS NULL THEN longitude END AS longitude,
       CASE WHEN reject_reason IS NULL THEN aqi END AS aqi,
       CASE WHEN reject_reason IS NULL THEN temperature END AS temperature,
       CASE WHEN reject_reason IS NULL THEN timestamp END AS timestamp,
       reject_reason
FROM typed_rows"""


def ingest_rejects(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rejected reading messages appended to a quarantine table, read back."""
    rejects = ig.ingest_rejects(_messages(spark, folder), as_of)
    path = new_run_dir(spark, "quarantine")
    rejects.write.mode("append").parquet(path)
    return spark.read.parquet(path)


INGEST_REJECTS_SQL = f"""WITH {VALIDATED_CTE}
SELECT partition, "offset", broker_time, reject_reason, payload FROM validated WHERE reject_reason IS NOT NULL"""


def ingest_assign_ids(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """Accepted messages with consecutive ids in (partition, offset) order."""
    verdicts = ig.ingest_contract(_messages(spark, folder)).select("partition", "offset", "reject_reason")
    return ig.ingest_assign_ids(checkpointed(verdicts), start).select("partition", "offset", "id")


INGEST_ASSIGN_IDS_SQL = f"""WITH {VALIDATED_CTE}
SELECT partition, "offset", row_number() OVER (ORDER BY partition, "offset") AS id FROM validated WHERE reject_reason IS NULL"""


def append_readings(
    spark: SparkSession, messages: DataFrame, table: str, quarantine: str, as_of: dt.datetime = DEFAULT_AS_OF, start: int | None = None
) -> None:
    """Appends the accepted messages to the existing readings table at ``table``, and the rejected ones to ``quarantine``.

    Ids go on from ``start``, or from the table's last id.  Each message is validated once; both sinks read the
    checkpointed verdicts.
    """
    validated = checkpointed(ig.validate_messages(messages, as_of))
    first = last_id(spark, table) + 1 if start is None else start
    append_to_existing(spark, ig.ingest_assign_ids(ig.contract_rows(validated), first).select("id", *ig.READING_COLUMNS), table)
    ig.reject_rows(validated).write.mode("append").parquet(quarantine)


def ingest_readings(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, start: int | None = None, table: str | None = None
) -> DataFrame:
    """The whole ingest: accepted readings appended to an existing readings table, rejects quarantined.

    ``table`` is the standing table's path; without it an empty table is set up first.
    """
    root = new_run_dir(spark, "operational")
    if table is None:
        table = f"{root}/iot_events"
        create_readings_table(spark, table)
    append_readings(spark, _messages(spark, folder), table, f"{root}/quarantine", as_of, start)
    return spark.read.parquet(table)


INGEST_READINGS_SQL = f"""WITH {VALIDATED_CTE}
SELECT row_number() OVER (ORDER BY partition, "offset") AS id, {TYPED_ROW}
FROM validated WHERE reject_reason IS NULL"""


def ingest_reject_summary(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rejected messages per UTC day and reason, with their share of the day's messages."""
    return ig.ingest_reject_summary(_messages(spark, folder), as_of)


INGEST_REJECT_SUMMARY_SQL = f"""WITH {VALIDATED_CTE},
d AS (SELECT CAST(broker_time AS DATE) AS day, reject_reason FROM validated)
SELECT day, reject_reason, count(*) AS rejects,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM d d2 WHERE d2.day IS NOT DISTINCT FROM d.day) AS share
FROM d WHERE reject_reason IS NOT NULL GROUP BY day, reject_reason"""


def archive_readings_hourly(spark: SparkSession, folder: str, time_col: str = "timestamp") -> DataFrame:
    """Every reading message archived unchanged in hourly UTC folders, read back from the archive."""
    messages = _messages(spark, folder)
    root = new_run_dir(spark, "archive")
    archive.write_hourly_archive(messages, root, time_col).agg(F.sum("records")).collect()
    return archive.read_hourly_archive(spark, root).withColumn("payload", F.col("payload").cast("string"))


ARCHIVE_READINGS_HOURLY_SQL = """SELECT strftime(timestamp AT TIME ZONE 'UTC', '%Y') AS year, strftime(timestamp AT TIME ZONE 'UTC', '%m') AS month,
       strftime(timestamp AT TIME ZONE 'UTC', '%d') AS day, strftime(timestamp AT TIME ZONE 'UTC', '%H') AS hour,
       partition, "offset", decode(value) AS payload
FROM reading_messages WHERE value IS NOT NULL"""


def archive_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per hourly archive folder and the fewest files of 1,000 that hold them."""
    laid = archive.hourly_layout(_messages(spark, folder))
    counts = laid.groupBy(*archive.FOLDER_COLUMNS).agg(F.count(F.lit(1)).alias("messages"))
    return counts.withColumn("min_files", F.ceil(F.col("messages") / F.lit(archive.MAX_RECORDS_PER_FILE)).cast("bigint"))


ARCHIVE_HOUR_COUNTS_SQL = """SELECT strftime(timestamp AT TIME ZONE 'UTC', '%Y') AS year, strftime(timestamp AT TIME ZONE 'UTC', '%m') AS month,
       strftime(timestamp AT TIME ZONE 'UTC', '%d') AS day, strftime(timestamp AT TIME ZONE 'UTC', '%H') AS hour,
       count(*) AS messages, CAST(ceil(count(*) / 1000) AS BIGINT) AS min_files
FROM reading_messages WHERE value IS NOT NULL GROUP BY ALL"""


def reject_rate_by_device(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per device key of the readings topic: messages, accepted, rejected and the reject share."""
    return ig.reject_rate_by_key(_messages(spark, folder), as_of)


REJECT_RATE_BY_DEVICE_SQL = f"""WITH {VALIDATED_CTE}
SELECT key_text AS device_key, count(*) AS messages, count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS DOUBLE) / count(*) AS reject_share
FROM validated GROUP BY key_text"""


def restore_from_archive(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The operational readings table rebuilt from the hourly archive alone; payloads that fail the contract are quarantined."""
    root = new_run_dir(spark, "restore")
    archive.write_hourly_archive(_messages(spark, folder), f"{root}/archive").agg(F.sum("records")).collect()
    create_readings_table(spark, f"{root}/iot_events")
    archived = archive.read_hourly_archive(spark, f"{root}/archive").select(
        "partition",
        "offset",
        F.to_timestamp(F.concat_ws(" ", F.concat_ws("-", "year", "month", "day"), "hour"), "yyyy-MM-dd HH").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.col("payload").alias("value"),
    )
    append_readings(spark, archived, f"{root}/iot_events", f"{root}/quarantine", as_of)
    return spark.read.parquet(f"{root}/iot_events").drop("id")


RESTORE_FROM_ARCHIVE_SQL = f"""WITH {VALIDATED_CTE}
SELECT {TYPED_ROW} FROM validated WHERE reject_reason IS NULL"""
