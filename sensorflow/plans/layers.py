"""Bronze, silver and gold jobs over the landed change records and stored layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import bronze as bz
from sensorflow.operators import gold as gd
from sensorflow.operators import silver as sv
from sensorflow.plans import duckdb_sql as q
from sensorflow.session import new_run_dir, use_utc
from sensorflow.sources import layers as st
from sensorflow.sources.tables import CDC_MESSAGES, CLEAN_EVENTS, RAW_EVENTS, read_table, table_path

DEFAULT_AS_OF = sv.DEFAULT_AS_OF
AS_OF_SQL = "2026-03-31 00:00:00"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, RAW_EVENTS)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, CLEAN_EVENTS)


# ---------------------------------------------------------------- bronze


def bronze_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed change record as twelve typed columns, published as the view ``raw.stg_iot_events``."""
    use_utc(spark)
    st.register_namespaces(spark, new_run_dir(spark, "namespaces"))
    st.publish_bronze_view(spark, table_path(folder, RAW_EVENTS))
    # The view and this plan give the same rows; the plan needs no catalog.
    return bz.bronze_events(_raw(spark, folder))


BRONZE_EVENTS_SQL = f"""WITH {q.BRONZE_CTE}
SELECT * FROM bronze"""


def bronze_path_extract(spark: SparkSession, folder: str) -> DataFrame:
    """After-image fields by path, typed, without fallback."""
    return bz.bronze_path_extract(_raw(spark, folder))


BRONZE_PATH_EXTRACT_SQL = f"""WITH {q.RAW_PARSED}
SELECT {q.jlong('c', '$.after.id')} AS after_id,
       {q.jtext('c', '$.after.device_id')} AS device_id,
       {q.jdouble('c', '$.after.latitude')} AS latitude,
       {q.jdouble('c', '$.after.longitude')} AS longitude,
       {q.jint('c', '$.after.aqi')} AS aqi,
       {q.jdouble('c', '$.after.temperature')} AS temperature,
       {q.jtext('c', '$.after.timestamp')} AS timestamp_text,
       {q.jint('m', '$.partition')} AS kafka_partition,
       {q.jlong('m', '$.offset')} AS kafka_offset
FROM raw_parsed"""


def bronze_row_image(spark: SparkSession, folder: str) -> DataFrame:
    """Reading fields from the after image with a per-field fallback to the before image."""
    return bz.bronze_row_image(_raw(spark, folder))


BRONZE_ROW_IMAGE_SQL = f"""WITH {q.BRONZE_CTE}
SELECT event_id, device_id, latitude, longitude, aqi, temperature, event_timestamp_raw,
       kafka_partition, kafka_offset FROM bronze"""


def bronze_change_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Operation code and capture time per change record."""
    return bz.bronze_change_meta(_raw(spark, folder))


BRONZE_CHANGE_META_SQL = f"""WITH {q.BRONZE_CTE}
SELECT kafka_partition, kafka_offset, op_type, cdc_timestamp_ms FROM bronze"""


def bronze_transport_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Topic partition, offset and broker create time per landed record."""
    return bz.bronze_transport_meta(_raw(spark, folder))


BRONZE_TRANSPORT_META_SQL = f"""WITH {q.BRONZE_CTE}
SELECT kafka_partition, kafka_offset, kafka_ingest_timestamp_ms FROM bronze"""


# ---------------------------------------------------------------- silver


def silver_parse_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct device-time text with its parsed UTC instant."""
    b = bz.bronze_events(_raw(spark, folder)).select("event_timestamp_raw")
    texts = b.filter(F.col("event_timestamp_raw").isNotNull()).distinct()
    return sv.silver_parse_time(texts)


SILVER_PARSE_TIME_SQL = f"""WITH {q.BRONZE_CTE}
SELECT event_timestamp_raw, {q.parse_time('event_timestamp_raw')} AS event_timestamp
FROM (SELECT DISTINCT event_timestamp_raw FROM bronze WHERE event_timestamp_raw IS NOT NULL)"""


def silver_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct device-time text with the UTC date of its parsed instant."""
    parsed = silver_parse_time(spark, folder)
    return sv.silver_event_date(parsed).select("event_timestamp_raw", "event_date")


SILVER_EVENT_DATE_SQL = f"""WITH {q.BRONZE_CTE}
SELECT event_timestamp_raw, CAST({q.parse_time('event_timestamp_raw')} AS DATE) AS event_date
FROM (SELECT DISTINCT event_timestamp_raw FROM bronze WHERE event_timestamp_raw IS NOT NULL)"""


def silver_aqi_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct bronze AQI value, NULL included, with its severity band."""
    values = bz.bronze_events(_raw(spark, folder)).select("aqi").distinct()
    return sv.silver_aqi_severity(values)


SILVER_AQI_SEVERITY_SQL = f"""WITH {q.BRONZE_CTE}
SELECT aqi, {q.aqi_label('aqi')} AS aqi_severity FROM (SELECT DISTINCT aqi FROM bronze)"""


def silver_temp_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct bronze temperature, NULL included, with its severity."""
    values = bz.bronze_events(_raw(spark, folder)).select("temperature").distinct()
    return sv.silver_temp_severity(values)


SILVER_TEMP_SEVERITY_SQL = f"""WITH {q.BRONZE_CTE}
SELECT temperature, {q.temp_label('temperature')} AS temp_severity FROM (SELECT DISTINCT temperature FROM bronze)"""


def silver_audit_times(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Capture and broker times as instants, plus the build stamp, per landed record."""
    return sv.silver_audit_times(bz.bronze_events(_raw(spark, folder)), as_of)


SILVER_AUDIT_TIMES_SQL = f"""WITH {q.BRONZE_CTE}
SELECT kafka_partition, kafka_offset, {q.millis_ts('cdc_timestamp_ms')} AS cdc_processed_at,
       {q.millis_ts('kafka_ingest_timestamp_ms')} AS kafka_ingest_at, {q.ts_literal(AS_OF_SQL)} AS dbt_processed_at
FROM bronze"""


def silver_require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with device, latitude and longitude present."""
    return sv.silver_require_fields(bz.bronze_events(_raw(spark, folder)))


SILVER_REQUIRE_FIELDS_SQL = f"""WITH {q.BRONZE_CTE}
SELECT * FROM bronze WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"""


def silver_drop_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows that are not delete records."""
    return sv.silver_drop_deletes(bz.bronze_events(_raw(spark, folder)))


SILVER_DROP_DELETES_SQL = f"""WITH {q.BRONZE_CTE}
SELECT * FROM bronze WHERE op_type IS NULL OR op_type <> 'd'"""


def silver_events_log(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The silver change log built from the landed records, written as ``clean.clean_iot_events`` by date."""
    root = new_run_dir(spark, "silver")
    silver = sv.silver_events_log(bz.bronze_events(_raw(spark, folder)), as_of)
    return st.write_layer_table(spark, silver, root, st.CLEAN_NS, st.SILVER_TABLE, st.SILVER_DDL)


SILVER_EVENTS_LOG_SQL = f"""WITH {q.BRONZE_CTE}
{q.silver_select('bronze', AS_OF_SQL)}"""


def silver_current_state(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver as current state: the latest change per reading id, deleted ids removed."""
    return sv.silver_current_state(bz.bronze_events(_raw(spark, folder), with_after_image=True), as_of)


CURRENT_BRONZE_CTE = f"""{q.RAW_PARSED},
bronze AS ({q.BRONZE_SELECT},
        {q.jtext('c', '$.after.device_id')} AS a_device_id, {q.jdouble('c', '$.after.latitude')} AS a_latitude,
        {q.jdouble('c', '$.after.longitude')} AS a_longitude, {q.jint('c', '$.after.aqi')} AS a_aqi,
        {q.jdouble('c', '$.after.temperature')} AS a_temperature, {q.jtext('c', '$.after.timestamp')} AS a_ts
    FROM raw_parsed),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_offset DESC NULLS LAST) AS rn
    FROM bronze WHERE event_id IS NOT NULL
),
current_bronze AS (
    SELECT event_id, a_device_id AS device_id, a_latitude AS latitude, a_longitude AS longitude, a_aqi AS aqi,
           a_temperature AS temperature, a_ts AS event_timestamp_raw, op_type, cdc_timestamp_ms,
           kafka_ingest_timestamp_ms
    FROM ranked WHERE rn = 1 AND (op_type IS NULL OR op_type <> 'd')
    UNION ALL
    SELECT event_id, device_id, latitude, longitude, aqi, temperature, event_timestamp_raw, op_type,
           cdc_timestamp_ms, kafka_ingest_timestamp_ms
    FROM bronze WHERE event_id IS NULL
)"""

SILVER_CURRENT_STATE_SQL = f"""WITH {CURRENT_BRONZE_CTE}
{q.silver_select('current_bronze', AS_OF_SQL)}"""


# ---------------------------------------------------------------- gold over stored silver


def gold_daily_device(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The gold model over the stored silver change log, rebuilt as ``analytics.daily_device_aggregates`` by date."""
    root = new_run_dir(spark, "gold")
    gold = gd.gold_daily_device(_clean(spark, folder), as_of)
    return st.write_layer_table(spark, gold, root, st.ANALYTICS_NS, st.GOLD_TABLE, st.GOLD_DDL)


CLEAN_UTC = """clean AS (SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
    make_timestamp(epoch_us(cdc_processed_at)) AS cdc_processed_at,
    make_timestamp(epoch_us(kafka_ingest_at)) AS kafka_ingest_at,
    make_timestamp(epoch_us(dbt_processed_at)) AS dbt_processed_at) FROM clean_events)"""

GOLD_DAILY_DEVICE_SQL = f"""WITH {CLEAN_UTC}
{q.gold_select('clean', AS_OF_SQL)}"""


def gold_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with an id per device and day."""
    return gd.gold_reading_counts(_clean(spark, folder))


GOLD_READING_COUNTS_SQL = """SELECT device_id, event_date, count(event_id) AS total_readings
FROM clean_events GROUP BY device_id, event_date"""


def gold_aqi_stats(spark: SparkSession, folder: str) -> DataFrame:
    """AQI mean, highest and lowest per device and day."""
    return gd.gold_aqi_stats(_clean(spark, folder))


GOLD_AQI_STATS_SQL = f"""SELECT device_id, event_date,
    {q.half_away('sum(CAST(aqi AS BIGINT))', 'count(aqi)', 10, 1)} AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi
FROM clean_events GROUP BY device_id, event_date"""


def gold_temp_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature mean, highest and lowest per device and day."""
    return gd.gold_temp_stats(_clean(spark, folder))


GOLD_TEMP_STATS_SQL = f"""SELECT device_id, event_date,
    {q.half_away(f"sum({q.scaled('temperature', 100)})", 'count(temperature)', 1, 2)} AS avg_temperature,
    max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM clean_events GROUP BY device_id, event_date"""


def gold_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Mean position per device and day."""
    return gd.gold_centroid(_clean(spark, folder))


GOLD_CENTROID_SQL = f"""SELECT device_id, event_date,
    {q.half_away(f"sum({q.scaled('latitude', 1000000)})", 'count(latitude)', 1, 6)} AS center_latitude,
    {q.half_away(f"sum({q.scaled('longitude', 1000000)})", 'count(longitude)', 1, 6)} AS center_longitude
FROM clean_events GROUP BY device_id, event_date"""


def gold_daily_latest_only(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gold statistics counting each reading id once, at its latest row."""
    return gd.gold_daily_latest_only(_clean(spark, folder), as_of)


GOLD_DAILY_LATEST_ONLY_SQL = f"""WITH {CLEAN_UTC},
latest AS (
    SELECT * FROM clean WHERE event_id IS NULL
    UNION ALL
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id
            ORDER BY cdc_processed_at DESC NULLS LAST, kafka_ingest_at DESC NULLS LAST, aqi DESC NULLS LAST) AS rn
        FROM clean WHERE event_id IS NOT NULL) WHERE rn = 1
)
{q.gold_select('latest', AS_OF_SQL)}"""


# ---------------------------------------------------------------- whole chain, lazily


def gold_from_raw(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, mode: str = "log") -> DataFrame:
    """Raw change records to gold in one plan: bronze, silver (log or current), then the daily aggregate."""
    bronze = bz.bronze_events(_raw(spark, folder), with_after_image=(mode == "current"))
    return gd.gold_daily_device(sv.silver_events(bronze, as_of, mode), as_of)


GOLD_FROM_RAW_SQL = f"""WITH {q.BRONZE_CTE},
silver AS ({q.silver_select('bronze', AS_OF_SQL)})
{q.gold_select('silver', AS_OF_SQL)}"""


def bronze_decimal_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures of the readings change topic decoded from base64 two's-complement into decimal(5,2)."""
    use_utc(spark)
    return bz.bronze_decimal_decode(read_table(spark, folder, CDC_MESSAGES))


BRONZE_DECIMAL_DECODE_SQL = f"""WITH m AS (
    SELECT partition, "offset", decode(value)::JSON AS v FROM cdc_messages
    WHERE topic = 'cdc.public.iot_events' AND json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'),
b AS (
    SELECT partition, "offset", coalesce({q.jlong('v', '$.after.id')}, {q.jlong('v', '$.before.id')}) AS event_id,
           CASE WHEN json_type(v, '$.after.temperature') = 'VARCHAR'
                THEN try(from_base64(json_extract_string(v, '$.after.temperature'))) END AS bytes
    FROM m),
n AS (
    SELECT *, CASE WHEN octet_length(bytes) BETWEEN 1 AND 8 THEN
        CAST(('0x' || hex(bytes)) AS HUGEINT)
        - CASE WHEN CAST(('0x' || left(hex(bytes), 2)) AS INTEGER) >= 128 THEN CAST(1 AS HUGEINT) << (8 * octet_length(bytes)) ELSE 0 END END AS unscaled
    FROM b)
SELECT partition, "offset", event_id,
       CASE WHEN abs(unscaled) < 100000 THEN CAST(CAST(unscaled AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) END AS temperature
FROM n"""


GOLD_CURRENT_FROM_RAW_SQL = f"""WITH {CURRENT_BRONZE_CTE},
silver AS ({q.silver_select('current_bronze', AS_OF_SQL)})
{q.gold_select('silver', AS_OF_SQL)}"""


def gold_current_from_raw(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gold over the current-state silver (latest change per reading, deletes removed), from the landed records."""
    return gold_from_raw(spark, folder, as_of, mode="current")
