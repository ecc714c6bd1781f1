"""Device registry, air-quality episode and schema drift jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import drift, episodes
from sensorflow.operators import registry as rg
from sensorflow.operators.gold import latest_row_per_id
from sensorflow.plans.duckdb_sql import half_away
from sensorflow.session import new_run_dir, use_utc
from sensorflow.sources.tables import CDC_MESSAGES, CLEAN_EVENTS, RAW_EVENTS, read_table


def device_registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """The registry landed as a dimension table: each device's firmware and site, and from when to when."""
    use_utc(spark)
    path = new_run_dir(spark, "device-registry")
    rg.registry_periods(rg.registry_changes(read_table(spark, folder, CDC_MESSAGES))).write.parquet(path)
    return spark.read.parquet(path)


def device_registry_join(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver readings with the firmware and site of their device at their time."""
    use_utc(spark)
    periods = rg.registry_periods(rg.registry_changes(read_table(spark, folder, CDC_MESSAGES)))
    return rg.with_registry(read_table(spark, folder, CLEAN_EVENTS), periods)


def firmware_update_effect(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """For each firmware update, the device's readings in the hours before and after."""
    readings = latest_row_per_id(read_table(spark, folder, CLEAN_EVENTS))
    return rg.firmware_update_effect(readings, device_registry_history(spark, folder), hours)


def unhealthy_air_episodes(spark: SparkSession, folder: str, limit: int = episodes.UNHEALTHY_ABOVE) -> DataFrame:
    """Per device, every unbroken stretch of unhealthy air with its start, peak and recovery."""
    use_utc(spark)
    return episodes.unhealthy_air_episodes(latest_row_per_id(read_table(spark, folder, CLEAN_EVENTS)), limit)


def site_air_incidents(spark: SparkSession, folder: str, limit: int = episodes.UNHEALTHY_ABOVE) -> DataFrame:
    """Unhealthy-air episodes of devices at the same site, joined into incidents with their start, recovery, peak and number of devices."""
    return episodes.site_air_incidents(unhealthy_air_episodes(spark, folder, limit), device_registry_history(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of landed change records that are missing, new or of another type than bronze expects."""
    use_utc(spark)
    return drift.schema_drift_report(read_table(spark, folder, RAW_EVENTS))


_PERIODS_SQL = """changes AS (
    SELECT json_extract_string(decode(key), '$.device_id') AS device_id, CAST(v->>'$.ts_ms' AS BIGINT) AS ms, "offset", partition,
           coalesce(v->>'$.op' <> 'd', true) AS registered, v->>'$.after.firmware' AS firmware, v->>'$.after.site' AS site
    FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS v FROM cdc_messages
          WHERE topic = 'cdc.public.device_registry')
    WHERE v->>'$.ts_ms' IS NOT NULL AND json_extract_string(decode(key), '$.device_id') IS NOT NULL),
winners AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY device_id, ms ORDER BY "offset" DESC, partition DESC) = 1),
states AS (SELECT *, CASE WHEN registered THEN {'f': firmware, 's': site} END AS state FROM winners),
starts AS (SELECT * FROM (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS nth FROM states WINDOW w AS (PARTITION BY device_id ORDER BY ms))
    WHERE nth = 1 OR state IS DISTINCT FROM before),
periods AS (SELECT device_id, make_timestamp(ms * 1000) AS valid_from,
        make_timestamp(1000 * lead(ms) OVER (PARTITION BY device_id ORDER BY ms)) AS valid_to, firmware, site, registered FROM starts),
readings AS (SELECT *, make_timestamp(epoch_us(event_timestamp)) AS t FROM clean_events)"""

DEVICE_REGISTRY_HISTORY_SQL = f"""WITH {_PERIODS_SQL}
SELECT device_id, valid_from, valid_to, firmware, site FROM periods WHERE registered"""

DEVICE_REGISTRY_JOIN_SQL = f"""WITH {_PERIODS_SQL}
SELECT r.event_id, r.device_id, latitude, longitude, aqi, temperature, t AS event_timestamp, event_date, aqi_severity, firmware, site
FROM readings r LEFT JOIN periods p ON registered AND p.device_id = r.device_id AND t >= valid_from AND (valid_to IS NULL OR t < valid_to)"""

LATEST_READINGS_SQL = """latest AS (SELECT device_id, aqi, make_timestamp(epoch_us(event_timestamp)) AS t FROM clean_events
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY cdc_processed_at DESC NULLS LAST,
        kafka_ingest_at DESC NULLS LAST, aqi DESC NULLS LAST) = 1)"""

UNHEALTHY_AIR_EPISODES_SQL = f"""WITH {LATEST_READINGS_SQL},
times AS (SELECT device_id, t, max(aqi) AS aqi FROM latest WHERE aqi IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, lead(t) OVER w AS next, count(*) FILTER (WHERE aqi <= 150) OVER w AS healthy_before
    FROM times WINDOW w AS (PARTITION BY device_id ORDER BY t))
SELECT device_id, min(t) AS started_at, max(t) AS last_unhealthy_at, arg_max(next, t) FILTER (WHERE true) AS recovered_at,
       count(*) AS readings, max(aqi) AS peak_aqi
FROM marked WHERE aqi > 150 GROUP BY device_id, healthy_before"""

FIRMWARE_UPDATE_EFFECT_SQL = f"""WITH {_PERIODS_SQL}, {LATEST_READINGS_SQL},
follows AS (SELECT *, lag(valid_to) OVER w AS last_to, lag(firmware) OVER w AS old FROM periods WHERE registered
    WINDOW w AS (PARTITION BY device_id ORDER BY valid_from)),
updates AS (SELECT device_id, valid_from AS u, old, firmware FROM follows WHERE last_to = valid_from AND old IS DISTINCT FROM firmware)
SELECT u.device_id, u AS updated_at, old AS old_firmware, firmware AS new_firmware,
       count(t) FILTER (WHERE t < u) AS readings_before, count(t) FILTER (WHERE t >= u) AS readings_after,
       count(t) FILTER (WHERE t < u AND aqi IS NULL) AS missing_aqi_before, count(t) FILTER (WHERE t >= u AND aqi IS NULL) AS missing_aqi_after,
       {half_away("sum(aqi) FILTER (WHERE t < u)", "count(aqi) FILTER (WHERE t < u)", 10, 1)} AS avg_aqi_before,
       {half_away("sum(aqi) FILTER (WHERE t >= u)", "count(aqi) FILTER (WHERE t >= u)", 10, 1)} AS avg_aqi_after
FROM updates u LEFT JOIN latest l ON l.device_id = u.device_id AND t >= u - INTERVAL 24 HOURS AND t < u + INTERVAL 24 HOURS
GROUP BY ALL"""

SITE_AIR_INCIDENTS_SQL = f"""WITH {_PERIODS_SQL}, episodes AS ({UNHEALTHY_AIR_EPISODES_SQL}),
placed AS (SELECT site, e.*, coalesce(recovered_at, TIMESTAMP '9999-01-01') AS ended FROM episodes e JOIN periods p ON registered AND site IS NOT NULL
    AND p.device_id = e.device_id AND started_at >= valid_from AND (valid_to IS NULL OR started_at < valid_to)),
marked AS (SELECT *, coalesce(started_at > max(ended) OVER (PARTITION BY site ORDER BY started_at, ended DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS apart FROM placed),
numbered AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY site ORDER BY started_at, ended DESC ROWS UNBOUNDED PRECEDING) AS incident FROM marked)
SELECT site, min(started_at) AS started_at, nullif(max(ended), TIMESTAMP '9999-01-01') AS recovered_at, count(DISTINCT device_id) AS devices,
       count(*) AS episodes, max(peak_aqi) AS peak_aqi
FROM numbered GROUP BY site, incident"""
