"""Data-quality and audit jobs over the landed records and the stored layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorflow.functions.severity import AQI_LABELS
from sensorflow.operators import audits as au
from sensorflow.operators import bronze as bz
from sensorflow.operators import gold as gd
from sensorflow.operators import neighbours as nb
from sensorflow.operators import quality as qa
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.plans import duckdb_sql as q
from sensorflow.plans.layers import CLEAN_UTC
from sensorflow.session import use_utc
from sensorflow.sources.tables import CLEAN_EVENTS, DEVICE_DAY_STATS, RAW_EVENTS, read_table

_LABELS_SQL = ", ".join(f"'{x}'" for x in AQI_LABELS)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def check_not_null(spark: SparkSession, folder: str, column: str = "event_timestamp") -> DataFrame:
    """Stored silver rows without a parsed device time."""
    return qa.check_not_null(_t(spark, folder, CLEAN_EVENTS), column)


CHECK_NOT_NULL_SQL = f"""WITH {CLEAN_UTC}
SELECT * FROM clean WHERE event_timestamp IS NULL"""


def check_unique(spark: SparkSession, folder: str, column: str = "event_id") -> DataFrame:
    """Silver reading ids that occur more than once."""
    return qa.check_unique(_t(spark, folder, CLEAN_EVENTS), column)


CHECK_UNIQUE_SQL = """SELECT event_id, count(*) AS occurrences FROM clean_events
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""


def check_accepted_values(spark: SparkSession, folder: str, column: str = "aqi_severity") -> DataFrame:
    """Silver severity labels outside the six accepted ones, with counts."""
    return qa.check_accepted_values(_t(spark, folder, CLEAN_EVENTS), column, AQI_LABELS)


CHECK_ACCEPTED_VALUES_SQL = f"""SELECT aqi_severity AS value, count(*) AS occurrences FROM clean_events
WHERE aqi_severity IS NOT NULL AND aqi_severity NOT IN ({_LABELS_SQL}) GROUP BY aqi_severity"""


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The ten declared checks on bronze, silver and gold, one failure count each."""
    bronze = bz.bronze_events(_t(spark, folder, RAW_EVENTS))
    return qa.quality_suite(bronze, _t(spark, folder, CLEAN_EVENTS), _t(spark, folder, DEVICE_DAY_STATS))


QUALITY_SUITE_SQL = f"""WITH {q.BRONZE_CTE},
checks AS (
    SELECT 'bronze' AS layer, 'not_null' AS check_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM bronze
    UNION ALL SELECT 'bronze', 'not_null', 'device_id', count(*) FILTER (WHERE device_id IS NULL) FROM bronze
    UNION ALL SELECT 'silver', 'not_null', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM clean_events
    UNION ALL SELECT 'silver', 'not_null', 'device_id', count(*) FILTER (WHERE device_id IS NULL) FROM clean_events
    UNION ALL SELECT 'silver', 'not_null', 'event_timestamp', count(*) FILTER (WHERE event_timestamp IS NULL) FROM clean_events
    UNION ALL SELECT 'silver', 'unique', 'event_id', (SELECT count(*) FROM (SELECT event_id FROM clean_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
    UNION ALL SELECT 'silver', 'accepted_values', 'aqi_severity', count(DISTINCT aqi_severity) FILTER (WHERE aqi_severity NOT IN ({_LABELS_SQL})) FROM clean_events
    UNION ALL SELECT 'gold', 'not_null', 'device_id', count(*) FILTER (WHERE device_id IS NULL) FROM device_day_stats
    UNION ALL SELECT 'gold', 'not_null', 'event_date', count(*) FILTER (WHERE event_date IS NULL) FROM device_day_stats
    UNION ALL SELECT 'gold', 'not_null', 'total_readings', count(*) FILTER (WHERE total_readings IS NULL) FROM device_day_stats
)
SELECT layer, check_name, column_name, failures, failures = 0 AS passed FROM checks"""


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, landed rows against distinct records."""
    return au.redelivery_report(_t(spark, folder, RAW_EVENTS))


REDELIVERY_REPORT_SQL = f"""WITH {q.RAW_PARSED},
k AS (SELECT {q.jint('m', '$.partition')} AS kafka_partition, {q.jlong('m', '$.offset')} AS kafka_offset FROM raw_parsed),
per_offset AS (SELECT kafka_partition, kafka_offset, count(*) AS copies FROM k GROUP BY ALL)
SELECT kafka_partition, CAST(sum(copies) AS BIGINT) AS rows, count(kafka_offset) AS records,
       CAST(sum(copies) - count(kafka_offset) AS BIGINT) AS repeats,
       CAST(coalesce(max(copies) FILTER (WHERE kafka_offset IS NOT NULL), 0) AS BIGINT) AS max_copies
FROM per_offset GROUP BY kafka_partition"""


def cdc_op_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Change records per UTC capture day and op code, redeliveries counted once."""
    return au.cdc_op_mix_daily(_t(spark, folder, RAW_EVENTS))


CDC_OP_MIX_DAILY_SQL = f"""WITH {q.RAW_PARSED},
rec AS (SELECT {q.jint('m', '$.partition')} AS p, {q.jlong('m', '$.offset')} AS o,
               CAST({q.millis_ts(q.jlong('c', '$.ts_ms'))} AS DATE) AS day, {q.jtext('c', '$.op')} AS op FROM raw_parsed),
records AS (SELECT DISTINCT p, o, day, op FROM rec)
SELECT day, op, count(*) AS records FROM records GROUP BY day, op"""


def ingest_lag_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, how late readings reach the warehouse after their device time."""
    return au.ingest_lag_by_device(_t(spark, folder, CLEAN_EVENTS))


INGEST_LAG_BY_DEVICE_SQL = """WITH lag AS (
    SELECT device_id, epoch_us(kafka_ingest_at) - epoch_us(event_timestamp) AS lag_us
    FROM clean_events WHERE event_timestamp IS NOT NULL)
SELECT device_id, count(*) AS readings,
       CAST(CAST(sum(CAST(lag_us AS HUGEINT)) AS DOUBLE) / count(lag_us) / 1e6 AS DOUBLE) AS mean_lag_s,
       max(lag_us) / 1e6 AS max_lag_s,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late_readings
FROM lag GROUP BY device_id"""


def log_vs_current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day, how far change-log counts overstate distinct readings."""
    return au.log_vs_current_counts(_t(spark, folder, CLEAN_EVENTS))


LOG_VS_CURRENT_COUNTS_SQL = """SELECT device_id, event_date, count(event_id) AS log_readings,
       count(DISTINCT event_id) AS distinct_ids, count(event_id) - count(DISTINCT event_id) AS overcount
FROM clean_events GROUP BY device_id, event_date"""


def device_day_severity_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day, readings in each stored AQI label."""
    return au.device_day_severity_mix(_t(spark, folder, CLEAN_EVENTS))


DEVICE_DAY_SEVERITY_MIX_SQL = """SELECT device_id, event_date, aqi_severity, count(*) AS readings
FROM clean_events GROUP BY ALL"""


def approx_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting devices per day over the whole silver table."""
    return au.approx_active_devices(_t(spark, folder, CLEAN_EVENTS))


def gold_freshness_reconcile(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored daily summary compared with one recomputed from the stored silver."""
    computed = gd.gold_daily_device(_t(spark, folder, CLEAN_EVENTS), as_of)
    return au.gold_freshness_reconcile(_t(spark, folder, DEVICE_DAY_STATS), computed)


GOLD_FRESHNESS_RECONCILE_SQL = f"""WITH {CLEAN_UTC},
c AS ({q.gold_select('clean', None)}),
s AS (SELECT * EXCLUDE (last_aggregated_at) FROM device_day_stats),
j AS (SELECT s.device_id AS s_dev, s.event_date AS s_date, c.device_id AS c_dev, c.event_date AS c_date,
             s.total_readings AS stored_readings, c.total_readings AS computed_readings,
             (s.device_id IS NOT NULL) AS s_present, (c.device_id IS NOT NULL) AS c_present,
             (s.total_readings, s.avg_aqi, s.max_aqi, s.min_aqi, s.avg_temperature, s.max_temperature, s.min_temperature,
              s.center_latitude, s.center_longitude) IS NOT DISTINCT FROM
             (c.total_readings, c.avg_aqi, c.max_aqi, c.min_aqi, c.avg_temperature, c.max_temperature, c.min_temperature,
              c.center_latitude, c.center_longitude) AS same
      FROM s FULL OUTER JOIN c ON s.device_id IS NOT DISTINCT FROM c.device_id AND s.event_date IS NOT DISTINCT FROM c.event_date)
SELECT coalesce(s_dev, c_dev) AS device_id, CASE WHEN s_present THEN s_date ELSE c_date END AS event_date,
       CASE WHEN NOT s_present THEN 'missing' WHEN NOT c_present THEN 'extra' ELSE 'different' END AS status,
       stored_readings, computed_readings
FROM j WHERE NOT (s_present AND c_present AND same)"""


def device_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day of the stored silver: readings, distinct ids, first and last time, active hours."""
    return au.device_activity_daily(_t(spark, folder, CLEAN_EVENTS))


DEVICE_ACTIVITY_DAILY_SQL = """SELECT device_id, event_date, count(*) AS readings, count(DISTINCT event_id) AS distinct_ids,
       make_timestamp(epoch_us(min(event_timestamp))) AS first_seen, make_timestamp(epoch_us(max(event_timestamp))) AS last_seen,
       count(DISTINCT epoch_us(event_timestamp) // 3600000000) AS active_hours
FROM clean_events GROUP BY device_id, event_date"""


def late_arrival_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver readings per day and broker-lag bucket."""
    return au.late_arrival_histogram(_t(spark, folder, CLEAN_EVENTS))


LATE_ARRIVAL_HISTOGRAM_SQL = """WITH l AS (
    SELECT event_date, epoch_us(kafka_ingest_at) - epoch_us(event_timestamp) AS lag FROM clean_events
    WHERE event_timestamp IS NOT NULL AND kafka_ingest_at IS NOT NULL)
SELECT event_date, CASE WHEN lag < 0 THEN 'device ahead of broker' WHEN lag < 60000000 THEN 'under 1 minute'
           WHEN lag < 3600000000 THEN 'under 1 hour' WHEN lag < 86400000000 THEN 'under 1 day' ELSE '1 day or more' END AS lag_bucket,
       count(*) AS readings
FROM l GROUP BY ALL"""



def device_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day of the stored silver: readings, silences over 15 minutes and the longest one."""
    return au.device_silences(_t(spark, folder, CLEAN_EVENTS))


DEVICE_SILENCES_SQL = """WITH t AS (
    SELECT device_id, event_date, epoch_us(event_timestamp) AS t FROM clean_events WHERE event_timestamp IS NOT NULL),
g AS (SELECT device_id, event_date, t - lag(t) OVER (PARTITION BY device_id, event_date ORDER BY t) AS gap FROM t)
SELECT device_id, event_date, count(*) AS readings, count(*) FILTER (WHERE gap > 900000000) AS silences,
       max(gap) FILTER (WHERE gap > 900000000) / 1e6 AS longest_silence_s
FROM g GROUP BY device_id, event_date"""


def hourly_aqi_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC hour of day over the whole stored silver: readings, mean and peak AQI."""
    return au.hourly_aqi_profile(_t(spark, folder, CLEAN_EVENTS))


HOURLY_AQI_PROFILE_SQL = f"""SELECT device_id, CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       count(*) AS readings, {q.half_away('sum(CAST(aqi AS BIGINT))', 'count(aqi)', 10, 1)} AS avg_aqi, max(aqi) AS max_aqi
FROM clean_events WHERE event_timestamp IS NOT NULL GROUP BY ALL"""


def neighbour_check(spark: SparkSession, folder: str, k: int = nb.NEIGHBOURS) -> DataFrame:
    """Per device and day, how far its mean AQI is from the median of the five nearest devices, to find badly calibrated sensors."""
    return nb.neighbour_check(_t(spark, folder, DEVICE_DAY_STATS), k)


NEIGHBOUR_CHECK_SQL = """WITH days AS (
    SELECT device_id, event_date, avg_aqi, radians(center_latitude) AS la, radians(center_longitude) AS lo FROM device_day_stats
    WHERE event_date IS NOT NULL AND isfinite(avg_aqi) AND center_latitude BETWEEN -90 AND 90 AND center_longitude BETWEEN -180 AND 180),
pairs AS (
    SELECT a.device_id, a.event_date, a.avg_aqi, b.device_id AS other, CAST(b.avg_aqi AS DECIMAL(28,10)) AS aqi, round(2 * 6371000 * asin(least(1,
           sqrt(pow(sin((a.la - b.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((a.lo - b.lo) / 2), 2))))) AS metres
    FROM days a LEFT JOIN days b ON a.event_date = b.event_date AND a.device_id <> b.device_id),
near AS (SELECT *, row_number() OVER (PARTITION BY device_id, event_date ORDER BY metres, other) AS place FROM pairs)
SELECT device_id, event_date, avg_aqi, CAST(count(other) AS INTEGER) AS neighbours, max(metres) FILTER (WHERE other IS NOT NULL) / 1000 AS farthest_km,
       CAST(round(median(aqi), 2) AS DOUBLE) AS neighbour_aqi, CAST(round(CAST(avg_aqi AS DECIMAL(28,10)) - median(aqi), 2) AS DOUBLE) AS deviation
FROM near WHERE place <= 5 GROUP BY device_id, event_date, avg_aqi"""
