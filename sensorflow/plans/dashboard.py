"""Dashboard jobs over the stored silver change log and daily summary."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import serving as sg
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.session import checkpointed, use_utc
from sensorflow.sources.tables import CLEAN_EVENTS, DEVICE_DAY_STATS, read_table

BOUND_24H_SQL = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"

FEED_SQL = f"""feed AS (
    SELECT event_id, device_id, latitude, longitude, aqi, temperature,
           make_timestamp(epoch_us(event_timestamp)) AS event_timestamp, event_date, aqi_severity,
           make_timestamp(epoch_us(cdc_processed_at)) AS cdc_processed_at,
           make_timestamp(epoch_us(kafka_ingest_at)) AS kafka_ingest_at
    FROM clean_events WHERE event_timestamp >= {BOUND_24H_SQL})"""


NEWEST_FIRST_SQL = (
    "event_timestamp DESC, event_id DESC NULLS LAST, cdc_processed_at DESC NULLS LAST, kafka_ingest_at DESC NULLS LAST, "
    'device_id COLLATE "C" ASC NULLS LAST, aqi ASC NULLS LAST, temperature ASC NULLS LAST, latitude ASC NULLS LAST, '
    'longitude ASC NULLS LAST, aqi_severity COLLATE "C" ASC NULLS LAST'
)


def _feed(spark: SparkSession, folder: str, as_of: dt.datetime, hours: float) -> DataFrame:
    use_utc(spark)
    return sg.recent_feed(read_table(spark, folder, CLEAN_EVENTS), as_of, hours)


def recent_readings(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """The 24-hour feed, newest first, with its rank."""
    use_utc(spark)
    return sg.recent_readings(read_table(spark, folder, CLEAN_EVENTS), as_of, hours)


RECENT_READINGS_SQL = f"""WITH {FEED_SQL}
SELECT * EXCLUDE (cdc_processed_at, kafka_ingest_at), row_number() OVER (ORDER BY {NEWEST_FIRST_SQL}) AS rank FROM feed"""


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily summary, newest date first (NULL first), then device, with rank."""
    use_utc(spark)
    return sg.daily_report(read_table(spark, folder, DEVICE_DAY_STATS))


DAILY_REPORT_SQL = """SELECT * EXCLUDE (last_aggregated_at),
    row_number() OVER (ORDER BY event_date DESC NULLS FIRST, device_id COLLATE "C" ASC) AS rank
FROM device_day_stats"""


def kpi_active_devices(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct devices reporting in the last 24 hours."""
    return sg.kpi_active_devices(_feed(spark, folder, as_of, 24))


KPI_ACTIVE_DEVICES_SQL = f"""WITH {FEED_SQL}
SELECT count(DISTINCT device_id) AS active_devices FROM feed"""

_AVG_EVEN_SQL = """CASE WHEN count(aqi) > 0 THEN round_even(CAST(sum(aqi) AS DECIMAL(38,0)) / count(aqi), 1) END"""


def kpi_avg_aqi(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mean AQI of the last 24 hours, half to even."""
    return sg.kpi_avg_aqi(_feed(spark, folder, as_of, 24))


KPI_AVG_AQI_SQL = f"""WITH {FEED_SQL}
SELECT CAST({_AVG_EVEN_SQL} AS DOUBLE) AS avg_aqi FROM feed"""


def kpi_peak_aqi(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Highest AQI of the last 24 hours and its device."""
    return sg.kpi_peak_aqi(_feed(spark, folder, as_of, 24))


_PEAK_SQL = """(SELECT aqi AS peak_aqi, device_id AS peak_device FROM feed WHERE aqi IS NOT NULL
    ORDER BY aqi DESC, event_timestamp DESC, event_id DESC NULLS LAST, device_id COLLATE "C" ASC LIMIT 1)"""

KPI_PEAK_AQI_SQL = f"""WITH {FEED_SQL}, peak AS {_PEAK_SQL}
SELECT p.peak_aqi, p.peak_device FROM (SELECT 1 AS one) o LEFT JOIN peak p ON true"""


def kpi_event_count(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Readings in the last 24 hours."""
    return sg.kpi_event_count(_feed(spark, folder, as_of, 24))


KPI_EVENT_COUNT_SQL = f"""WITH {FEED_SQL}
SELECT count(*) AS event_count FROM feed"""


def dashboard_kpis(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All four cards in one row, from one pass over the feed."""
    return sg.dashboard_kpis(_feed(spark, folder, as_of, 24))


DASHBOARD_KPIS_SQL = f"""WITH {FEED_SQL}, peak AS {_PEAK_SQL},
agg AS (SELECT count(DISTINCT device_id) AS active_devices, CAST({_AVG_EVEN_SQL} AS DOUBLE) AS avg_aqi,
               count(*) AS event_count FROM feed)
SELECT a.active_devices, a.avg_aqi, p.peak_aqi, p.peak_device, a.event_count FROM agg a LEFT JOIN peak p ON true"""


def latest_per_device(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per device, the newest known value of each column over the last 24 hours."""
    return sg.latest_per_device(_feed(spark, folder, as_of, 24))


def _latest(col: str) -> str:
    return (
        f"arg_max({col}, struct_pack(t := event_timestamp, i := coalesce(event_id, -9223372036854775808), "
        f"c := coalesce(cdc_processed_at, TIMESTAMP '0001-01-01'), k := coalesce(kafka_ingest_at, TIMESTAMP '0001-01-01'))) "
        f"FILTER (WHERE {col} IS NOT NULL) AS {col}"
    )


LATEST_PER_DEVICE_SQL = f"""WITH {FEED_SQL}
SELECT {_latest('event_id')}, device_id, {_latest('latitude')}, {_latest('longitude')}, {_latest('aqi')},
       {_latest('temperature')}, {_latest('event_timestamp')}, {_latest('event_date')}, {_latest('aqi_severity')}
FROM feed GROUP BY device_id"""


def device_positions(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each device's newest known position, for the map."""
    return sg.device_positions(_feed(spark, folder, as_of, 24))


DEVICE_POSITIONS_SQL = f"""WITH {FEED_SQL}
SELECT device_id, {_latest('latitude')}, {_latest('longitude')} FROM feed GROUP BY device_id"""


def top_devices(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, n: int | None = None) -> DataFrame:
    """All devices ranked by their highest AQI of the last 24 hours."""
    return sg.top_devices(_feed(spark, folder, as_of, 24), n)


TOP_DEVICES_SQL = f"""WITH {FEED_SQL}
SELECT device_id, max(aqi) AS max_aqi,
       row_number() OVER (ORDER BY max(aqi) DESC NULLS LAST, device_id COLLATE "C" ASC) AS rank
FROM feed GROUP BY device_id"""


def aqi_trend(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The per-device AQI series of the last 24 hours."""
    return sg.aqi_trend(_feed(spark, folder, as_of, 24))


AQI_TREND_SQL = f"""WITH {FEED_SQL}
SELECT device_id, event_timestamp, aqi FROM feed ORDER BY device_id, event_timestamp"""


def latest_events(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The ten newest readings of the last 24 hours."""
    return sg.latest_events(_feed(spark, folder, as_of, 24), n)


LATEST_EVENTS_SQL = f"""WITH {FEED_SQL}
SELECT device_id, aqi, temperature, aqi_severity, event_timestamp, rank FROM (
    SELECT *, row_number() OVER (ORDER BY {NEWEST_FIRST_SQL}) AS rank FROM feed)
WHERE rank <= 10"""


def dashboard_refresh(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One full refresh: every panel computed from one materialized 24-hour feed.

    The feed is filtered from silver once and checkpointed to the shared
    folder; the panels then read it instead of rescanning silver.  Returns the
    panels' contents: each row as JSON, with the name of its panel.
    """
    use_utc(spark)
    feed = checkpointed(_feed(spark, folder, as_of, 24))
    gold = read_table(spark, folder, DEVICE_DAY_STATS)
    panels = {
        "recent_readings": feed,
        "daily_report": sg.daily_report(gold),
        "kpis": sg.dashboard_kpis(feed),
        "device_positions": sg.device_positions(feed),
        "top_devices": sg.top_devices(feed),
        "aqi_trend": sg.aqi_trend(feed),
        "latest_events": sg.latest_events(feed),
    }
    shown = [df.select(F.lit(name).alias("panel"), F.to_json(F.struct("*")).alias("content")) for name, df in panels.items()]
    return reduce(DataFrame.unionAll, shown)
