"""DuckDB SQL fragments for the independent checks of the jobs.

The fragments restate the pipeline's rules over the same tables in DuckDB:
typed JSON reads, device-time parsing, severity labels and exact rounded
means.  Timestamps come out as UTC ``TIMESTAMP`` values.
"""

from __future__ import annotations


def jtext(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


def jlong(doc: str, path: str) -> str:
    return f"try_cast(round(try_cast({jtext(doc, path)} AS DECIMAL(38,9)), 0) AS BIGINT)"


def jint(doc: str, path: str) -> str:
    return f"try_cast(round(try_cast({jtext(doc, path)} AS DECIMAL(38,9)), 0) AS INTEGER)"


def jdouble(doc: str, path: str) -> str:
    return f"try_cast({jtext(doc, path)} AS DOUBLE)"


def as_json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN ({text})::JSON END"


def utc(ts: str) -> str:
    """A TIMESTAMPTZ (or TIMESTAMP) value as a UTC ``TIMESTAMP``."""
    return f"make_timestamp(epoch_us({ts}))"


def millis_ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


def parse_time(t: str) -> str:
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?"
    micro = rf"regexp_replace({t}, '(\.[0-9]{{6}})[0-9]+', '\1')"
    zoned = f"CASE WHEN regexp_matches({micro}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {micro} ELSE {micro} || 'Z' END"
    n = f"try_cast({t} AS BIGINT)"
    return f"""(CASE
        WHEN regexp_full_match({t}, '[0-9]+') THEN
            CASE WHEN {n} < 31536000000 THEN make_timestamp({n} * 1000000)
                 WHEN {n} < 31536000000000 THEN make_timestamp({n} * 1000)
                 WHEN {n} < 31536000000000000 THEN make_timestamp({n})
                 ELSE make_timestamp({n} // 1000) END
        WHEN regexp_full_match({t}, '{iso}') THEN make_timestamp(epoch_us(try_cast({zoned} AS TIMESTAMPTZ)))
        END)"""


def aqi_label(a: str) -> str:
    return f"""(CASE WHEN {a} IS NULL THEN 'Unknown' WHEN {a} <= 50 THEN 'Good' WHEN {a} <= 100 THEN 'Moderate'
        WHEN {a} <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN {a} <= 200 THEN 'Unhealthy' ELSE 'Hazardous' END)"""


def temp_label(t: str) -> str:
    return f"(CASE WHEN {t} > 35.0 THEN 'Extreme Heat' WHEN {t} < 0.0 THEN 'Extreme Cold' ELSE 'Normal' END)"


def half_away(sum_expr: str, n_expr: str, mult: int, digits: int) -> str:
    """Exact mean of scaled integers, rounded half away from zero, as a double."""
    num = f"(CAST({sum_expr} AS HUGEINT) * {mult})"
    return f"""(CASE WHEN {n_expr} > 0 THEN
        sign({num}) * ((2 * abs({num}) + {n_expr}) // (2 * {n_expr})) / {10 ** digits}.0 END)"""


def scaled(col: str, scale: int) -> str:
    return f"CAST(round({col} * {scale}) AS BIGINT)" if scale != 1 else f"CAST({col} AS BIGINT)"


def ts_literal(iso: str) -> str:
    return f"TIMESTAMP '{iso}'"


RAW_PARSED = f"""raw_parsed AS (
    SELECT {as_json('record_content')} AS c, {as_json('record_metadata')} AS m FROM raw_iot_events)"""

BRONZE_SELECT = f"""SELECT
        coalesce({jlong('c', '$.after.id')}, {jlong('c', '$.before.id')}) AS event_id,
        coalesce({jtext('c', '$.after.device_id')}, {jtext('c', '$.before.device_id')}) AS device_id,
        coalesce({jdouble('c', '$.after.latitude')}, {jdouble('c', '$.before.latitude')}) AS latitude,
        coalesce({jdouble('c', '$.after.longitude')}, {jdouble('c', '$.before.longitude')}) AS longitude,
        coalesce({jint('c', '$.after.aqi')}, {jint('c', '$.before.aqi')}) AS aqi,
        coalesce({jdouble('c', '$.after.temperature')}, {jdouble('c', '$.before.temperature')}) AS temperature,
        coalesce({jtext('c', '$.after.timestamp')}, {jtext('c', '$.before.timestamp')}) AS event_timestamp_raw,
        {jtext('c', '$.op')} AS op_type,
        {jlong('c', '$.ts_ms')} AS cdc_timestamp_ms,
        {jint('m', '$.partition')} AS kafka_partition,
        {jlong('m', '$.offset')} AS kafka_offset,
        {jlong('m', '$.CreateTime')} AS kafka_ingest_timestamp_ms"""

BRONZE_CTE = f"""{RAW_PARSED},
bronze AS ({BRONZE_SELECT}
    FROM raw_parsed)"""


def silver_select(src: str, as_of_iso: str) -> str:
    return f"""SELECT event_id, device_id, latitude, longitude, aqi, temperature,
        {parse_time('event_timestamp_raw')} AS event_timestamp,
        CAST({parse_time('event_timestamp_raw')} AS DATE) AS event_date,
        {aqi_label('aqi')} AS aqi_severity,
        {temp_label('temperature')} AS temp_severity,
        op_type,
        {millis_ts('cdc_timestamp_ms')} AS cdc_processed_at,
        {millis_ts('kafka_ingest_timestamp_ms')} AS kafka_ingest_at,
        {ts_literal(as_of_iso)} AS dbt_processed_at
    FROM {src}
    WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND (op_type IS NULL OR op_type <> 'd')"""


def gold_select(src: str, as_of_iso: str | None) -> str:
    stamp = f", {ts_literal(as_of_iso)} AS last_aggregated_at" if as_of_iso else ""
    return f"""SELECT device_id, event_date,
        count(event_id) AS total_readings,
        {half_away(f"sum({scaled('aqi', 1)})", 'count(aqi)', 10, 1)} AS avg_aqi,
        max(aqi) AS max_aqi, min(aqi) AS min_aqi,
        {half_away(f"sum({scaled('temperature', 100)})", 'count(temperature)', 1, 2)} AS avg_temperature,
        max(temperature) AS max_temperature, min(temperature) AS min_temperature,
        {half_away(f"sum({scaled('latitude', 1000000)})", 'count(latitude)', 1, 6)} AS center_latitude,
        {half_away(f"sum({scaled('longitude', 1000000)})", 'count(longitude)', 1, 6)} AS center_longitude{stamp}
    FROM {src}
    GROUP BY device_id, event_date"""
