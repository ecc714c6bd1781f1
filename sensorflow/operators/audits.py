"""Operational audits over the landed records and the stored layers.

Each audit is one or two aggregates with map-side partial aggregation, so
redelivered copies and busy devices collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.json import json_int, json_long, json_string, parse_json_text
from sensorflow.functions.rounding import half_away_mean
from sensorflow.functions.times import epoch_millis_to_ts, floor_div, utc_date

LATE_LAG_SECONDS = 3600


def redelivery_report(raw: DataFrame) -> DataFrame:
    """Per topic partition: landed rows, distinct offsets, repeats and the most copies of one offset."""
    m = parse_json_text(F.col("record_metadata"))
    keyed = raw.select(json_int(m, "$.partition").alias("kafka_partition"), json_long(m, "$.offset").alias("kafka_offset"))
    per_offset = keyed.groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("copies"))
    per_part = per_offset.groupBy("kafka_partition").agg(
        F.sum("copies").alias("rows"),
        F.count("kafka_offset").alias("records"),
        F.max(F.when(F.col("kafka_offset").isNotNull(), F.col("copies"))).alias("max_copies"),
    )
    return per_part.select(
        "kafka_partition",
        F.col("rows").cast("bigint").alias("rows"),
        "records",
        (F.col("rows") - F.col("records")).cast("bigint").alias("repeats"),
        F.coalesce(F.col("max_copies"), F.lit(0)).cast("bigint").alias("max_copies"),
    )


def cdc_op_mix_daily(raw: DataFrame) -> DataFrame:
    """Change records per UTC capture day and op code, each (partition, offset) counted once."""
    c = parse_json_text(F.col("record_content"))
    m = parse_json_text(F.col("record_metadata"))
    rec = raw.select(
        json_int(m, "$.partition").alias("p"),
        json_long(m, "$.offset").alias("o"),
        utc_date(epoch_millis_to_ts(json_long(c, "$.ts_ms"))).alias("day"),
        json_string(c, "$.op").alias("op"),
    )
    records = rec.groupBy("p", "o", "day", "op").agg(F.lit(1).alias("_one"))
    return records.groupBy("day", "op").agg(F.count(F.lit(1)).alias("records"))


def ingest_lag_by_device(silver: DataFrame, late_after_s: int = LATE_LAG_SECONDS) -> DataFrame:
    """Per device: readings with a device time, mean and max broker lag in seconds, and late readings."""
    lag_us = F.unix_micros(F.col("kafka_ingest_at")) - F.unix_micros(F.col("event_timestamp"))
    rows = silver.filter(F.col("event_timestamp").isNotNull()).select("device_id", lag_us.alias("lag_us"))
    agg = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("lag_us").cast("decimal(38,0)")).cast("double").alias("_sum"),
        F.count("lag_us").alias("_n"),
        F.max("lag_us").alias("_max"),
        F.count_if(F.col("lag_us") > F.lit(late_after_s * 1_000_000)).alias("late_readings"),
    )
    return agg.select(
        "device_id",
        "readings",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n").cast("double") / F.lit(1e6)).alias("mean_lag_s"),
        (F.col("_max") / F.lit(1e6)).alias("max_lag_s"),
        "late_readings",
    )


def log_vs_current_counts(silver: DataFrame) -> DataFrame:
    """Per device and day, change-log readings against distinct reading ids, and the overcount."""
    per_id = silver.groupBy("device_id", "event_date", "event_id").agg(F.count("event_id").alias("n"))
    agg = per_id.groupBy("device_id", "event_date").agg(
        F.sum("n").cast("bigint").alias("log_readings"), F.count("event_id").alias("distinct_ids")
    )
    return agg.withColumn("overcount", F.col("log_readings") - F.col("distinct_ids"))


def device_day_severity_mix(silver: DataFrame) -> DataFrame:
    """Per device, day and stored AQI label, the number of readings."""
    return silver.groupBy("device_id", "event_date", "aqi_severity").agg(F.count(F.lit(1)).alias("readings"))


def daily_device_sketches(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of device ids per day (``event_date``, ``sketch``), for storing beside gold."""
    return silver.groupBy("event_date").agg(F.hll_sketch_agg(F.col("device_id"), lg_config_k).alias("sketch"))


def approx_active_devices(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per day from mergeable HLL sketches (about 0.8% error at the default size).

    Sketches keep small days in exact list mode, and per-day sketches can be
    stored and merged across days without rescanning readings.
    """
    per_day = daily_device_sketches(silver, lg_config_k)
    return per_day.select("event_date", F.hll_sketch_estimate(F.col("sketch")).alias("active_devices"))


def active_devices_between(sketches: DataFrame, first: object, last: object) -> DataFrame:
    """Estimated distinct devices over a date range, merged from stored daily sketches (no reading is rescanned)."""
    days = sketches.filter(F.col("event_date").between(F.lit(first), F.lit(last)))
    merged = days.agg(F.hll_union_agg(F.col("sketch")).alias("_u"))
    return merged.select(F.coalesce(F.hll_sketch_estimate(F.col("_u")), F.lit(0)).alias("active_devices"))


def gold_freshness_reconcile(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Groups missing from, extra in, or different in the stored gold compared with a recomputation."""
    measures = [
        "total_readings",
        "avg_aqi",
        "max_aqi",
        "min_aqi",
        "avg_temperature",
        "max_temperature",
        "min_temperature",
        "center_latitude",
        "center_longitude",
    ]
    s = stored.select("device_id", "event_date", F.struct(*measures).alias("m"), F.lit(True).alias("present"))
    c = computed.select("device_id", "event_date", F.struct(*measures).alias("m"), F.lit(True).alias("present"))
    s = s.select([F.col(x).alias(f"s_{x}") for x in s.columns])
    c = c.select([F.col(x).alias(f"c_{x}") for x in c.columns])
    cond = [s.s_device_id.eqNullSafe(c.c_device_id), s.s_event_date.eqNullSafe(c.c_event_date)]
    j = s.join(c, cond, "full_outer")
    status = (
        F.when(F.col("s_present").isNull(), F.lit("missing"))
        .when(F.col("c_present").isNull(), F.lit("extra"))
        .when(~F.col("s_m").eqNullSafe(F.col("c_m")), F.lit("different"))
    )
    out = j.select(
        F.coalesce("s_device_id", "c_device_id").alias("device_id"),
        F.when(F.col("s_present").isNotNull(), F.col("s_event_date")).otherwise(F.col("c_event_date")).alias("event_date"),
        status.alias("status"),
        F.col("s_m.total_readings").cast("bigint").alias("stored_readings"),
        F.col("c_m.total_readings").cast("bigint").alias("computed_readings"),
    )
    return out.filter(F.col("status").isNotNull())


def device_activity_daily(silver: DataFrame) -> DataFrame:
    """Per device and day: rows, distinct reading ids, first and last device time, and active clock hours."""
    return silver.groupBy("device_id", "event_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("event_id").alias("distinct_ids"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.count_distinct(floor_div(F.unix_micros(F.col("event_timestamp")), 3_600_000_000)).alias("active_hours"),
    )


# Broker-lag buckets: (upper bound in seconds, label), ascending; negative lags have their own label.
LAG_BUCKETS: tuple[tuple[int, str], ...] = ((60, "under 1 minute"), (3600, "under 1 hour"), (86400, "under 1 day"))
LAG_NEGATIVE, LAG_LONGEST = "device ahead of broker", "1 day or more"


def late_arrival_histogram(silver: DataFrame) -> DataFrame:
    """Readings per day of device time and broker-lag bucket, for tuning look-back windows."""
    lag = F.unix_micros(F.col("kafka_ingest_at")) - F.unix_micros(F.col("event_timestamp"))
    bucket = F.when(lag < 0, F.lit(LAG_NEGATIVE))
    for upper, label in LAG_BUCKETS:
        bucket = bucket.when(lag < F.lit(upper * 1_000_000), F.lit(label))
    bucket = bucket.otherwise(F.lit(LAG_LONGEST))
    timed = silver.filter(F.col("event_timestamp").isNotNull() & F.col("kafka_ingest_at").isNotNull())
    return timed.groupBy("event_date", bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("readings"))


SILENCE_SECONDS = 900
BUCKET_SECONDS = 60


def device_silences(silver: DataFrame, threshold_s: int = SILENCE_SECONDS, bucket_s: int = BUCKET_SECONDS) -> DataFrame:
    """Per device and day, the gaps between consecutive readings longer than ``threshold_s``.

    Readings are first collapsed to one row per device, day and ``bucket_s``
    bucket (first and last time, count) - an aggregate with partial
    aggregation, so a busy device costs no more than a bucket row per map
    task.  A gap longer than ``threshold_s >= bucket_s`` can only lie
    between the last reading of a bucket and the first of the next non-empty
    bucket, so a window over at most one day of buckets per device finds all
    of them exactly.
    """
    if threshold_s < bucket_s:
        raise ValueError("the threshold must be at least the bucket width")
    us = F.unix_micros(F.col("event_timestamp"))
    timed = silver.filter(F.col("event_timestamp").isNotNull()).select(
        "device_id", "event_date", us.alias("t"), floor_div(us, bucket_s * 1_000_000).alias("b")
    )
    buckets = timed.groupBy("device_id", "event_date", "b").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("device_id", "event_date").orderBy("b")
    gaps = buckets.withColumn("gap_us", F.col("first") - F.lag("last").over(w))
    long_gap = F.when(F.col("gap_us") > F.lit(threshold_s * 1_000_000), F.col("gap_us"))
    per_day = gaps.groupBy("device_id", "event_date").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count(long_gap).alias("silences"),
        (F.max(long_gap) / F.lit(1e6)).alias("longest_silence_s"),
    )
    return per_day


def hourly_aqi_profile(silver: DataFrame) -> DataFrame:
    """Per device and UTC hour of day over all days: readings, exact mean AQI (1 decimal) and peak AQI."""
    timed = silver.filter(F.col("event_timestamp").isNotNull())
    hour = F.pmod(floor_div(F.unix_micros(F.col("event_timestamp")), 3_600_000_000), F.lit(24)).cast("int")
    agg = timed.groupBy("device_id", hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("aqi").cast("bigint")).alias("_s"),
        F.count("aqi").alias("_n"),
        F.max("aqi").alias("max_aqi"),
    )
    return agg.select(
        "device_id", "hour_of_day", "readings", half_away_mean(F.col("_s"), F.col("_n"), 1, 1).alias("avg_aqi"), "max_aqi"
    )
