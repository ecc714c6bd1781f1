"""Time-series export jobs over the stored silver change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import export as ex
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.session import new_run_dir, use_utc
from sensorflow.sources.tables import CLEAN_EVENTS, read_table

BOUND_5M_SQL = "TIMESTAMPTZ '2026-03-30 23:55:00+00'"
WINDOW_SQL = f"""win AS (
    SELECT device_id, latitude, longitude, aqi, temperature, make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
           row_number() OVER (ORDER BY event_timestamp, device_id COLLATE "C" NULLS LAST, latitude NULLS LAST,
                              longitude NULLS LAST, aqi NULLS LAST, temperature NULLS LAST) AS rank
    FROM clean_events WHERE event_timestamp >= {BOUND_5M_SQL})"""
RECORD_COLUMNS_SQL = """device_id, CAST(epoch_us(event_timestamp) // 1000 AS VARCHAR) AS time_ms, latitude, longitude,
       CAST(aqi AS BIGINT) AS aqi, temperature"""


def _window(spark: SparkSession, folder: str, as_of: dt.datetime, minutes: float) -> DataFrame:
    use_utc(spark)
    return ex.export_window(read_table(spark, folder, CLEAN_EVENTS), as_of, minutes)


def export_window(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, minutes: float = 5) -> DataFrame:
    """Silver readings of the last five minutes, oldest first."""
    return _window(spark, folder, as_of, minutes)


EXPORT_WINDOW_SQL = f"""WITH {WINDOW_SQL}
SELECT * FROM win"""


def export_records(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One multi-measure record per exported reading, flattened."""
    use_utc(spark)
    return ex.export_records(ex.window_rows(read_table(spark, folder, CLEAN_EVENTS), as_of))


EXPORT_RECORDS_SQL = f"""WITH {WINDOW_SQL}
SELECT {RECORD_COLUMNS_SQL},
       CAST((latitude IS NOT NULL)::INT + (longitude IS NOT NULL)::INT + (aqi IS NOT NULL)::INT
            + (temperature IS NOT NULL)::INT AS INTEGER) AS n_measures
FROM win"""


def export_batches(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, size: int = 100) -> DataFrame:
    """The write calls of one export run, made in batch order: batch number and records per call, read back."""
    root = new_run_dir(spark, "timeseries")
    ex.store_batches(_window(spark, folder, as_of, 5), root, size)
    return ex.read_stored(spark, root).groupBy("batch").agg(F.count(F.lit(1)).alias("records"))


EXPORT_BATCHES_SQL = f"""WITH {WINDOW_SQL}
SELECT CAST((rank - 1) // 100 AS INTEGER) AS batch, count(*) AS records FROM win GROUP BY ALL"""


def export_summary(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Records written and write calls made by one export run."""
    use_utc(spark)
    return ex.export_summary(ex.window_rows(read_table(spark, folder, CLEAN_EVENTS), as_of))


EXPORT_SUMMARY_SQL = f"""WITH {WINDOW_SQL}
SELECT count(*) AS records_written, CAST(ceil(count(*) / 100) AS BIGINT) AS batches FROM win"""


def export_timeseries(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, writer=None, shards: int = 1
) -> DataFrame:
    """A whole export run: window, records, batched writes; returns the records as written, with their batch."""
    window = _window(spark, folder, as_of, 5)
    if writer is not None:
        sent = ex.write_batches(window, writer, ex.BATCH_SIZE, shards)
        return ex.flatten_records(sent.select("batch", ex.record_struct().alias("r")).select("r.*", "batch")).drop("n_measures")
    root = new_run_dir(spark, "timeseries")
    ex.store_batches(window, root, ex.BATCH_SIZE, shards)
    return ex.read_stored(spark, root).drop("n_measures")


EXPORT_TIMESERIES_SQL = f"""WITH {WINDOW_SQL}
SELECT {RECORD_COLUMNS_SQL}, CAST((rank - 1) // 100 AS INTEGER) AS batch FROM win"""


def export_poll_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The silver readings that a five-minute poll would miss or send more than once, with the number of times."""
    use_utc(spark)
    return ex.poll_faults(read_table(spark, folder, CLEAN_EVENTS))
