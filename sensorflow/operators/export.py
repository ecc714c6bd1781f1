"""Time-series export: window selection, multi-measure records and batched writes.

Each silver reading becomes one ``MULTI`` record named ``telemetry`` with the
device as its dimension, latitude, longitude, temperature (``DOUBLE``) and AQI
(``BIGINT``) as measures, and its true epoch milliseconds as time.  NULL
measures are left out rather than sent as text.  Records are built on the
JVM side; the writer callback only receives finished JSON records.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.times import floor_div
from sensorflow.operators.ranking import global_rank
from sensorflow.operators.serving import since
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.session import arrow_filesystem, checkpointed, new_run_dir, ship_package
from sensorflow.sources.timeseries import committed_folders, write_calls

BATCH_SIZE = 100
MEASURE_NAME = "telemetry"
WINDOW_COLUMNS = ("device_id", "latitude", "longitude", "aqi", "temperature", "event_timestamp")
# Measures: (name, column, value type)
MEASURES: tuple[tuple[str, str, str], ...] = (
    ("latitude", "latitude", "DOUBLE"),
    ("longitude", "longitude", "DOUBLE"),
    ("temperature", "temperature", "DOUBLE"),
    ("aqi", "aqi", "BIGINT"),
)
POLL_MINUTES = 5


def export_window(
    silver: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, minutes: float = 5, prune_dates: bool = False
) -> DataFrame:
    """Readings at or after ``as_of - minutes`` (no upper bound), oldest first, with ``rank``.

    ``prune_dates`` adds the implied date bound for date-partitioned silver (see ``serving.since``).
    """
    return global_rank(window_rows(silver, as_of, minutes, prune_dates), oldest_first())


def window_rows(
    silver: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, minutes: float = 5, prune_dates: bool = False
) -> DataFrame:
    """The readings of :func:`export_window` in no order, without a sort."""
    return since(silver, as_of, dt.timedelta(minutes=minutes), prune_dates).select(*WINDOW_COLUMNS)


def oldest_first() -> list[Column]:
    """Oldest first; rows at the same time are settled by their other columns, so only copies tie."""
    return [F.col("event_timestamp").asc(), *[F.col(c).asc_nulls_last() for c in WINDOW_COLUMNS[:-1]]]


def time_ms(ts: Column) -> Column:
    """Epoch milliseconds of an instant as text (truncated)."""
    return F.unix_millis(ts).cast("string")


def record_struct() -> Column:
    """The nested time-series record of one reading."""
    measures = F.array(
        *[
            F.struct(F.lit(name).alias("Name"), F.col(col).cast("bigint" if kind == "BIGINT" else "double").cast("string").alias("Value"), F.lit(kind).alias("Type"))
            for name, col, kind in MEASURES
        ]
    )
    return F.struct(
        F.array(F.struct(F.lit("device_id").alias("Name"), F.col("device_id").alias("Value"))).alias("Dimensions"),
        F.lit(MEASURE_NAME).alias("MeasureName"),
        F.filter(measures, lambda m: m["Value"].isNotNull()).alias("MeasureValues"),
        F.lit("MULTI").alias("MeasureValueType"),
        time_ms(F.col("event_timestamp")).alias("Time"),
        F.lit("MILLISECONDS").alias("TimeUnit"),
    )


def export_records(window: DataFrame) -> DataFrame:
    """Flattened records: device, time text, the four measures as numbers (NULL where left out), measure count."""
    return window.select(
        "device_id",
        time_ms(F.col("event_timestamp")).alias("time_ms"),
        "latitude",
        "longitude",
        F.col("aqi").cast("bigint").alias("aqi"),
        "temperature",
        (
            F.col("latitude").isNotNull().cast("int")
            + F.col("longitude").isNotNull().cast("int")
            + F.col("aqi").isNotNull().cast("int")
            + F.col("temperature").isNotNull().cast("int")
        ).alias("n_measures"),
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flat columns from nested records (``Dimensions``, ``MeasureValues``, ``Time``)."""
    def measure(name: str, kind: str) -> Column:
        hit = F.filter(F.col("MeasureValues"), lambda m: m["Name"] == F.lit(name))
        return F.try_element_at(hit, F.lit(1))["Value"].cast(kind)

    extra = [F.col("batch")] if "batch" in records.columns else []
    return records.select(
        F.try_element_at(F.col("Dimensions"), F.lit(1))["Value"].alias("device_id"),
        F.col("Time").alias("time_ms"),
        measure("latitude", "double").alias("latitude"),
        measure("longitude", "double").alias("longitude"),
        measure("aqi", "bigint").alias("aqi"),
        measure("temperature", "double").alias("temperature"),
        F.size("MeasureValues").alias("n_measures"),
        *extra,
    )


def export_batches(window: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Write calls of at most ``size`` records in rank order: batch number and record count."""
    batch = floor_div(F.col("rank") - 1, size).cast("int")
    return window.groupBy(batch.alias("batch")).agg(F.count(F.lit(1)).alias("records"))


def export_summary(window: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Records written and write calls made; an empty window gives 0 and 0."""
    n = window.agg(F.count(F.lit(1)).alias("records_written"))
    return n.select("records_written", F.ceil(F.col("records_written") / F.lit(size)).cast("bigint").alias("batches"))


def _until_failure(send: Callable[[Iterable], None], marker: str) -> Callable[[Iterable], None]:
    """Runs ``send`` in each task unless a write call has failed before; the first failure leaves ``marker``.

    Spark runs a failed task again.  The marker stops that attempt, and tasks
    that start later, before they send anything.
    """

    def run(rows: Iterable) -> None:
        filesystem, path = arrow_filesystem(marker)
        if filesystem.get_file_info(path).is_file:
            raise RuntimeError("an earlier write call of this export failed")
        try:
            send(rows)
        except Exception:
            filesystem.create_dir(os.path.dirname(path), recursive=True)
            filesystem.open_output_stream(path).close()
            raise

    return run


def _send(writer: Callable[[int, int, list[str]], None]):
    def run(rows: Iterable) -> None:
        shard = batch = None
        buf: list[str] = []
        for row in rows:
            if buf and (row["shard"] != shard or row["batch"] != batch):
                writer(shard, batch, buf)
                buf = []
            shard, batch = row["shard"], row["batch"]
            buf.append(row["record"])
        if buf:
            writer(shard, batch, buf)

    return run


def planned_calls(window: DataFrame, size: int = BATCH_SIZE, shards: int = 1) -> DataFrame:
    """The window's records with their write call: ``shard``, ``batch`` and the position ``_r`` in the shard.

    With one shard (the default) the calls follow the whole window's rank order; more shards split devices by hash, each
    shard still in time order.
    """
    if shards == 1:
        ranked = window.withColumn("shard", F.lit(0)).withColumn("_r", F.col("rank"))
    else:
        shard = F.pmod(F.xxhash64(F.col("device_id")), F.lit(shards)).cast("int")
        w = Window.partitionBy("shard").orderBy(F.col("rank"))
        ranked = window.withColumn("shard", shard).withColumn("_r", F.row_number().over(w))
    batch = floor_div(F.col("_r") - 1, size).cast("int")
    return ranked.withColumn("batch", batch).withColumn("record", F.to_json(record_struct()))


def _in_order(planned: DataFrame, shards: int) -> DataFrame:
    """One partition for each shard, its calls in order."""
    return planned.select("shard", "batch", "_r", "record").repartition(shards, "shard").sortWithinPartitions("shard", "_r")


def store_batches(window: DataFrame, path: str, size: int = BATCH_SIZE, shards: int = 1) -> None:
    """Writes the window's calls to the time-series store at ``path``; they appear there once all have been written."""
    write_calls(_in_order(planned_calls(window, size, shards), shards), path)


def store_in_parallel(rows: DataFrame, path: str, run: str, size: int = BATCH_SIZE) -> None:
    """Writes the records of every partition in calls of at most ``size``, in no global order and without a shuffle.

    A repeated ``run`` replaces what it stored before.
    """
    records = rows.select(F.to_json(record_struct()).alias("record"), F.monotonically_increasing_id().alias("at"))
    shard, position = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    write_calls(records.select(shard.cast("int").alias("shard"), floor_div(position, size).cast("int").alias("batch"), "record"), path, run)


def write_batches(
    window: DataFrame, writer: Callable[[int, int, list[str]], None], size: int = BATCH_SIZE, shards: int = 1
) -> DataFrame:
    """Sends the window's records to a store's own client, ``writer``, which can't take calls back.

    So the first failed call aborts the run: no task that starts after it, a retry included, sends anything.
    Returns the records with their shard and batch, as sent.
    """
    ship_package(window.sparkSession)
    planned = checkpointed(planned_calls(window, size, shards))
    marker = f"{new_run_dir(window.sparkSession, 'export-run')}/failed"
    _in_order(planned, shards).foreachPartition(_until_failure(_send(writer), marker))
    return planned.drop("_r")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The records of all committed runs in the time-series store at ``path``, flattened, with their batch."""
    schema = (
        "Dimensions array<struct<Name:string,Value:string>>, MeasureName string, "
        "MeasureValues array<struct<Name:string,Value:string,Type:string>>, MeasureValueType string, Time string, TimeUnit string"
    )
    folders = committed_folders(spark, path)
    if folders:
        raw = spark.read.schema(schema).option("recursiveFileLookup", True).json(folders)
    else:  # an empty window writes nothing
        raw = spark.createDataFrame([], schema)
    file = F.col("_metadata.file_path") if folders else F.lit("")
    batch = F.regexp_extract(file, r"batch-([0-9]+)\.json$", 1).try_cast("int")
    return flatten_records(raw.withColumn("batch", batch))


def _sends(poll_minutes: int, arrival_col: str) -> Column:
    p = poll_minutes * 60 * 1_000_000
    ts = F.unix_micros(F.col("event_timestamp"))
    arrival = F.coalesce(F.unix_micros(F.col(arrival_col)), ts)
    first_tick = -floor_div(-arrival, p)
    last_tick = floor_div(ts + F.lit(p), p)
    return F.when(ts.isNull(), F.lit(0)).otherwise(F.greatest(last_tick - first_tick + 1, F.lit(0))).cast("bigint")


def poll_faults(silver: DataFrame, poll_minutes: int = POLL_MINUTES, arrival_col: str = "kafka_ingest_at") -> DataFrame:
    """The silver rows that a timed poll never sends (``sends`` is 0) or sends repeatedly; see :func:`poll_coverage`."""
    return silver.withColumn("sends", _sends(poll_minutes, arrival_col)).where("sends != 1")


def poll_coverage(silver: DataFrame, poll_minutes: int = POLL_MINUTES, arrival_col: str = "kafka_ingest_at") -> DataFrame:
    """How a timed poll (every ``poll_minutes``, selecting the last ``poll_minutes`` of device time) covers silver.

    A reading is visible from ``arrival_col`` (its broker arrival by default;
    the silver build time is the other choice); a poll at tick ``t`` sends
    it when it has arrived and ``event_timestamp >= t - poll_minutes``.  So it
    is sent once per tick in ``[arrival, event_timestamp + poll_minutes]``:
    zero ticks means missed, more than one means sent repeatedly.  One row per
    day of device time.
    """
    per_row = silver.select("event_date", _sends(poll_minutes, arrival_col).alias("sends"))
    return per_row.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("sends") == 0).alias("missed"),
        F.count_if(F.col("sends") == 1).alias("sent_once"),
        F.count_if(F.col("sends") > 1).alias("sent_repeatedly"),
        F.sum(F.greatest(F.col("sends") - 1, F.lit(0))).cast("bigint").alias("extra_sends"),
    )
