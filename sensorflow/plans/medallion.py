"""Materialization jobs: full rebuilds and date backfills of the stored silver and gold layers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import bronze as bz
from sensorflow.operators import gold as gd
from sensorflow.operators import silver as sv
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.plans.duckdb_sql import BRONZE_CTE, gold_select, silver_select
from sensorflow.plans.layers import AS_OF_SQL, GOLD_FROM_RAW_SQL
from sensorflow.session import checkpointed, new_run_dir, use_utc
from sensorflow.sources import layers as st
from sensorflow.sources.tables import CLEAN_EVENTS, DEVICE_DAY_STATS, RAW_EVENTS, read_table, table_path

DEFAULT_BACKFILL_DATES = (dt.date(2026, 3, 10), dt.date(2026, 3, 11))


def materialize(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    mode: str = "log",
    raw_path: str | None = None,
) -> DataFrame:
    """Bronze as a view, then silver and gold fully rebuilt, each in its own namespace; returns gold as stored.

    Silver is written once and gold is computed from the written silver, so
    the raw JSON is parsed once per rebuild.  With ``raw_path`` the bronze
    view is a catalog view ``raw.stg_iot_events`` over ``raw.raw_iot_events``;
    without it, a session view ``raw_stg_iot_events``.
    """
    st.register_namespaces(spark, root)
    bronze = bz.bronze_events(raw, with_after_image=(mode == "current"))
    if raw_path:
        st.publish_bronze_view(spark, raw_path)
    else:
        bronze.select(*bz.BRONZE_COLUMNS).createOrReplaceTempView(f"{st.RAW_NS}_{st.BRONZE_VIEW}")
    st.write_partitioned(sv.silver_events(bronze, as_of, mode), st.silver_path(root))
    silver = st.read_silver(spark, st.silver_path(root))
    st.write_partitioned(gd.gold_daily_device(silver, as_of), st.gold_path(root))
    st.register_table(spark, f"{st.CLEAN_NS}.{st.SILVER_TABLE}", st.silver_path(root), st.SILVER_DDL, True)
    st.register_table(spark, f"{st.ANALYTICS_NS}.{st.GOLD_TABLE}", st.gold_path(root), st.GOLD_DDL, True)
    return st.read_gold(spark, st.gold_path(root))


def materialize_layers(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, mode: str = "log", root: str | None = None
) -> DataFrame:
    """Full rebuild of the layers from the landed change records; returns the gold table read back.

    ``root`` is the folder of standing layers; without it they are built in a fresh one.
    """
    use_utc(spark)
    raw = read_table(spark, folder, RAW_EVENTS)
    return materialize(spark, raw, root or new_run_dir(spark, "layers"), as_of, mode, table_path(folder, RAW_EVENTS))


MATERIALIZE_LAYERS_SQL = GOLD_FROM_RAW_SQL


def backfill(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    dates: Sequence[dt.date] = DEFAULT_BACKFILL_DATES,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuilds silver and gold for ``dates`` only; other date partitions stay as they are.

    Silver rows of those dates are recomputed from raw and replace just their
    partitions; gold is recomputed from the pruned silver partitions.  A date
    without rows in raw is left empty.  Returns the rebuilt gold rows.
    """
    wanted = [F.lit(d) for d in dates]
    silver = sv.silver_events_log(bz.bronze_events(raw), as_of).filter(F.col("event_date").isin(wanted))
    st.replace_dates(silver, st.silver_path(root), dates)
    stored = st.read_silver(spark, st.silver_path(root)).filter(F.col("event_date").isin(wanted))
    st.replace_dates(gd.gold_daily_device(stored, as_of), st.gold_path(root), dates)
    for name, path in ((f"{st.CLEAN_NS}.{st.SILVER_TABLE}", st.silver_path(root)), (f"{st.ANALYTICS_NS}.{st.GOLD_TABLE}", st.gold_path(root))):
        st.register_new_dates(spark, name, path)
    return st.read_gold(spark, st.gold_path(root)).filter(F.col("event_date").isin(wanted))


def backfill_dates(
    spark: SparkSession,
    folder: str,
    dates: Sequence[dt.date] = DEFAULT_BACKFILL_DATES,
    as_of: dt.datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Rebuilds silver and gold for the chosen dates only and returns their gold rows.

    ``root`` is the folder of standing layers; without it the dates are built in a fresh one.
    """
    use_utc(spark)
    raw = read_table(spark, folder, RAW_EVENTS)
    return backfill(spark, raw, root or new_run_dir(spark, "backfill"), dates, as_of)


BACKFILL_DATES_SQL = f"""SELECT * FROM ({GOLD_FROM_RAW_SQL}) WHERE event_date IN (DATE '2026-03-10', DATE '2026-03-11')"""


def update_standing_layers(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newly landed changes appended to the stored silver, and only the daily statistics they touch refreshed.

    The given tables are copied once into a folder of standing layers, which the update then works on.
    """
    use_utc(spark)
    root = new_run_dir(spark, "standing")
    st.write_partitioned(read_table(spark, folder, CLEAN_EVENTS), st.silver_path(root))
    st.write_partitioned(read_table(spark, folder, DEVICE_DAY_STATS), st.gold_path(root))
    append_to_layers(spark, read_table(spark, folder, RAW_EVENTS), root, as_of)
    return st.read_gold(spark, st.gold_path(root))


def append_to_layers(spark: SparkSession, raw: DataFrame, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    """Appends the silver rows of ``raw`` to the layers at ``root`` and recomputes the device days that got any.

    Gold partitions of other dates are not rewritten, and other device days of the same dates keep their rows.
    """
    added = checkpointed(sv.silver_events_log(bz.bronze_events(raw), as_of))
    added.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(st.silver_path(root))
    touched = added.select(F.col("device_id").alias("_device"), F.col("event_date").alias("_date")).distinct()
    same = F.expr("device_id <=> _device and event_date <=> _date")
    on_touched_dates = st.on_dates([row["_date"] for row in touched.select("_date").distinct().collect()])
    gold = st.read_gold(spark, st.gold_path(root)).where(on_touched_dates)
    silver = st.read_silver(spark, st.silver_path(root)).where(on_touched_dates)
    recomputed = gd.gold_daily_device(silver.join(touched, same, "left_semi"), as_of)
    fresh = checkpointed(gold.join(touched, same, "left_anti").unionByName(recomputed))
    st.write_partitioned(fresh, st.gold_path(root), dynamic=True)


UPDATE_STANDING_LAYERS_SQL = f"""WITH {BRONZE_CTE},
added AS ({silver_select("bronze", AS_OF_SQL)}),
touched AS (SELECT DISTINCT device_id, event_date FROM added),
everything AS (SELECT event_id, device_id, latitude, longitude, aqi, temperature, event_date FROM clean_events
    UNION ALL SELECT event_id, device_id, latitude, longitude, aqi, temperature, event_date FROM added),
affected AS (SELECT * FROM everything e WHERE EXISTS (SELECT 1 FROM touched t
    WHERE t.device_id IS NOT DISTINCT FROM e.device_id AND t.event_date IS NOT DISTINCT FROM e.event_date))
SELECT * FROM ({gold_select("affected", AS_OF_SQL)})
UNION ALL
SELECT * REPLACE (make_timestamp(epoch_us(last_aggregated_at)) AS last_aggregated_at) FROM device_day_stats g
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.device_id IS NOT DISTINCT FROM g.device_id AND t.event_date IS NOT DISTINCT FROM g.event_date)"""
