"""The live migration: every row of the operational table reaches the warehouse once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import cdc
from sensorflow.plans import ingest, medallion, migration
from sensorflow.sources import warehouse
from sensorflow.sources.tables import READING_MESSAGES, SNAPSHOT_ROWS, read_table

AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)


def _migrated(spark, folder, before):
    """Migrates with the messages that ``before`` selects ingested ahead of the snapshot."""
    root = tempfile.mkdtemp(prefix="migration-")
    table, messages = f"{root}/iot_events", read_table(spark, folder, READING_MESSAGES)
    warehouse.create_readings_table(spark, table)
    warehouse.append_to_existing(spark, cdc.export_rows(read_table(spark, folder, SNAPSHOT_ROWS), 2), table)
    ingest.append_readings(spark, messages.where(before), table, f"{root}/earlier", AS_OF)
    gold = migration.migrate(spark, table, messages.where(~before), root, AS_OF)
    return root, gold, spark.read.parquet(table)


def test_moment_of_the_snapshot_does_not_matter(spark, data_root):
    folder = os.path.join(data_root, "odd")
    whole = migration.migrate_to_warehouse(spark, folder)
    root, gold, table = _migrated(spark, folder, F.col("offset") % 2 == 0)
    assert gold.exceptAll(whole).count() == 0 and whole.exceptAll(gold).count() == 0
    rows, rejected = table.count(), spark.read.parquet(f"{root}/quarantine").count() + spark.read.parquet(f"{root}/earlier").count()
    assert gold.agg(F.sum("total_readings")).first()[0] == rows == table.select("id").distinct().count()
    standing = cdc.export_rows(read_table(spark, folder, SNAPSHOT_ROWS), 2).count()
    assert rows + rejected == standing + read_table(spark, folder, READING_MESSAGES).count()


def test_migration_needs_an_existing_table(spark, data_root):
    messages = read_table(spark, os.path.join(data_root, "odd"), READING_MESSAGES)
    with pytest.raises(FileNotFoundError):
        migration.migrate(spark, tempfile.mkdtemp() + "/missing", messages, tempfile.mkdtemp())


def test_rebuild_in_place_keeps_the_catalog_tables(spark, data_root):
    root, name = tempfile.mkdtemp(prefix="standing-"), "analytics.daily_device_aggregates"
    created = []
    for folder in ("odd", "sf0.001"):
        gold = medallion.materialize_layers(spark, os.path.join(data_root, folder), AS_OF, root=root)
        published = spark.table(name).select(gold.columns)
        assert published.exceptAll(gold).count() == 0 and published.count() == gold.count()
        created.append(spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Created Time'").first()["data_type"])
    assert created[0] == created[1]
