"""The operational-table sinks: appends never create the table."""

import datetime as dt
import decimal
import os
import tempfile
import uuid

import pytest

from sensorflow.sources.warehouse import READINGS_SCHEMA, append_jdbc, append_to_existing, create_readings_table

ROWS = [(1, "dev_a", 51.5, 0.1, 40, decimal.Decimal("21.50"), dt.datetime(2026, 3, 30, 12))]


def test_parquet_table_append_requires_existing_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="readings-"), "iot_events")
    rows = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    with pytest.raises(FileNotFoundError):
        append_to_existing(spark, rows, path)
    create_readings_table(spark, path)
    append_to_existing(spark, rows, path)
    append_to_existing(spark, rows, path)
    assert spark.read.parquet(path).count() == 2


def test_jdbc_append_into_embedded_database(spark):
    url = f"jdbc:derby:memory:readings_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    with pytest.raises(Exception):
        append_jdbc(rows, url, "IOT_EVENTS", props)
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    conn = jvm.java.sql.DriverManager.getConnection(url)
    conn.createStatement().execute(
        "CREATE TABLE IOT_EVENTS (ID BIGINT, DEVICE_ID VARCHAR(50), LATITUDE DOUBLE, LONGITUDE DOUBLE, "
        "AQI INT, TEMPERATURE DECIMAL(5,2), \"TIMESTAMP\" TIMESTAMP)"
    )
    append_jdbc(rows, url, "IOT_EVENTS", props)
    back = spark.read.jdbc(url, "IOT_EVENTS", properties=props).collect()
    conn.close()
    assert len(back) == 1 and back[0]["DEVICE_ID"] == "dev_a"
