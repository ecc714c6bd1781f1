"""The operational readings table: created once, then only appended to.

The table has no key and does no upsert, like plain inserts into a
relational table.  Appends never create the table, so a missing table fails
the job instead of silently starting a new one.  ``append_jdbc`` does the
same against a database table over JDBC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import path_exists

READINGS_SCHEMA = (
    "id bigint, device_id string, latitude double, longitude double, aqi int, temperature decimal(5,2), timestamp timestamp"
)


def create_readings_table(spark: SparkSession, path: str) -> None:
    """Creates an empty readings table (the one-time setup step)."""
    spark.createDataFrame([], READINGS_SCHEMA).write.mode("errorifexists").parquet(path)


def append_to_existing(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Appends rows to an existing table; raises if the table was never created."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"readings table {path} does not exist; create it first")
    rows.select("id", "device_id", "latitude", "longitude", "aqi", "temperature", "timestamp").write.mode("append").parquet(path)


def last_id(spark: SparkSession, path: str) -> int:
    """The highest id of an existing table, or 0 if it is empty."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"readings table {path} does not exist; create it first")
    return spark.read.parquet(path).agg(F.max("id")).first()[0] or 0


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None, writers: int = 2) -> None:
    """Plain inserts into an existing database table with ``writers`` parallel connections."""
    spark = rows.sparkSession
    props = dict(properties or {})
    spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=props).schema
    rows.repartition(writers).write.mode("append").option("numPartitions", writers).jdbc(url, table, properties=props)
