"""The readings topic fanned out to the operational table and the hourly archive.

Two independent queries with their own checkpoints read the same topic.  The
table query keeps a ledger of (batch id, first id, accepted rows): a retried
batch reuses its recorded first id, so it reproduces the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import ingest as ig
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.session import checkpointed, path_exists
from sensorflow.sources import archive
from sensorflow.streaming.common import run

LEDGER_DDL = "batch_id bigint, start_id bigint, accepted bigint"
TABLE_DDL = "id bigint, device_id string, latitude double, longitude double, aqi int, temperature decimal(5,2), timestamp timestamp"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_DDL)
    return spark.read.schema(LEDGER_DDL).parquet(path)


def table_batch(spark: SparkSession, root: str, as_of: dt.datetime, first_id: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger = _ledger(spark, root)
        mine = ledger.filter(F.col("batch_id") == batch_id).collect()
        if mine:
            start = mine[0]["start_id"]
        else:
            prior = ledger.filter(F.col("batch_id") < batch_id).agg(F.max(F.struct("batch_id", "start_id", "accepted")).alias("l")).collect()[0]["l"]
            start = first_id if prior is None else prior["start_id"] + prior["accepted"]
        validated = checkpointed(ig.validate_messages(batch, as_of))
        contract = ig.contract_rows(validated)
        rows = ig.ingest_assign_ids(contract, start).select("id", *ig.READING_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{root}/table/batch_id={batch_id}")
        ig.reject_rows(validated).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        accepted = contract.filter(F.col("reject_reason").isNull()).count()
        spark.createDataFrame([(batch_id, start, accepted)], LEDGER_DDL).write.mode("overwrite").parquet(
            f"{root}/ledger/batch={batch_id}"
        )

    return handle


def archive_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        archive.write_hourly_archive(batch, f"{root}/archive").agg(F.sum("records")).collect()

    return handle


def stream_ingest_readings(
    messages: DataFrame,
    root: str,
    checkpoints: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    first_id: int = 1,
    continuous: bool = False,
):
    """Runs the table consumer and the archive consumer, each resumable from its own checkpoint."""
    spark = messages.sparkSession
    table = run(messages, table_batch(spark, root, as_of, first_id), f"{checkpoints}/table", continuous)
    archived = run(messages, archive_batch(root), f"{checkpoints}/archive", continuous)
    return table, archived


def read_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{TABLE_DDL}, batch_id bigint").parquet(f"{root}/table").select(
        "id", *ig.READING_COLUMNS
    )
