"""Continuous export of new silver rows, replacing a timed five-minute poll.

The checkpoint tracks which rows were read, so no row is missed.  Each micro-batch is one run of the
time-series store, committed as a whole; a batch retried after a failure replaces its own run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import export as ex
from sensorflow.streaming.common import run


def export_batch(root: str, size: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("event_timestamp is not null").select(*ex.WINDOW_COLUMNS)
        ex.store_in_parallel(rows, root, f"epoch-{batch_id}", size)

    return handle


def stream_export(
    silver_stream: DataFrame, root: str, checkpoint: str, size: int = ex.BATCH_SIZE, continuous: bool = False
):
    """Exports each micro-batch of new silver rows in write calls of at most ``size`` records."""
    return run(silver_stream, export_batch(root, size), checkpoint, continuous)


def read_exported(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records written over all micro-batches, flattened."""
    return ex.read_stored(spark, root).drop("batch").distinct()
