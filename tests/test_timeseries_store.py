"""What tasks of an export leave behind when they fail or run twice is never seen; the records are made up."""

import datetime as dt

import pytest
from pyspark.sql import Row

from sensorflow.operators import export as ex
from sensorflow.sources import timeseries as ts

WINDOW = "device_id string, latitude double, longitude double, aqi int, temperature double, event_timestamp timestamp, rank long"


def _window(spark, device, n):
    return spark.createDataFrame([(device, 1.0, 2.0, k, None, dt.datetime(2026, 3, 31, 0, 0, k % 60), k + 1) for k in range(n)], WINDOW)


def _stored(spark, path):
    return sorted((row["device_id"], row["aqi"], row["batch"]) for row in ex.read_stored(spark, path).collect())


def test_only_the_attempt_that_was_committed_is_seen(spark, tmp_path):
    path = str(tmp_path)
    records = [row["record"] for row in ex.planned_calls(_window(spark, "d", 5), 2).orderBy("_r").collect()]
    rows = [Row(shard=0, batch=k // 2, record=record) for k, record in enumerate(records)]

    def killed():
        yield from rows[:3]
        raise RuntimeError("executor lost")

    writer = ts.CallWriter(path, "run")
    with pytest.raises(RuntimeError):
        writer.write(killed())
    late = writer.write(iter(rows))  # a second copy of the task that nobody waits for
    assert late.folder and ex.read_stored(spark, path).count() == 0
    writer.commit([writer.write(iter(rows)), writer.write(iter([])), None])
    assert _stored(spark, path) == [("d", k, k // 2) for k in range(5)]


def test_runs_add_up_and_a_repeated_run_replaces_itself(spark, tmp_path):
    path = str(tmp_path / "store")
    ex.store_batches(_window(spark, "a", 3), path, 2)
    for n in (250, 4):
        ex.store_in_parallel(_window(spark, "b", n).coalesce(1), path, "epoch-0", 100)
    assert _stored(spark, path) == [("a", 0, 0), ("a", 1, 0), ("a", 2, 1), *(("b", k, 0) for k in range(4))]


def test_a_failed_run_leaves_nothing_visible(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = _window(spark, "a", 100).repartition(4).selectExpr("0 shard", "0 batch", "if(rank = 50, raise_error('broken'), 'x') record")
    with pytest.raises(Exception, match="broken"):
        ts.write_calls(rows, path)
    assert ts.committed_folders(spark, path) == []
