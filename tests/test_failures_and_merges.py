"""Exports that fail, standing layers that change, and state that only grows by its batches (rows made up)."""

import datetime as dt

import pytest

from sensorflow.operators import export as ex
from sensorflow.operators.cdc import change_envelopes, land_changes
from sensorflow.sources.topics import publish, read_topic
from sensorflow.streaming.upsert import CurrentStateTable
from tests.builders import change, raw_df, reading

DAYS = [dt.date(2026, 3, 10), dt.date(2026, 3, 11)]


def _raw(spark, *days):
    return raw_df(spark, [change("c", reading(k, ts=f"{day}T10:00:00Z"), offset=k) for k, day in enumerate(days)])


def test_no_call_follows_a_failed_one(spark, tmp_path):
    calls = str(tmp_path / "calls")
    rows = spark.range(400, numPartitions=1).selectExpr(
        "'d' device_id", "1d latitude", "2d longitude", "3 aqi", "4d temperature", "timestamp'2026-03-31' event_timestamp", "id + 1 rank"
    )

    def failing(shard, batch, records):
        with open(calls, "a") as out:
            out.write(f"{batch}\n")
        if batch == 1:
            raise RuntimeError("store unavailable")

    with pytest.raises(Exception, match="store unavailable"):
        ex.write_batches(rows, failing)
    with open(calls) as made:
        assert made.read().split() == ["0", "1"]


def test_a_stopped_export_stays_stopped(spark, tmp_path):
    marker = tmp_path / "run" / "failed"
    sent = []

    def send(rows):
        sent.append(list(rows))
        raise RuntimeError("store unavailable")

    for message in ("store unavailable", "an earlier write call"):  # the task and its retry
        with pytest.raises(RuntimeError, match=message):
            ex._until_failure(send, str(marker))([1])
    assert sent == [[1]]


def test_state_grows_by_its_batches(spark, tmp_path):
    table = CurrentStateTable(spark, f"{tmp_path}/state")
    batches = [[("c", 1, 5), ("c", 2, 6)], [("u", 1, 9)], [("u", 1, 7)], [("d", 2, 8)]]
    sizes = []
    for batch in [*batches, batches[1]]:  # an older change comes late, and one batch again
        rows = [change(op, reading(k, aqi=offset) if op != "d" else None, {"id": k} if op == "d" else None, offset=offset) for op, k, offset in batch]
        table.apply(raw_df(spark, rows))
        sizes.append(table.changes().count())
    assert sizes == [2, 3, 4, 5, 6]
    plan = table.state()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    expected = [(1, 9)]
    assert [(r.event_id, r.aqi) for r in table.rows().collect()] == expected
    table.compact()
    for again in (table, CurrentStateTable(spark, f"{tmp_path}/state")):  # also for those who open it later
        assert again.changes().count() == 2 and [(r.event_id, r.aqi) for r in again.rows().collect()] == expected


def test_published_changes_can_be_landed(spark, tmp_path):
    from sensorflow.operators.cdc import cdc_snapshot

    rows = spark.createDataFrame(
        [(k, "d", 1.0, 2.0, 3, None, None) for k in range(20)],
        "id long, device_id string, latitude double, longitude double, aqi int, temperature decimal(5,2), timestamp timestamp",
    )
    for _ in range(2):
        publish(change_envelopes(cdc_snapshot(rows)), f"{tmp_path}/topic")
    landed = land_changes(read_topic(spark, f"{tmp_path}/topic"))
    assert landed.count() == 40 == landed.select("kafka_partition", "kafka_offset").distinct().count()
