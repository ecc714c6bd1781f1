"""Each stream over several micro-batches and restarts equals its batch form."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from sensorflow.operators import cdc
from sensorflow.operators import ingest as ig
from sensorflow.streaming import export as sx
from sensorflow.streaming import ingest as si
from sensorflow.streaming import landing as sl

AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def _drip(spark, rows, schema, chunks):
    """Writes ``rows`` as ``chunks`` files into a fresh folder, one micro-batch each, and yields after each."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    size = -(-len(rows) // chunks)
    for i in range(chunks):
        spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1).write.parquet(f"{src}/part{i:03d}")
        yield src


def _stream(spark, src, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src)


def _messages(n):
    # Made-up readings messages for the test, with a bad one every seventh offset.
    rows = []
    for i in range(n):
        body = '{"device_id":"d%d","latitude":1.5,"longitude":2.5,"aqi":%d,"temperature":20.125}' % (i % 3, i)
        if i % 7 == 3:
            body = '{"device_id":'
        rows.append((f"d{i % 3}".encode(), body.encode(), "iot-events", i % 2, i // 2, dt.datetime(2026, 3, 1, i % 24)))
    return rows


def test_ingest_stream_ids_match_batch_and_survive_restarts(spark):
    rows = _messages(60)
    run = tempfile.mkdtemp(prefix="ingest-run-")
    for src in _drip(spark, rows, KAFKA, 3):
        si.stream_ingest_readings(_stream(spark, src, KAFKA), run, f"{run}/cp", AS_OF)
    si.stream_ingest_readings(_stream(spark, src, KAFKA), run, f"{run}/cp", AS_OF)  # a restart with nothing new
    table = si.read_table_rows(spark, run).collect()
    ids = sorted(r["id"] for r in table)
    accepted = ig.ingest_contract(spark.createDataFrame(rows, KAFKA), AS_OF).filter(F.col("reject_reason").isNull()).count()
    assert ids == list(range(1, accepted + 1))
    rejects = spark.read.parquet(f"{run}/quarantine").count()
    assert accepted + rejects == len(rows)


def test_landing_stream_lands_each_offset_once(spark):
    rows = [(b'{"id":%d}' % i, b'{"op":"c","after":{"id":%d}}' % i, "cdc.public.iot_events", 0, i, dt.datetime(2026, 3, 1)) for i in range(40)]
    run = tempfile.mkdtemp(prefix="landing-run-")
    for src in _drip(spark, rows, KAFKA, 4):
        sl.stream_land_changes(_stream(spark, src, KAFKA), f"{run}/raw", f"{run}/cp")
    sl.stream_land_changes(_stream(spark, src, KAFKA), f"{run}/raw", f"{run}/cp")
    landed = sl.read_landed(spark, f"{run}/raw")
    assert landed.count() == 40 and landed.select("kafka_offset").distinct().count() == 40
    expected = cdc.land_changes(spark.createDataFrame(rows, KAFKA))
    assert landed.exceptAll(expected).count() == 0


def test_export_stream_loses_nothing(spark):
    schema = "device_id string, latitude double, longitude double, aqi int, temperature double, event_timestamp timestamp"
    rows = [(f"d{i % 4}", 1.0, 2.0, i if i % 5 else None, 20.0, None if i == 7 else dt.datetime(2026, 3, 1, i // 60, i % 60)) for i in range(250)]
    run = tempfile.mkdtemp(prefix="export-run-")
    for src in _drip(spark, rows, schema, 3):
        sx.stream_export(_stream(spark, src, schema), f"{run}/out", f"{run}/cp")
    got = sx.read_exported(spark, f"{run}/out")
    assert got.count() == 249
    files = list(__import__("pathlib").Path(f"{run}/out").glob("calls/*/shard=*/batch-*.json"))
    assert all(len(f.read_text().splitlines()) <= 100 for f in files)


def test_current_state_merges_ignore_older_records(spark):
    from sensorflow.streaming.upsert import CurrentStateTable
    from tests.builders import change, raw_df, reading

    newer = [change("u", after=reading(1, aqi=30), offset=9), change("d", before={"id": 2}, offset=8)]
    older = [change("c", after=reading(1, aqi=10), offset=1), change("c", after=reading(2, aqi=5), offset=2),
             change("c", after=reading(3, aqi=7), offset=3)]
    table = CurrentStateTable(spark, tempfile.mkdtemp(prefix="state-"))
    for batch in (newer, older, newer, older):  # out of order, then replayed
        table.apply(raw_df(spark, batch))
    rows = {r["event_id"]: r["aqi"] for r in table.rows(AS_OF).collect()}
    assert rows == {1: 30, 3: 7}
    assert table.changes().count() == 2 * (2 + 3)


def test_continuous_landing_query_runs_until_stopped(spark):
    rows = [(b'{"id":%d}' % i, b'{"op":"c","after":{"id":%d}}' % i, "cdc.public.iot_events", 1, i, dt.datetime(2026, 3, 1)) for i in range(12)]
    run = tempfile.mkdtemp(prefix="landing-continuous-")
    src = next(_drip(spark, rows, KAFKA, 1))
    query = sl.stream_land_changes(_stream(spark, src, KAFKA), f"{run}/raw", f"{run}/cp", continuous=True)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sl.read_landed(spark, f"{run}/raw").count() == 12
