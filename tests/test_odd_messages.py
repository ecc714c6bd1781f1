"""Payloads that aren't text, repeated JSON keys, and values at the edge of what counts; all are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import bronze as bz
from sensorflow.operators import cdc
from sensorflow.operators import drift
from sensorflow.operators import ingest as ig
from sensorflow.operators import registry as rg
from sensorflow.session import use_utc
from sensorflow.sources import archive
from tests.builders import change, raw_df, reading

KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
DAY = dt.datetime(2026, 3, 1, 5)
TWICE = b'{"device_id":"old","device_id":"new","latitude":1,"longitude":2}'


@pytest.fixture(autouse=True)
def utc(spark):
    use_utc(spark)


def test_any_bytes_are_archived_and_restored(spark, tmp_path):
    payloads = [b"\xff\xfe", TWICE, b"\x00\r\xe9", b"\xc3\n\x28", b"", b"last"]
    messages = spark.createDataFrame([(None, p, "iot-events", 0, k, DAY) for k, p in enumerate(payloads)], KAFKA)
    archive.write_hourly_archive(messages, str(tmp_path)).collect()
    back = archive.read_hourly_archive(spark, str(tmp_path))
    assert [bytes(row["payload"]) for row in back.orderBy("offset").collect()] == payloads
    restored = back.select("partition", "offset", F.lit(DAY).alias("timestamp"), F.lit(None).cast("binary").alias("key"), F.col("payload").alias("value"))
    accepted = ig.ingest_contract(restored).where("reject_reason is null").collect()
    assert [(row["offset"], row["device_id"]) for row in accepted] == [(1, "new")]


def test_a_repeated_key_counts_with_its_last_value(spark):
    content = '{"op":"c","x":{"a":1,"a":2},"after":{"id":1,"id":7,"temperature":"CGY="}}'
    message = spark.createDataFrame([(b'{"id":7}', content.encode(), cdc.READINGS_TOPIC, 0, 1, DAY)], KAFKA)
    assert cdc.land_changes(message).first()["record_content"] == content
    assert bz.bronze_decimal_decode(message).first()["event_id"] == 7
    bronze = bz.bronze_events(raw_df(spark, [change("c", raw_content=content)])).first()
    assert (bronze["event_id"], bronze["op_type"]) == (7, "c")


def _registry(spark, rows):
    """Registry messages from (device, time as JSON text, firmware)."""
    values = [(f'{{"device_id":"{d}"}}'.encode(), f'{{"op":"u","ts_ms":{at},"after":{{"firmware":"{firmware}","site":"s"}}}}'.encode()) for d, at, firmware in rows]
    return spark.createDataFrame([(k, v, rg.REGISTRY_TOPIC, 0, n, DAY) for n, (k, v) in enumerate(values)], KAFKA)


def test_only_whole_numbers_are_registry_times(spark):
    times = ["true", '"5"', "null", "[1]", "1.5", "2000", "3000.0", "4e3"]
    changes = rg.registry_changes(_registry(spark, [("d", at, k) for k, at in enumerate(times)]))
    assert sorted((row["at"] - dt.datetime(1970, 1, 1)).total_seconds() for row in changes.collect()) == [2, 3, 4]


def test_a_device_that_changes_all_the_time(spark):
    minute = 60_000
    changes = [("hot", k * 7 * minute, f"v{k // 2}") for k in range(900)] + [("calm", 5, "a")]
    periods = rg.registry_periods(rg.registry_changes(_registry(spark, changes)))
    found = sorted((row["valid_from"], row["valid_to"], row["firmware"]) for row in periods.where("device_id = 'hot'").collect() if row["valid_to"])
    start = dt.datetime(1970, 1, 1)
    assert found == [(start + dt.timedelta(minutes=14 * k), start + dt.timedelta(minutes=14 * k + 14), f"v{k}") for k in range(449)]
    at = [start + dt.timedelta(minutes=m) for m in (0, 13, 14, 1439, 1440, 6285, 6286, 99_999)]
    silver = spark.createDataFrame([(k, "hot", t) for k, t in enumerate(at)] + [(90, "calm", at[-1]), (91, "calm", start), (92, None, at[0]), (93, "hot", None)], "event_id long, device_id string, event_timestamp timestamp")
    silver = silver.withColumns({c: F.lit(None).cast("string") for c in rg.ENRICHED_COLUMNS if c not in silver.columns})
    firmware = {row["event_id"]: row["firmware"] for row in rg.with_registry(silver, periods).collect()}
    assert firmware == {0: "v0", 1: "v0", 2: "v1", 3: "v102", 4: "v102", 5: "v448", 6: "v449", 7: "v449", 90: "a", 91: None, 92: None, 93: None}


def test_large_whole_numbers_are_no_drift(spark):
    images = [reading(10**19), reading(1, aqi=2.5), reading(2, device=7, extra=None), {"id": 3}]
    report = {(r["field"], r["drift"], r["found_type"]): r["records"] for r in drift.schema_drift_report(raw_df(spark, [change("c", image) for image in images])).collect()}
    missing = {(f"after.{name}", "missing", None): 1 for name in ("aqi", "latitude", "longitude", "temperature", "device_id", "timestamp")}
    assert report == {("after.aqi", "type", "number"): 1, ("after.device_id", "type", "integer"): 1, ("after.extra", "new", "null"): 1, **missing}
