"""Text that is nearly right, and values at the edges: one made-up row for each case."""

import datetime as dt

from tests.builders import change, raw_df, reading
from pyspark.sql import functions as F

from sensorflow.functions.codecs import base64_decimal
from sensorflow.functions.times import epoch_millis_to_ts, parse_device_time
from sensorflow.operators.bronze import bronze_events, bronze_view_sql
from sensorflow.operators.gold import gold_centroid, gold_daily_device
from sensorflow.operators.ingest import ingest_contract, telemetry_decode
from sensorflow.operators.silver import silver_events_log


def test_text_after_a_json_value_is_not_json(spark):
    contents = ['{"op":"c"} junk', '{"op":"c"}{"op":"u"}', '{"op":"c"},"x"', '{"op":"c"}', ' {"op":"c"}\n']
    got = bronze_events(raw_df(spark, [change("c", raw_content=c) for c in contents])).select("op_type").collect()
    assert [r[0] for r in got] == [None, None, None, "c", "c"]
    good = '{"device_id":"a","latitude":1,"longitude":2,"aqi":3,"temperature":4,"timestamp":"2026-03-01T00:00:00Z"}'
    rows = [(None, v.encode(), "t", 0, k, dt.datetime(2026, 3, 1)) for k, v in enumerate([good, good + " x", good.replace("Z", "Z\\n")])]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [r.corrupt for r in telemetry_decode(messages).orderBy("offset").collect()] == [False, True, False]
    assert [r.reject_reason for r in ingest_contract(messages).orderBy("offset").collect()] == [None, "not_json", "timestamp"]


def test_values_of_another_type_are_missing(spark):
    images = [reading(1, device=5), reading(2, device={"a": 1}), reading(3, aqi=True), reading(4, lat="1.5d"), reading(5, temp="NaN"), reading(6, aqi="7")]
    raw = raw_df(spark, [change("c", image) for image in images])
    raw.createOrReplaceTempView("strict_raw")
    for bronze in (bronze_events(raw), spark.sql(bronze_view_sql("strict_raw"))):
        got = {r.event_id: r for r in bronze.collect()}
        assert [got[1].device_id, got[2].device_id, got[3].aqi, got[4].latitude, got[5].temperature, got[6].aqi] == [None] * 5 + [7]


def test_times_end_where_the_text_ends(spark):
    texts = ["2026-03-01T00:00:00Z\n", "1774915200\n", "1774915200"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_device_time("t").isNotNull()).collect()
    assert [r[0] for r in got] == [False, False, True]
    got = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (0,)], "t long").select(epoch_millis_to_ts("t")).collect()
    assert [r[0] for r in got] == [None, None, dt.datetime(1970, 1, 1)]


def test_decimals_of_any_length(spark):
    import base64

    numbers = [(n, size) for n in (2150, -2150, -1, 0, 99999, -99999) for size in (3, 7, 8, 9, 20)]
    texts = [(base64.b64encode(n.to_bytes(size, "big", signed=True)).decode(),) for n, size in numbers]
    got = spark.createDataFrame(texts, "b string").select(base64_decimal(F.col("b"))).collect()
    assert [int(r[0] * 100) for r in got] == [n for n, _ in numbers]
    wide = base64.b64encode((2**64 + 2150).to_bytes(9, "big")).decode()
    assert spark.createDataFrame([(wide,)], "b string").select(base64_decimal(F.col("b"))).first()[0] is None


def test_means_of_values_as_they_are(spark):
    images = [reading(k, lat=x) for k, x in enumerate([1.0000006, 1.0000006, 1.0])]
    silver = silver_events_log(bronze_events(raw_df(spark, [change("c", image) for image in images])))
    assert gold_centroid(silver).first().center_latitude == 1.0
    far = silver_events_log(bronze_events(raw_df(spark, [change("c", reading(1, lat=1e14)), change("c", reading(2, lat=1e300, device="b"), ts_ms=2**62)])))
    got = {r.device_id: r.center_latitude for r in gold_daily_device(far).collect()}
    assert got == {"dev_a": 1e14, "b": 1e300}
