import datetime as dt
import hashlib
import json
import os
import pathlib
import tempfile

from pyspark.sql import functions as F

from sensorflow.operators import bronze as bz
from sensorflow.operators import gold as gd
from sensorflow.operators import ingest as ig
from sensorflow.operators import silver as sv
from sensorflow.plans import capture, checks, medallion
from sensorflow.sources import archive
from sensorflow.sources.tables import CDC_MESSAGES, CLEAN_EVENTS, RAW_EVENTS, read_table
from tests.builders import change, raw_df, reading

AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)


def test_approx_active_devices_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    est = {r["event_date"]: r["active_devices"] for r in checks.approx_active_devices(spark, folder).collect()}
    clean = read_table(spark, folder, CLEAN_EVENTS)
    exact = {r["event_date"]: r["n"] for r in clean.groupBy("event_date").agg(F.count_distinct("device_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.05 * n


def test_land_raw_changes_round_trip(spark, data_root):
    folder = os.path.join(data_root, "odd")
    landed = {(r["kafka_partition"], r["kafka_offset"]): r for r in capture.land_raw_changes(spark, folder).collect()}
    src = read_table(spark, folder, CDC_MESSAGES).filter(F.col("topic") == "cdc.public.iot_events").collect()
    assert len(landed) == len(src)
    for m in src:
        row = landed[(m["partition"], m["offset"])]
        value = None if m["value"] is None else bytes(m["value"]).decode()
        try:
            expected = json.loads(value) if value is not None else None
        except json.JSONDecodeError:
            expected = None
        got = json.loads(row["record_content"]) if row["record_content"] is not None else None
        assert got == expected
        assert json.loads(row["key_json"]) == json.loads(bytes(m["key"]).decode())


def test_ingest_contract_edge_rows(spark):
    # Made-up messages for the test, one per rule.
    values = [
        '{"device_id":"' + "x" * 51 + '","latitude":1,"longitude":2}',
        '{"device_id":"a","latitude":1,"longitude":2,"temperature":999.995}',
        '{"device_id":"a","latitude":1,',
        '{"device_id":"a","latitude":1,"longitude":2,"temperature":21.555}',
        '{"device_id":"a","latitude":1,"longitude":2}',
        '{"device_id":"a","latitude":1,"longitude":2,"timestamp":null}',
        '{"device_id":"a","latitude":"1","longitude":2}',
        '{"device_id":"a","latitude":1,"longitude":2,"aqi":12.5}',
        None,
    ]
    rows = [(None, v.encode() if v else None, "iot-events", 0, i, dt.datetime(2026, 3, 1)) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = {r["offset"]: r for r in ig.ingest_contract(msgs, AS_OF).collect()}
    assert [got[i]["reject_reason"] for i in range(9)] == [
        "device_id", "temperature", "not_json", None, None, None, "latitude", "aqi", "not_json"]
    assert str(got[3]["temperature"]) == "21.56"
    assert got[4]["timestamp"] == dt.datetime(2026, 3, 31) and got[5]["timestamp"] is None
    accepted = ig.ingest_assign_ids(ig.ingest_contract(msgs, AS_OF), 7).orderBy("offset").collect()
    assert [(r["offset"], r["id"]) for r in accepted] == [(3, 7), (4, 8), (5, 9)]


def test_archive_files_hold_at_most_limit(spark, tmp_path):
    rows = [(None, f'{{"n":{i}}}'.encode(), "iot-events", i % 2, i // 2, dt.datetime(2026, 3, 1, 5)) for i in range(2500)]
    rows += [(None, b"", "iot-events", 0, 1250, dt.datetime(2026, 3, 1, 5)), (None, b"", "iot-events", 0, 1251, dt.datetime(2026, 3, 1, 5))]
    # Made-up payloads that span lines, one alone and one between ordinary messages.
    rows += [(None, b'{\n  "n": 1\n}\n', "iot-events", 2, 0, dt.datetime(2026, 3, 1, 5)),
             (None, b"a", "iot-events", 3, 0, dt.datetime(2026, 3, 1, 5)),
             (None, b"b\nc", "iot-events", 3, 1, dt.datetime(2026, 3, 1, 5)),
             (None, b"d", "iot-events", 3, 2, dt.datetime(2026, 3, 1, 5))]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    archive.write_hourly_archive(msgs, str(tmp_path), max_records=1000).collect()
    files = list(pathlib.Path(tmp_path).glob("year=2026/month=03/day=01/hour=05/*[0-9].json"))
    assert all(len(f.read_text().split("\n")) - 1 <= 1000 for f in files)
    assert len([f for f in files if "+0+" in f.name or "+1+" in f.name]) == 4
    back = archive.read_hourly_archive(spark, str(tmp_path))
    assert sorted((r["partition"], r["offset"], bytes(r["payload"])) for r in back.collect()) == sorted(
        (r[3], r[4], r[1]) for r in rows)


def stream_of(spark, src, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src)


def test_materialize_publishes_namespaced_tables_and_view(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    gold = medallion.materialize_layers(spark, folder)
    raw = read_table(spark, folder, RAW_EVENTS)
    view = spark.table("raw.stg_iot_events")
    assert view.columns == list(bz.BRONZE_COLUMNS)
    assert view.exceptAll(bz.bronze_events(raw)).count() == 0 and bz.bronze_events(raw).exceptAll(view).count() == 0
    assert spark.table("analytics.daily_device_aggregates").count() == gold.count()
    assert spark.table("clean.clean_iot_events").count() == sv.silver_events_log(bz.bronze_events(raw)).count()


def test_full_identity_diff_carries_old_rows(spark):
    from sensorflow.operators import cdc

    schema = "id long, device_id string, latitude double, longitude double, aqi int, temperature decimal(5,2), timestamp timestamp"
    old = spark.createDataFrame([(1, "a", 1.0, 2.0, 5, None, None), (2, "b", 1.0, 2.0, 6, None, None)], schema)
    new = spark.createDataFrame([(1, "a", 1.0, 2.0, 7, None, None), (3, "c", 1.0, 2.0, 8, None, None)], schema)
    full = {r["id"]: r for r in cdc.cdc_diff(old, new, AS_OF, identity="full").collect()}
    assert full[1]["op"] == "u" and full[1]["before_image"]["aqi"] == 5
    assert full[2]["op"] == "d" and full[2]["before_image"]["device_id"] == "b"
    assert full[3]["op"] == "c" and full[3]["before_image"] is None
    envelopes = cdc.change_envelopes(cdc.cdc_diff(old, new, AS_OF, identity="full")).collect()
    assert any('"before":{"id":2,"device_id":"b"' in bytes(e["value"]).decode() for e in envelopes)


def test_current_mode_rebuild_matches_lazy_plan(spark, data_root):
    from sensorflow.plans import layers

    folder = os.path.join(data_root, "odd")
    stored = medallion.materialize_layers(spark, folder, AS_OF, mode="current")
    lazy = layers.gold_current_from_raw(spark, folder, AS_OF)
    assert stored.exceptAll(lazy).count() == 0 and lazy.exceptAll(stored).count() == 0


def test_dashboard_refresh_reports_every_panel(spark, data_root):
    from sensorflow.plans import dashboard

    folder = os.path.join(data_root, "sf0.01")
    shown = dashboard.dashboard_refresh(spark, folder)
    panels = {r["panel"]: r["count"] for r in shown.groupBy("panel").count().collect()}
    kpis = json.loads(shown.where("panel = 'kpis'").first()["content"])
    assert kpis == json.loads(dashboard.dashboard_kpis(spark, folder).toJSON().first())
    assert set(panels) == {"recent_readings", "daily_report", "kpis", "device_positions", "top_devices", "aqi_trend", "latest_events"}
    assert panels["kpis"] == 1 and panels["latest_events"] == min(10, panels["recent_readings"])
    assert panels["recent_readings"] == dashboard.recent_readings(spark, folder).count()


def test_raw_preview_returns_table_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    preview = capture.raw_preview(spark, folder)
    assert preview.count() == 10
    assert preview.exceptAll(read_table(spark, folder, RAW_EVENTS)).count() == 0
    assert capture.raw_preview(spark, folder, n=10_000_000).count() == read_table(spark, folder, RAW_EVENTS).count()


def test_approx_active_devices_exact_on_small_days(spark, data_root):
    folder = os.path.join(data_root, "odd")
    est = {r["event_date"]: r["active_devices"] for r in checks.approx_active_devices(spark, folder).collect()}
    clean = read_table(spark, folder, CLEAN_EVENTS)
    exact = {r["event_date"]: r["n"] for r in clean.groupBy("event_date").agg(F.count_distinct("device_id").alias("n")).collect()}
    assert est == exact


def test_quality_suite_reports_planted_failures(spark):
    from sensorflow.operators import quality as qa

    raw = raw_df(spark, [
        change("c", after=reading(1), offset=0),
        change("c", after={k: v for k, v in reading(2).items() if k != "id"}, offset=1),  # no id
        change("c", after=reading(3, device=None), offset=2),  # no device
    ])
    bronze = bz.bronze_events(raw)
    silver_rows = sv.silver_events_log(bz.bronze_events(raw_df(spark, [
        change("c", after=reading(1), offset=0), change("u", after=reading(1, aqi=70), offset=5),
        change("c", after=reading(4, ts="bad"), offset=1),
    ])), AS_OF)
    legacy = silver_rows.filter(F.col("event_id") == 1).limit(1).withColumn("aqi_severity", F.lit("Very Unhealthy"))
    silver = silver_rows.unionByName(legacy)
    gold = gd.gold_daily_device(silver, AS_OF)
    got = {(r["layer"], r["check_name"], r["column_name"]): (r["failures"], r["passed"]) for r in qa.quality_suite(bronze, silver, gold).collect()}
    assert len(got) == 10
    assert got[("bronze", "not_null", "event_id")] == (1, False)
    assert got[("bronze", "not_null", "device_id")] == (1, False)
    assert got[("silver", "unique", "event_id")] == (1, False)
    assert got[("silver", "not_null", "event_timestamp")] == (1, False)
    assert got[("silver", "accepted_values", "aqi_severity")] == (1, False)
    assert got[("gold", "not_null", "event_date")] == (1, False)
    assert got[("gold", "not_null", "device_id")] == (0, True)


def test_merged_day_sketches_count_devices_over_a_range(spark, data_root):
    from sensorflow.operators import audits

    clean = read_table(spark, os.path.join(data_root, "sf0.1"), CLEAN_EVENTS)
    sketches = audits.daily_device_sketches(clean)
    first, last = dt.date(2026, 3, 5), dt.date(2026, 3, 20)
    est = audits.active_devices_between(sketches, first, last).collect()[0]["active_devices"]
    exact = clean.filter(F.col("event_date").between(first, last)).select("device_id").distinct().count()
    assert abs(est - exact) <= max(0.05 * exact, 0)
    assert audits.active_devices_between(sketches, dt.date(2030, 1, 1), dt.date(2030, 1, 2)).collect()[0][0] == 0
