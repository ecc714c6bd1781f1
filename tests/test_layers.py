

from sensorflow.operators import bronze as bz
from sensorflow.operators import gold as gd
from sensorflow.operators import silver as sv
from tests.builders import change, raw_df, reading


def _silver(spark, rows, mode="log"):
    bronze = bz.bronze_events(raw_df(spark, rows), with_after_image=(mode == "current"))
    return sv.silver_events(bronze, mode=mode)


def test_op_codes_only_delete_dropped(spark):
    rows = [change(op, after=reading(i), offset=i) for i, op in enumerate(["c", "r", "u", None, "D"])]
    rows.append(change("d", before={"id": 9}, offset=9))
    assert _silver(spark, rows).count() == 5


def test_insert_update_delete_modes(spark):
    rows = [
        change("c", after=reading(1, aqi=40), offset=0),
        change("u", after=reading(1, aqi=55), offset=3),
        change("c", after=reading(2), offset=1),
        change("d", before={"id": 2}, offset=4),
        change("c", after=reading(2), offset=1),  # redelivered copy
    ]
    log = _silver(spark, rows)
    assert log.count() == 4
    cur = {r["event_id"]: r["aqi"] for r in _silver(spark, rows, "current").collect()}
    assert cur == {1: 55}


def test_update_to_null_falls_back_in_log_mode_only(spark):
    rows = [change("u", after=reading(1, aqi=None), before=reading(1, aqi=80), offset=0)]
    assert _silver(spark, rows).collect()[0]["aqi"] == 80
    assert _silver(spark, rows, "current").collect()[0]["aqi"] is None


def test_loose_integers_and_bad_json(spark):
    rows = [change("c", after=reading(1, aqi=a), offset=i) for i, a in enumerate(["12", 12.6, "x", 12.5, -12.5])]
    rows.append(("{\"partition\": 0, \"offset\": 99}", "{\"after\": {\"id\": 5, \"aqi\""))
    got = [r["aqi"] for r in bz.bronze_events(raw_df(spark, rows)).orderBy("kafka_offset").collect()]
    assert got == [12, 13, None, 13, -13, None]


def test_bad_time_row_kept_with_null_date(spark):
    rows = [change("c", after=reading(i, ts=t), offset=i) for i, t in enumerate(["nope", "now", "2024-02-30T00:00:00Z"])]
    out = _silver(spark, rows).collect()
    assert len(out) == 3 and all(r["event_timestamp"] is None and r["event_date"] is None for r in out)


def test_null_id_counts_zero_readings(spark):
    rows = [change("c", after={k: v for k, v in reading(1).items() if k != "id"}, offset=0)]
    silver = _silver(spark, rows)
    assert silver.count() == 1
    assert gd.gold_daily_device(silver).collect()[0]["total_readings"] == 0


def test_gold_rounding_tie(spark):
    rows = [change("c", after=reading(i, aqi=a), offset=i) for i, a in enumerate([0, 0, 0, 1])]
    g = gd.gold_daily_device(_silver(spark, rows)).collect()[0]
    assert g["avg_aqi"] == 0.3 and g["total_readings"] == 4


def test_current_state_is_order_and_redelivery_invariant(spark):
    rows = [
        change("c", after=reading(1, aqi=10), offset=0),
        change("u", after=reading(1, aqi=20), offset=5),
        change("u", after=reading(1, aqi=30), offset=9),
        change("d", before={"id": 2}, offset=7),
        change("c", after=reading(2), offset=2),
    ]
    a = sorted(map(tuple, _silver(spark, rows, "current").drop("dbt_processed_at").collect()))
    shuffled = list(reversed(rows)) + rows[:2]
    b = sorted(map(tuple, _silver(spark, shuffled, "current").drop("dbt_processed_at").collect()))
    assert a == b and len(a) == 1 and a[0][4] == 30
