import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import export as ex
from sensorflow.operators import serving as sg
from sensorflow.operators.ranking import global_rank

AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
SCHEMA = (
    "event_id long, device_id string, latitude double, longitude double, aqi int, temperature double, "
    "event_timestamp timestamp, event_date date, aqi_severity string, cdc_processed_at timestamp, kafka_ingest_at timestamp"
)


def _rows(spark, rows):
    full = [(*r, None, None) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def _t(h, m=0, s=0, us=0):
    return dt.datetime(2026, 3, 30, h, m, s, us)


def test_lookback_edges(spark):
    rows = [
        (1, "a", 1.0, 1.0, 5, 1.0, dt.datetime(2026, 3, 30), None, "Good"),
        (2, "a", 1.0, 1.0, 5, 1.0, dt.datetime(2026, 3, 29, 23, 59, 59, 999999), None, "Good"),
        (3, "a", 1.0, 1.0, 5, 1.0, dt.datetime(2026, 4, 2), None, "Good"),
    ]
    got = sorted(r["event_id"] for r in sg.recent_feed(_rows(spark, rows), AS_OF).collect())
    assert got == [1, 3]


def test_latest_value_skips_nulls_and_peak_tie(spark):
    rows = [
        (1, "a", 1.0, 2.0, 9, 1.0, _t(10), None, "Good"),
        (2, "a", None, 3.0, None, 1.0, _t(11), None, "Good"),
        (3, "b", 1.0, 2.0, 9, 1.0, _t(9), None, "Good"),
    ]
    feed = sg.recent_feed(_rows(spark, rows), AS_OF)
    latest = {r["device_id"]: r for r in sg.latest_per_device(feed).collect()}
    assert latest["a"]["aqi"] == 9 and latest["a"]["event_timestamp"] == _t(11) and latest["a"]["latitude"] == 1.0
    k = sg.dashboard_kpis(feed).collect()[0]
    assert (k["peak_aqi"], k["peak_device"], k["active_devices"], k["event_count"]) == (9, "a", 2, 3)


def test_empty_feed_kpis(spark):
    k = sg.dashboard_kpis(_rows(spark, []).select(*sg.FEED_COLUMNS, *sg.CHANGE_ORDER_COLUMNS)).collect()[0]
    assert (k["active_devices"], k["avg_aqi"], k["peak_aqi"], k["peak_device"], k["event_count"]) == (0, None, None, None, 0)


def test_global_rank_is_consecutive_with_many_copies(spark):
    base = [(i % 7, "x") for i in range(500)] + [(3, "x")] * 300
    df = spark.createDataFrame(base, "k int, v string").repartition(5)
    ranks = sorted(r["rank"] for r in global_rank(df, [F.col("k").desc()]).collect())
    assert ranks == list(range(1, 801))
    got = global_rank(df, [F.col("k").desc()]).orderBy("rank").collect()
    assert [r["k"] for r in got] == sorted((r[0] for r in base), reverse=True)


def _window(spark, n):
    rows = [(i, "d", 1.0, 2.0, i % 3 or None, None if i % 4 == 0 else 20.0, dt.datetime(2026, 3, 31, 0, 0, i % 60, i), None, "Good") for i in range(n)]
    return ex.export_window(_rows(spark, rows), AS_OF, 5)


@pytest.mark.parametrize("n,calls", [(0, 0), (100, 1), (101, 2)])
def test_batch_sizes(spark, n, calls, tmp_path):
    ex.store_batches(_window(spark, n), str(tmp_path), 100)
    files = sorted(p.name for p in tmp_path.glob("calls/*/shard=*/batch-*.json"))
    assert len(files) == calls
    if n:
        back = ex.read_stored(spark, str(tmp_path))
        assert back.count() == n
        sizes = [r["count"] for r in back.groupBy("batch").count().orderBy("batch").collect()]
        assert all(s == 100 for s in sizes[:-1]) and sizes[-1] <= 100


def test_null_measures_left_out(spark):
    recs = ex.export_records(_window(spark, 8)).collect()
    for r in recs:
        assert r["n_measures"] == sum(x is not None for x in (r["latitude"], r["longitude"], r["aqi"], r["temperature"]))
    assert any(r["n_measures"] == 2 for r in recs)


def test_writer_failure_fails_the_run(spark):
    def failing(shard, batch, records):
        raise RuntimeError("store unavailable")

    with pytest.raises(Exception):
        ex.write_batches(_window(spark, 150), failing, 100)


def test_empty_export_reads_back_empty(spark, tmp_path):
    ex.store_batches(_window(spark, 0), str(tmp_path / "none"), 100)
    back = ex.read_stored(spark, str(tmp_path / "none"))
    assert back.count() == 0 and "batch" in back.columns


def test_poll_coverage_counts_missed_and_repeated(spark):
    schema = "event_date date, event_timestamp timestamp, kafka_ingest_at timestamp"
    d = dt.date(2026, 3, 30)
    rows = [
        (d, dt.datetime(2026, 3, 30, 10, 1), dt.datetime(2026, 3, 30, 10, 1, 5)),  # next tick 10:05 sends it once
        (d, dt.datetime(2026, 3, 30, 10, 1), dt.datetime(2026, 3, 30, 12, 0)),  # arrives long after: missed
        (d, dt.datetime(2026, 3, 30, 10, 20), dt.datetime(2026, 3, 30, 10, 2)),  # device ahead: ticks 10:05..10:25
        (None, None, dt.datetime(2026, 3, 30, 10, 0)),  # no device time: never selected
    ]
    got = {r["event_date"]: r for r in ex.poll_coverage(spark.createDataFrame(rows, schema)).collect()}
    day = got[d]
    assert (day["readings"], day["missed"], day["sent_once"], day["sent_repeatedly"], day["extra_sends"]) == (3, 1, 1, 1, 4)
    assert got[None]["missed"] == 1


def test_dense_ids_across_many_blocks(spark):
    from sensorflow.operators.ranking import dense_ids_by_offset

    # A hot partition 0 with gaps, two small ones; blocks of four offsets.
    keys = [(0, o) for o in range(0, 90) if o % 7] + [(1, o) for o in (3, 4, 50)] + [(2, 0)]
    df = spark.createDataFrame(keys, "partition int, offset long").repartition(3)
    got = sorted((r["partition"], r["offset"], r["id"]) for r in dense_ids_by_offset(df, start=5, block_bits=2).collect())
    assert got == [(p, o, i + 5) for i, (p, o) in enumerate(sorted(keys))]
