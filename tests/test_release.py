"""Layers are published only if their checks pass; a failing one leaves readers with what they had.  The changes are made up."""

import datetime as dt
from sensorflow.plans import release
from tests.builders import change, reading

AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
GOOD = [change("c", reading(k, device=f"d{k % 2}", aqi=k), offset=k) for k in range(6)] + [change("u", reading(1, aqi=99), offset=9)]
BAD = [*GOOD, change("d", before={"id": 2}, offset=10), change("c", reading(7, ts="no time"), offset=11), change("c", reading(None), offset=12)]


def test_rows_that_were_counted_twice_are_counted_anew(spark):
    class Twice:
        get = {"rows": 4, "gold/not_null/device_id": 2}

    written = spark.createDataFrame([("a", None, 1), (None, None, 2)], "device_id string, event_date date, total_readings long")
    assert release._failures("gold", Twice, written, 2) == {("gold", "not_null", "device_id"): 1, ("gold", "not_null", "event_date"): 2, ("gold", "not_null", "total_readings"): 0}
