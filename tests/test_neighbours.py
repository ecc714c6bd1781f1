"""Nearest devices where grids go wrong: at one spot, across the dateline, near a pole, and far from everyone.  The days are made up."""

import datetime as dt
import random

import duckdb
import numpy as np

from sensorflow.operators import neighbours
from sensorflow.plans.checks import NEIGHBOUR_CHECK_SQL
from tests.compare import rows as normal

DDL = "device_id string, event_date date, avg_aqi double, center_latitude double, center_longitude double"


def test_matches_all_pairs(spark):
    draw, days = random.Random(6), []
    for k in range(40):  # many at one spot, some around it
        days.append((f"spot{k:02}", 51.5, 0.1) if k < 25 else (f"near{k}", 51.5 + draw.random() / 1000, 0.1))
    days += [("east", 10.0, 180.0), ("west", 10.0, -180.0), ("pole", 90.0, 5.0), ("pole2", 89.9999, -120.0), ("lost", -70.0, 60.0), ("wrong", 91.0, 0.0)]
    table = [(name, dt.date(2026, 3, 1), float(draw.randrange(300)) / 10, lat, lon) for name, lat, lon in days]
    table += [("alone", dt.date(2026, 3, 2), 5.0, 1.0, 1.0), ("east", dt.date(2026, 3, 3), 5.1, 1.0, 1.0), ("west", dt.date(2026, 3, 3), 7.35, 2.0, 1.0), ("none", None, 1.0, 1.0, 1.0), ("nan", dt.date(2026, 3, 3), float("nan"), 1.0, 1.0)]
    frame = spark.createDataFrame(table, DDL)
    found = neighbours.neighbour_check(frame)
    con = duckdb.connect()
    con.register("device_day_stats", frame.toPandas())
    assert normal(found.toPandas()) == normal(con.execute(NEIGHBOUR_CHECK_SQL).df())
    assert found.where("device_id = 'east' and event_date = '2026-03-01'").first()["farthest_km"] > 0


def test_few_pairs_among_many_devices(spark):
    """A town and devices scattered around it: all nearest ones are found, and pairs don't grow with the square of the devices."""
    draw = np.random.default_rng(3)
    places = np.concatenate([draw.normal([50, 10], 0.05, (1500, 2)), draw.uniform([-60, -180], [60, 180], (1500, 2))])
    table = [(f"dev{i:04}", dt.date(2026, 3, 1), float(i % 90), *map(float, place)) for i, place in enumerate(places)]
    days = neighbours.located_days(spark.createDataFrame(table, DDL)).persist()
    assert neighbours.close_pairs(days, 5).count() < 4 * 5 * len(table)
    la, lo = np.radians(places.T)
    half = np.sin((la[:, None] - la) / 2) ** 2 + np.cos(la[:, None]) * np.cos(la) * np.sin((lo[:, None] - lo) / 2) ** 2
    metres = np.round(2 * 6_371_000 * np.arcsin(np.minimum(1, np.sqrt(half)))) + np.where(np.eye(len(la)), 1e9, 0)
    expected = {(f"dev{i:04}", f"dev{other:04}") for i, nearest in enumerate(np.argsort(metres, axis=1, kind="stable")[:, :5]) for other in nearest}
    assert {(row["device_id"], row["other"]) for row in neighbours.nearest_devices(days, 5).collect()} == expected
