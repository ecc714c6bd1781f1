"""The picture after each micro-batch equals one made afresh from all rows so far, while time goes on.  The readings are made up."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from sensorflow.operators import serving
from sensorflow.streaming import dashboard

DDL = (
    "event_id long, device_id string, latitude double, longitude double, aqi int, temperature double, event_timestamp timestamp, "
    "event_date date, aqi_severity string, cdc_processed_at timestamp, kafka_ingest_at timestamp"
)
START = dt.datetime(2026, 3, 30)


def _readings(n):
    draw = random.Random(2)
    rows = []
    for k in range(n):
        at = None if draw.random() < 0.05 else START + dt.timedelta(seconds=draw.randrange(-100_000, 100_000))
        aqi = draw.choice([None, 10, 200])
        rows.append((k, draw.choice("abcd"), draw.choice([None, 1.5]), 2.5, aqi, None, at, None, draw.choice(["Good", "Hazardous"]), START + dt.timedelta(seconds=k), None))
    return rows


def test_picture_moves_with_the_clock(spark):
    rows, source, root = _readings(400), tempfile.mkdtemp(prefix="silver-"), tempfile.mkdtemp(prefix="dashboard-")
    for k, minutes in enumerate((0, 17, 60, 1500)):  # the last window holds only what came for later times
        as_of = START + dt.timedelta(minutes=minutes, seconds=k)
        spark.createDataFrame(rows[100 * k : 100 * k + 100], DDL).coalesce(1).write.parquet(f"{source}/part{k}")
        stream = spark.readStream.schema(DDL).option("recursiveFileLookup", True).parquet(source)
        dashboard.stream_dashboard(stream, root, f"{root}/checkpoint", lambda: as_of, 24)
        so_far = serving.recent_feed(spark.createDataFrame(rows[: 100 * k + 100], DDL), as_of)
        fresh = serving.latest_per_device(so_far).drop("event_id", "event_date")
        counts = so_far.groupBy("device_id").agg(F.count("*").alias("readings"), F.max("aqi").alias("peak_aqi"))
        picture = dashboard.read_picture(spark, root)
        assert sorted(map(repr, picture.collect())) == sorted(map(repr, fresh.join(counts, "device_id").select(picture.columns).collect()))
    assert picture.count() > 0
