"""Each offset is landed once, whatever the batches; the messages are made up."""

import datetime as dt
import os

import pytest

from sensorflow.operators import cdc
from sensorflow.plans.capture import LANDING_DDL, land_into
from sensorflow.sources.offsets import LandedOffsets

KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def _messages(spark, offsets, partition=0):
    return spark.createDataFrame(
        [(b'{"id":1}', b'{"op":"c"}', cdc.READINGS_TOPIC, partition, offset, dt.datetime(2026, 3, 1)) for offset in offsets], KAFKA
    )


def _landed(spark, raw):
    rows = cdc.landed_from_raw(spark.read.schema(LANDING_DDL).parquet(raw)).collect()
    return sorted((row["kafka_partition"], row["kafka_offset"]) for row in rows)


def test_gaps_replays_and_overlaps(spark, tmp_path):
    raw = str(tmp_path / "raw")
    far = 1 << 40
    batches = [range(0, 10), [12, 14, 32768, 32769, far], range(5, 20), [13, 32767, 32768, far, far + 1], range(0, 20), []]
    for batch in batches:
        land_into(spark, _messages(spark, batch).union(_messages(spark, batch, 1)), raw)
        expected = sorted({offset for earlier in batches[: batches.index(batch) + 1] for offset in earlier})
        assert _landed(spark, raw) == [(partition, offset) for partition in (0, 1) for offset in expected]


def test_landing_reads_no_landed_record(spark, tmp_path):
    raw = str(tmp_path / "raw")
    land_into(spark, _messages(spark, range(5)), raw)
    with open(os.path.join(raw, "part-broken.parquet"), "w") as broken:
        broken.write("no Parquet file")
    land_into(spark, _messages(spark, range(8)), raw)
    with pytest.raises(Exception):
        _landed(spark, raw)
    os.remove(os.path.join(raw, "part-broken.parquet"))
    assert _landed(spark, raw) == [(0, offset) for offset in range(8)]


@pytest.mark.parametrize("died", ["before", "after"])
def test_a_run_that_died_is_made_up_for(spark, tmp_path, died):
    raw = str(tmp_path / "raw")
    land_into(spark, _messages(spark, range(5)), raw)
    planned = _messages(spark, range(5, 9))
    LandedOffsets(spark, f"{raw}_offsets").plan("lost", planned)
    if died == "after":
        cdc.raw_landing_rows(cdc.land_changes(planned)).write.mode("append").parquet(raw)
    for _ in range(2):
        land_into(spark, _messages(spark, range(10)), raw)
    assert _landed(spark, raw) == [(0, offset) for offset in range(10)]


def test_a_table_landed_without_the_set_is_taken_over(spark, tmp_path):
    raw = str(tmp_path / "raw")
    cdc.raw_landing_rows(cdc.land_changes(_messages(spark, range(4)))).write.parquet(raw)
    land_into(spark, _messages(spark, range(6)), raw)
    assert _landed(spark, raw) == [(0, offset) for offset in range(6)]
