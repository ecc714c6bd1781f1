"""Copies of a table that changes all the time, made up for the test, equal the table at the end."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import live_copy

ROW = "id long, device_id string, latitude double, longitude double, aqi int, temperature decimal(5,2), timestamp timestamp"
CHANGE = f"position long, op string, ts_ms long, before_id long, {ROW}"


class BusyTable:
    """Each call is followed by a few random inserts, updates and deletes."""

    def __init__(self, spark, seed, writes):
        self.spark, self.draw, self.writes, self.log = spark, random.Random(seed), writes, []
        self.now = {k: self._row(k) for k in range(0, 60, 2)}

    def _row(self, k):
        return (k, f"d{k % 3}", 1.5, 2.5, self.draw.choice([None, self.draw.randrange(300)]), None, None)

    def _work_on(self):
        for _ in range(self.writes):
            k = self.draw.randrange(80)
            if k in self.now and self.draw.random() < 0.4:
                del self.now[k]
                self.log.append((len(self.log) + 1, "d", 0, k, k, *[None] * 6))
            else:
                op, self.now[k] = "u" if k in self.now else "c", self._row(k)
                self.log.append((len(self.log) + 1, op, 0, None, *self.now[k]))

    def position(self):
        self._work_on()
        return len(self.log)

    def rows(self, above=None, to=None):
        self._work_on()
        found = [row for k, row in self.now.items() if (above is None or k > above) and (to is None or k <= to)]
        self._work_on()
        return self.spark.createDataFrame(found, ROW)

    def changes(self, after, to):
        return self.spark.createDataFrame(self.log[after:to], CHANGE)


@pytest.mark.parametrize(("seed", "writes", "piece_rows"), [(1, 4, 7), (2, 15, 10), (3, 2, 1000), (4, 0, 20)])
def test_copy_equals_the_table_at_the_end(spark, seed, writes, piece_rows):
    table = BusyTable(spark, seed, writes)
    positions = []
    table.position, position = lambda: positions.append(position()) or positions[-1], table.position
    copy = live_copy.copy_table_in_use(spark, table, tempfile.mkdtemp(prefix="copy-"), piece_rows)
    at_the_end = {}
    for k in range(0, 60, 2):
        at_the_end[k] = BusyTable(spark, seed, 0).now[k]
    for _, op, _, _, *row in table.log[: positions[-2]]:
        at_the_end.pop(row[0], None)
        if op != "d":
            at_the_end[row[0]] = tuple(row)
    assert sorted(map(tuple, copy.collect())) == sorted(at_the_end.values())


def test_a_wrong_copy_is_noticed(spark, monkeypatch):
    honest = live_copy.copied_rows
    monkeypatch.setattr(live_copy, "copied_rows", lambda raw: honest(raw).where(F.col("id") != 8))
    with pytest.raises(RuntimeError, match="differs"):
        live_copy.copy_table_in_use(spark, BusyTable(spark, 1, 0), tempfile.mkdtemp(prefix="copy-"))


def test_an_empty_table(spark):
    table = BusyTable(spark, 1, 0)
    table.now = {}
    assert live_copy.copy_table_in_use(spark, table, tempfile.mkdtemp(prefix="copy-")).count() == 0


def test_few_changes_are_found_by_checksums_of_ranges(spark):
    from sensorflow.operators import cdc

    table = spark.range(3_000_000).selectExpr("id", "'d' device_id", "1d latitude", "2d longitude", "cast(id % 7 as int) aqi", "cast(null as decimal(5,2)) temperature", "cast(null as timestamp) timestamp")
    copy = table.where("id != 5").withColumn("aqi", F.when(F.col("id") == 2_999_999, F.lit(None)).otherwise(F.col("aqi")))
    copy = copy.unionByName(table.where("id = 9").withColumn("id", F.lit(-3).cast("long")))
    old, new = cdc.differing_parts(table, copy)
    assert (old.count(), new.count()) == (256 + 192, 255 + 192 + 1)
    changes = cdc.cdc_diff(old, new)
    assert sorted((row["id"], row["op"]) for row in changes.collect()) == [(-3, "c"), (5, "d"), (2_999_999, "u")]
    with pytest.raises(RuntimeError, match="in the ids -3, 5, 2999999"):
        cdc.require_equal(table, copy, "the copy")
