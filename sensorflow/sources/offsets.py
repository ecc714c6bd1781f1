"""Which offsets of a topic have been landed, as a set that stays small.

A topic partition's offsets are cut into blocks, and each block has one bit for every offset.  Landing a batch reads only the blocks that
the batch falls into, and never the landed records.  Gaps that are filled later, replays and overlaps
are all the same to a bit set.

An entry is planned before its records are landed and confirmed after.  If a run dies in between, the next one compares its
records with the landed ones, once, and confirms what it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import path_exists

ENTRIES = "partition int, block long, landed binary"
KEYS = ("partition", "block")


def offset_sets(offsets: DataFrame) -> DataFrame:
    """The offsets of each block (``partition``, ``offset``) as a bit set."""
    numbered = offsets.select("partition", F.bitmap_bucket_number("offset").alias("block"), F.bitmap_bit_position("offset").alias("bit"))
    return numbered.groupBy(*KEYS).agg(F.bitmap_construct_agg("bit").alias("landed"))


class LandedOffsets:
    """The set kept in the folder ``root``: one entry for each landing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _entries(self, state: str) -> DataFrame:
        path = f"{self.root}/{state}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], f"{ENTRIES}, entry string")
        return self.spark.read.schema(f"{ENTRIES}, entry string").parquet(path)

    def unconfirmed(self) -> list[str]:
        """Entries that were planned but not confirmed, as their run died."""
        planned, confirmed = (self._entries(state).select("entry").distinct() for state in ("planned", "confirmed"))
        return [row["entry"] for row in planned.join(confirmed, "entry", "left_anti").collect()]

    def plan(self, entry: str, offsets: DataFrame) -> None:
        offset_sets(offsets).write.mode("overwrite").parquet(f"{self.root}/planned/entry={entry}")

    def confirm(self, entry: str, offsets: DataFrame | None = None) -> None:
        """Confirms a planned entry, or what was found to be landed of it."""
        sets = self.spark.read.schema(ENTRIES).parquet(f"{self.root}/planned/entry={entry}") if offsets is None else offset_sets(offsets)
        sets.write.mode("overwrite").parquet(f"{self.root}/confirmed/entry={entry}")

    def not_landed(self, records: DataFrame, partition: str, offset: str) -> DataFrame:
        """The records whose offset is not in the set."""
        blocks = records.agg(F.min(F.bitmap_bucket_number(offset)), F.max(F.bitmap_bucket_number(offset))).first()
        known = self._entries("confirmed").where(F.col("block").between(*blocks)) if blocks[0] is not None else self._entries("confirmed")
        sets = known.groupBy(F.col("partition").alias("_partition"), F.col("block").alias("_block")).agg(F.bitmap_or_agg("landed").alias("_landed"))
        bit = F.bitmap_bit_position(offset)
        byte = F.conv(F.hex(F.substring("_landed", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
        landed = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
        same = (F.col(partition) == F.col("_partition")) & (F.bitmap_bucket_number(offset) == F.col("_block"))
        return records.join(sets, same, "left").where(~landed).select(records.columns)
