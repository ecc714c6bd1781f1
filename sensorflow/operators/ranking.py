"""Consecutive ranks over a global sort order, computed without a single-partition window.

The rows are range-partitioned and sorted; each row then knows its partition
and its position inside it.  The rows are checkpointed to the shared folder so
both passes see the same partitions, the per-partition counts (one small row
per partition, bounded by the partition count, not by the data) give each
partition's starting rank, and the rank is start + position.  A tiebreak
taken before the sort lets the range partitioner split large groups of equal
keys, such as many copies of one row.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.session import checkpointed

_PART_BITS = 33
_LOCAL_MASK = (1 << _PART_BITS) - 1


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Adds ``name``: 1-based consecutive position in ``order``; rows tied on ``order`` get consecutive ranks."""
    tagged = df.withColumn("_tiebreak", F.monotonically_increasing_id())
    ordered = tagged.orderBy(*order, F.col("_tiebreak")).withColumn("_pos", F.monotonically_increasing_id())
    ordered = checkpointed(ordered)
    part = F.shiftright(F.col("_pos"), _PART_BITS)
    counts = ordered.groupBy(part.alias("p")).count().orderBy("p").collect()
    starts = [0, *accumulate(r["count"] for r in counts)][:-1]
    by_part = dict(zip((r["p"] for r in counts), starts))
    start = F.get(F.lit([by_part.get(p, 0) for p in range(max(by_part, default=0) + 1)]), part.cast("int"))
    ranked = ordered.withColumn(name, (start + F.col("_pos").bitwiseAND(F.lit(_LOCAL_MASK)) + 1).cast("bigint"))
    return ranked.drop("_tiebreak", "_pos")


def dense_ids_by_offset(df: DataFrame, start: int = 1, block_bits: int = 20, name: str = "id") -> DataFrame:
    """Adds consecutive ids from ``start`` in ``(partition, offset)`` order, for topic messages.

    Offsets are cut into blocks of ``2**block_bits`` consecutive offsets.  A small
    table of accepted rows per (partition, block) gives each block its first
    id through a running sum; rows are then numbered inside their block by a
    window over at most one block of rows.  A hot partition simply has more
    blocks, so no task holds more than one block.  Topic offsets are dense
    within a partition, so the block table has about one row per block of
    messages.  Keys must be unique.
    """
    keyed = df.withColumn("_block", F.shiftright(F.col("offset").cast("bigint"), block_bits))
    sizes = keyed.groupBy("partition", "_block").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("partition", "_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("partition", "_block", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_first"))
    within = Window.partitionBy("partition", "_block").orderBy("offset")
    numbered = keyed.withColumn("_i", F.row_number().over(within))
    # One row per block; adaptive execution broadcasts it when its measured size allows.
    joined = numbered.join(firsts, ["partition", "_block"])
    return joined.withColumn(name, (F.col("_first") + F.col("_i") + F.lit(start - 1)).cast("bigint")).drop("_block", "_first", "_i")
