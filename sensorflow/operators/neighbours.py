"""Compares each device's day with the devices nearest to it.

Positions are points on a sphere.  Each day's devices are sorted along a curve that keeps near points together, and cut into small blocks.  The
nearest devices in its own block limit how far a device has to look.  It then meets only the blocks that
reach into that distance, so the work grows with the number of devices, however densely or unevenly they stand.
Dateline and poles need no care.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.session import checkpointed, ship_package

EARTH_METRES = 6_371_000
NEIGHBOURS = 5
#: Most devices of a block.
BLOCK_ROWS = 256
#: More metres than any two places on earth are apart.
FAR = 1 << 25
KEY = ("device_id", "event_date")
AXES = ("x", "y", "z")


def located_days(gold: DataFrame) -> DataFrame:
    """Daily statistics with a date, a finite mean AQI and a position on earth, as points ``x``, ``y``, ``z`` of a unit sphere."""
    known = gold.where(
        "event_date is not null and avg_aqi is not null and not isnan(avg_aqi) and abs(avg_aqi) < double('inf')"
        " and center_latitude between -90 and 90 and center_longitude between -180 and 180"
    )
    latitude, longitude = F.radians("center_latitude"), F.radians("center_longitude")
    return known.select(
        *KEY, "avg_aqi", (F.cos(latitude) * F.cos(longitude)).alias("x"), (F.cos(latitude) * F.sin(longitude)).alias("y"), F.sin(latitude).alias("z")
    )


def _curve() -> Column:
    """The place on a Z-order curve: the bits of all three coordinates in turn.  Binary digits read as octal ones leave room for two more."""
    spread = [F.conv(F.bin(F.floor((F.col(axis) + 1) * (1 << 19))), 8, 10).cast("long") for axis in AXES]
    return 4 * spread[0] + 2 * spread[1] + spread[2]


def _nearest(asked: pd.DataFrame, others: pd.DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Metres from each of ``asked`` to its up to ``k`` nearest of ``others``, which are in order of their ids, and their places there."""
    ids, _ = pd.factorize(pd.concat([asked["device_id"], others["device_id"]]))
    squares = sum((asked[axis].to_numpy()[:, None] - others[axis].to_numpy()) ** 2 for axis in AXES)
    metres = np.floor(2 * EARTH_METRES * np.arcsin(np.minimum(np.sqrt(squares) / 2, 1)) + 0.5).astype(np.int64)
    metres[ids[: len(asked), None] == ids[len(asked) :]] = FAR
    order = metres * len(others) + np.arange(len(others))
    if len(others) > k:
        order = np.partition(order, k - 1)[:, :k]
    return np.divmod(np.sort(order), max(1, len(others)))


def _in_blocks(k: int):
    """Numbers the blocks of sorted rows, and finds within how many metres each row has ``k`` neighbours in its own block."""

    def in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, day in batch.groupby("event_date", sort=False):
                parts = -(-len(day) // BLOCK_ROWS)
                for part in range(parts):
                    block = day.iloc[len(day) * part // parts : len(day) * (part + 1) // parts]
                    metres, _ = _nearest(block, block[block["other"]].sort_values("device_id"), k)
                    within = metres[:, -1] if metres.shape[1] == k else FAR
                    yield block.assign(block=number, within=np.where(block["crowded"], 0, within))
                    number += 1

    return in_blocks


def _meet(k: int):
    """The nearest devices of one block for all that look into it."""

    def meet(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others, found = others.sort_values("device_id"), []
        for first in range(0, len(asked), BLOCK_ROWS):
            some = asked.iloc[first : first + BLOCK_ROWS]
            metres, places = _nearest(some, others, k)
            row, column = np.nonzero((metres < FAR) & (metres <= some["within"].to_numpy()[:, None]))
            near = others.iloc[places[row, column]]
            found.append(some[list(KEY)].iloc[row].assign(other=near["device_id"].to_numpy(), aqi=near["avg_aqi"].to_numpy(), metres=metres[row, column]))
        return pd.concat(found) if found else pd.DataFrame(columns=[*KEY, "other", "aqi", "metres"])

    return meet


def _apart(low: str, high: str, to_low: str, to_high: str) -> Column:
    """The square of the distance between two boxes; a point is a box too."""
    gaps = [F.greatest(F.col(f"{to_low}{a}") - F.col(f"{high}{a}"), F.col(f"{low}{a}") - F.col(f"{to_high}{a}"), F.lit(0.0)) for a in AXES]
    return sum(gap * gap for gap in gaps)


def close_pairs(days: DataFrame, k: int) -> DataFrame:
    """Each device with others of the same day: its ``k`` nearest for certain, and few more."""
    ship_package(days.sparkSession)
    # Of devices at one spot only the first by id can be anyone's neighbours.
    spot = Window.partitionBy("event_date", *AXES).orderBy("device_id")
    marked = days.where("device_id is not null").withColumn("spot", F.dense_rank().over(spot))
    marked = marked.select("*", (F.col("spot") <= k + 1).alias("other"), (F.col("spot") > k + 1).alias("crowded")).drop("spot")
    order = ["event_date", "curve", *AXES, "device_id"]
    ordered = checkpointed(marked.withColumn("curve", _curve())).repartitionByRange(*order).sortWithinPartitions(*order).drop("curve")
    kinds = ", ".join(f"{name} {kind}" for name, kind in ordered.dtypes)
    placed = ordered.mapInPandas(_in_blocks(k), f"{kinds}, block long, within long")
    # Distances are straight lines through the sphere here.  One more metre takes in what rounding makes equal.
    reach = 2 * F.sin(F.least((F.col("within") + 1) / (2 * EARTH_METRES), F.lit(np.pi / 2)))
    placed = checkpointed(placed.withColumn("reach", reach))
    others = placed.where("other")

    def boxes(rows: DataFrame, name: str, *more: Column) -> DataFrame:
        edges = [edge(a).alias(f"{name}_{side}_{a}") for side, edge in (("low", F.min), ("high", F.max)) for a in AXES]
        return rows.groupBy("event_date", F.col("block").alias(name)).agg(*edges, *more)

    looking = boxes(placed, "own", F.max("reach").alias("farthest"))
    near = looking.join(boxes(others, "near"), "event_date").where(_apart("own_low_", "own_high_", "near_low_", "near_high_") <= F.col("farthest") ** 2)
    near = near.select(F.col("own").alias("block"), "near", *[f"near_{side}_{a}" for side in ("low", "high") for a in AXES])
    asked = placed.join(near, "block").where(_apart("", "", "near_low_", "near_high_") <= F.col("reach") ** 2).select(*KEY, *AXES, "within", "near")
    there = others.select(*[F.col(name).alias(name) for name in ("device_id", "avg_aqi", *AXES, "block")])
    return asked.groupBy("near").cogroup(there.groupBy("block")).applyInPandas(_meet(k), "device_id string, event_date date, other string, aqi double, metres long")


def nearest_devices(days: DataFrame, k: int) -> DataFrame:
    """Per device and day: the ``k`` nearest other devices of that day, one row each; equal distances in whole metres go by id."""
    place = F.row_number().over(Window.partitionBy(*KEY).orderBy("metres", "other"))
    return close_pairs(days, k).withColumn("place", place).where(F.col("place") <= k)


def neighbour_check(gold: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Per device and day: how far its mean AQI is from the median of the ``k`` nearest other devices of that day."""
    days = checkpointed(located_days(gold))
    found = nearest_devices(days, k).groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"), F.max("metres").alias("metres"), F.array_sort(F.collect_list(F.col("aqi").try_cast("decimal(28,10)"))).alias("aqis")
    )
    size = F.col("neighbours")
    middle = (F.get("aqis", F.floor((size - 1) / 2).cast("int")) + F.get("aqis", F.floor(size / 2).cast("int"))) / 2
    own = F.col("avg_aqi").try_cast("decimal(28,10)")
    return days.join(found, list(KEY), "left").select(
        *KEY,
        "avg_aqi",
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        (F.col("metres") / 1000).alias("farthest_km"),
        F.round(middle, 2).cast("double").alias("neighbour_aqi"),
        F.round(own - middle, 2).cast("double").alias("deviation"),
    )
