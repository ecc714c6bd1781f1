"""First copy of an operational table that stays in use.

The table is read piece by piece, by ranges of its id, while inserts, updates and deletes go on.  Its change log is marked before and after
each read.  What the log holds between the two marks is at least as new as the piece, so rows of ids that changed in
between are left out of it.  The changes up to the second mark are published first, then the piece, and so on.  The last record of
an id on the topic is then always its newest, and readers of the topic need to know nothing of the pieces.
"""

from __future__ import annotations

from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import cdc
from sensorflow.plans.capture import LANDING_DDL, land_into
from sensorflow.session import checkpointed, use_utc
from sensorflow.sources.topics import publish, read_topic

PIECE_ROWS = 10_000_000


class TableInUse(Protocol):
    """An operational table and its change log, whose records have growing positions."""

    def position(self) -> int:
        """The position of the last change so far."""

    def rows(self, above: int | None = None, to: int | None = None) -> DataFrame:
        """The rows with an id ``above`` one and up to another, as they are now."""

    def changes(self, after: int, to: int) -> DataFrame:
        """The change records with a position ``after`` one and up to another, with their ``position``."""


def piece_bounds(ids: DataFrame, piece_rows: int) -> list[int]:
    """Ids that part a table into pieces of about ``piece_rows`` rows."""
    pieces = -(-ids.count() // piece_rows)
    shares = [k / pieces for k in range(1, pieces)]
    found = ids.agg(F.percentile_approx("id", shares, 100 * pieces)).first()[0] if shares else []
    return sorted(set(found))


def copy_table_in_use(spark: SparkSession, table: TableInUse, root: str, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Copies ``table`` by way of a change topic and a raw table below ``root``, without ever stopping it; returns the copy.

    Raises if the copy differs from the table in any row that didn't change during the comparison.
    """
    use_utc(spark)
    topic, raw = f"{root}/change_topic", f"{root}/landed"
    done = table.position()
    for above, to in pairwise([None, *piece_bounds(table.rows().select("id"), piece_rows), None]):
        low = table.position()
        piece = checkpointed(table.rows(above, to))
        high = table.position()
        changed = table.changes(low, high).select("id").distinct()
        _publish(table.changes(done, high), topic, piece.join(changed, "id", "left_anti"))
        done = high
    last = table.position()
    _publish(table.changes(done, last), topic)
    land_into(spark, read_topic(spark, topic), raw)
    copy = copied_rows(spark.read.schema(LANDING_DDL).parquet(raw))
    _compare(table, last, copy)
    return copy


def _publish(changes: DataFrame, topic: str, piece: DataFrame | None = None) -> None:
    """Appends change records in the order of the log, then the rows of a piece as snapshot records."""
    records = changes.orderBy("position").select(*cdc.CHANGE_COLUMNS)
    publish(cdc.change_envelopes(records if piece is None else records.unionByName(cdc.cdc_snapshot(piece))), topic)


def copied_rows(raw: DataFrame) -> DataFrame:
    """The table's rows from its landed change records."""
    landed = cdc.landed_from_raw(raw).select(F.col("record_content").alias("value"), F.col("kafka_offset").alias("seq"))
    return cdc.replay_changes(cdc.parse_envelopes(landed, "seq"))


def _compare(table: TableInUse, position: int, copy: DataFrame) -> None:
    """Raises if the table, as it was at ``position``, and its copy differ.  Ids that changed since are left out on both sides."""
    now = checkpointed(table.rows())
    changed = table.changes(position, table.position()).select("id").distinct()
    cdc.require_equal(*(rows.join(changed, "id", "left_anti") for rows in (now, copy)), "the copy")
