"""Change capture: snapshot and diff records, replay, routing and raw landing.

An operational-table export is turned into change records the way a log-based
capture connector emits them: an ``r`` record per row on first start, then
``c``/``u``/``d`` records for the net changes between two exports.  Diffing is
one full outer join on the primary key; both sides shuffle on ``id`` once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.json import parse_json_text
from sensorflow.operators.silver import DEFAULT_AS_OF, as_of_millis
from sensorflow.session import checkpointed

IMAGE_COLUMNS = ("device_id", "latitude", "longitude", "aqi", "temperature", "timestamp")
CHANGE_COLUMNS = ("id", "op", "ts_ms", "before_id", *IMAGE_COLUMNS)
READINGS_TOPIC = "cdc.public.iot_events"
SNAPSHOT_OP, INSERT_OP, UPDATE_OP, DELETE_OP = "r", "c", "u", "d"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_rows(snapshot_rows: DataFrame, snapshot: int) -> DataFrame:
    """One export of the operational table, without the export number."""
    return snapshot_rows.filter(F.col("snapshot") == F.lit(snapshot)).select("id", *IMAGE_COLUMNS)


def cdc_snapshot(rows: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, op: str = SNAPSHOT_OP) -> DataFrame:
    """An ``r`` change record per existing row, as capture emits on first start; with ``INSERT_OP`` one per new row."""
    return rows.select(
        "id",
        F.lit(op).alias("op"),
        F.lit(as_of_millis(as_of)).cast("bigint").alias("ts_ms"),
        F.lit(None).cast("bigint").alias("before_id"),
        *IMAGE_COLUMNS,
    )


def cdc_diff(old: DataFrame, new: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, identity: str = "default") -> DataFrame:
    """Net ``c``, ``u`` and ``d`` records that turn ``old`` into ``new``; equal rows give nothing.

    With the default replica identity deletes carry only the key; with
    ``identity="full"`` updates and deletes also carry the old row as
    ``before_image``.  No tombstones follow deletes.
    """
    o = old.select(F.col("id").alias("o_id"), F.struct(*IMAGE_COLUMNS).alias("o_img"))
    n = new.select(F.col("id").alias("n_id"), F.struct(*IMAGE_COLUMNS).alias("n_img"))
    j = o.join(n, o.o_id == n.n_id, "full_outer")
    op = (
        F.when(F.col("o_id").isNull(), F.lit(INSERT_OP))
        .when(F.col("n_id").isNull(), F.lit(DELETE_OP))
        .when(~F.col("o_img").eqNullSafe(F.col("n_img")), F.lit(UPDATE_OP))
    )
    changed = j.select(F.coalesce("n_id", "o_id").alias("id"), op.alias("op"), "o_id", "o_img", "n_img")
    changed = changed.filter(F.col("op").isNotNull())
    deleted = F.col("op") == F.lit(DELETE_OP)
    cols = [
        "id",
        "op",
        F.lit(as_of_millis(as_of)).cast("bigint").alias("ts_ms"),
        F.when(deleted, F.col("o_id")).alias("before_id"),
        *[F.when(~deleted, F.col(f"n_img.{c}")).alias(c) for c in IMAGE_COLUMNS],
    ]
    if identity == "full":
        cols.append(F.when(F.col("op") != F.lit(INSERT_OP), F.col("o_img")).alias("before_image"))
    elif identity != "default":
        raise ValueError(f"unknown replica identity {identity!r}")
    return changed.select(*cols)


def row_sum(columns: Sequence[str] = ("id", *IMAGE_COLUMNS)) -> Column:
    """Sum of row hashes: a checksum that doesn't depend on the rows' order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))


def differing_parts(old: DataFrame, new: DataFrame, range_bits: Sequence[int] = (20, 8)) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables in those ranges of ids where the tables differ.

    Checksums are compared over ranges of ``2**bits`` ids, first over large ones and then, only where these differ, over
    smaller ones.  So large tables with few changes are compared without shuffling their rows, and :func:`cdc_diff` of
    what is left gives the same changes as that of the whole tables.
    """
    for bits in range_bits:
        number = F.shiftright("id", bits)
        there, here = (rows.groupBy(number.alias("range")).agg(F.struct(F.count(F.lit(1)), row_sum()).alias(name)) for rows, name in ((old, "there"), (new, "here")))
        differing = checkpointed(there.join(here, "range", "full_outer").where("not (there <=> here)").select("range"))
        old, new = (rows.join(differing, number == F.col("range"), "left_semi") for rows in (old, new))
    return old, new


def require_equal(table: DataFrame, copy: DataFrame, name: str) -> None:
    """Raises if a table and its copy differ in any row; the error names some of the ids that do."""
    contents = [rows.agg(F.count(F.lit(1)), row_sum()).first() for rows in (table, copy)]
    if contents[0] != contents[1]:
        changes = cdc_diff(*differing_parts(table, copy)).orderBy("id").limit(10).collect()
        raise RuntimeError(f"{name} differs from its table, among others in the ids {', '.join(str(row['id']) for row in changes)}")


def replay_changes(changes: DataFrame) -> DataFrame:
    """Current rows after applying ordered change records: the last record per id, unless it is a delete.

    ``changes`` carries ``seq``, the order of records of one id (later wins).
    """
    last = changes.groupBy("id").agg(F.max(F.struct("seq", "op", *IMAGE_COLUMNS)).alias("_r"))
    live = last.filter(F.col("_r.op") != F.lit(DELETE_OP))
    return live.select("id", *[F.col(f"_r.{c}").alias(c) for c in IMAGE_COLUMNS])


def change_envelopes(changes: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Change records as keyed JSON envelopes with Kafka's columns (``key``, ``value``, ``topic``)."""
    image = F.struct(F.col("id"), *[F.col(c) for c in IMAGE_COLUMNS])
    if "before_image" in changes.columns:
        old_image = F.struct(F.col("id"), *[F.col(f"before_image.{c}").alias(c) for c in IMAGE_COLUMNS])
        before = F.when(F.col("before_image").isNotNull(), old_image)
    else:
        before = F.when(F.col("before_id").isNotNull(), F.struct(F.col("before_id").alias("id")))
    after = F.when(F.col("op") != F.lit(DELETE_OP), image)
    opts = {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT}
    envelope = F.struct(before.alias("before"), after.alias("after"), F.col("op"), F.col("ts_ms"))
    return changes.select(
        F.to_json(F.struct(F.col("id")), opts).cast("binary").alias("key"),
        F.to_json(envelope, opts).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def parse_envelopes(messages: DataFrame, *others: str) -> DataFrame:
    """Flat change records read back from JSON envelopes, with the ``others`` of the messages' columns."""
    v = parse_json_text(F.col("value").cast("string"))

    def get(path: str, kind: str) -> Column:
        return F.try_variant_get(v, path, kind)

    return messages.select(
        F.coalesce(get("$.after.id", "bigint"), get("$.before.id", "bigint")).alias("id"),
        get("$.op", "string").alias("op"),
        get("$.ts_ms", "bigint").alias("ts_ms"),
        get("$.before.id", "bigint").alias("before_id"),
        get("$.after.device_id", "string").alias("device_id"),
        get("$.after.latitude", "double").alias("latitude"),
        get("$.after.longitude", "double").alias("longitude"),
        get("$.after.aqi", "int").alias("aqi"),
        get("$.after.temperature", "decimal(5,2)").alias("temperature"),
        get("$.after.timestamp", "string").try_cast("timestamp").alias("timestamp"),
        *others,
    )


def cdc_route(
    messages: DataFrame,
    prefix: str = "cdc",
    include: Sequence[str] = ("public.iot_events",),
    table_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Messages of the listed ``schema.table`` topics with their landing table; all others dropped."""
    topics = [f"{prefix}.{t}" for t in include]
    mapping = dict(table_map or {f"{prefix}.public.iot_events": "IOT_EVENTS"})
    lookup = F.create_map(*[x for k, val in mapping.items() for x in (F.lit(k), F.lit(val))])
    return messages.filter(F.col("topic").isin(topics)).select(
        "topic", "partition", "offset", F.element_at(lookup, F.col("topic")).alias("target_table")
    )


def land_changes(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Landing rows for a change topic: the value as JSON text (NULL unless valid JSON), plus transport metadata.

    Valid JSON is landed as received, so key order and number text survive;
    invalid or missing values land as NULL content and still take their row.
    """
    value_text = F.col("value").cast("string")
    key = parse_json_text(F.col("key").cast("string"))
    return messages.filter(F.col("topic") == F.lit(topic)).select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.unix_millis(F.col("timestamp")).alias("create_time_ms"),
        "topic",
        F.to_json(key).alias("key_json"),
        F.when(parse_json_text(value_text).isNotNull(), value_text).alias("record_content"),
    )


def raw_landing_rows(landed: DataFrame) -> DataFrame:
    """Landing rows in the raw table's two-column layout (``record_metadata``, ``record_content``)."""
    return landed.select(
        F.to_json(
            F.struct(
                F.col("create_time_ms").alias("CreateTime"),
                F.parse_json(F.coalesce(F.col("key_json"), F.lit("null"))).alias("key"),
                F.col("kafka_offset").alias("offset"),
                F.col("kafka_partition").alias("partition"),
                F.col("topic"),
            )
        ).alias("record_metadata"),
        "record_content",
    )


def landed_from_raw(raw: DataFrame) -> DataFrame:
    """The landing columns read back from the raw table's two-column layout."""
    m = parse_json_text(F.col("record_metadata"))
    return raw.select(
        F.try_variant_get(m, "$.partition", "int").alias("kafka_partition"),
        F.try_variant_get(m, "$.offset", "bigint").alias("kafka_offset"),
        F.try_variant_get(m, "$.CreateTime", "bigint").alias("create_time_ms"),
        F.try_variant_get(m, "$.topic", "string").alias("topic"),
        F.to_json(F.try_variant_get(m, "$.key", "variant")).alias("key_json"),
        "record_content",
    )


def raw_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """``n`` rows of the raw table, unchanged (which rows is left open)."""
    return raw.limit(n)
