"""Bronze layer: typed projection of landed change records.

A landed row holds two JSON texts: ``record_content`` (the change envelope
with ``before``, ``after``, ``op`` and ``ts_ms``) and ``record_metadata``
(topic partition, offset and broker ``CreateTime``).  Each text is parsed
once into a variant and read by path; nothing is dropped.  Landed rows that were
stored as variants (:func:`parsed_landing`) are read without any parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.codecs import base64_decimal
from sensorflow.functions.json import json_double, json_int, json_long, json_read_sql, json_string, parse_json_sql, parse_json_text

CONTENT = "record_content"
METADATA = "record_metadata"

# Row-image fields: (JSON name, output name, reader)
IMAGE_FIELDS: tuple[tuple[str, str, object], ...] = (
    ("id", "event_id", json_long),
    ("device_id", "device_id", json_string),
    ("latitude", "latitude", json_double),
    ("longitude", "longitude", json_double),
    ("aqi", "aqi", json_int),
    ("temperature", "temperature", json_double),
    ("timestamp", "event_timestamp_raw", json_string),
)

BRONZE_COLUMNS = (
    "event_id",
    "device_id",
    "latitude",
    "longitude",
    "aqi",
    "temperature",
    "event_timestamp_raw",
    "op_type",
    "cdc_timestamp_ms",
    "kafka_partition",
    "kafka_offset",
    "kafka_ingest_timestamp_ms",
)


def parsed_landing(raw: DataFrame) -> DataFrame:
    """Landed rows with both texts as variants; text that isn't valid JSON becomes NULL."""
    return raw.select(parse_json_text(F.col(METADATA)).alias(METADATA), parse_json_text(F.col(CONTENT)).alias(CONTENT))


def _parsed(raw: DataFrame) -> DataFrame:
    """Both texts parsed once per row.

    The parse sits in a one-row ``inline`` so that filters on bronze columns
    stop above it: Catalyst would otherwise push them below the projection
    and inline the JSON parse into every predicate.  Stored variants have no
    such barrier, so that only the fields in use are read.
    """
    if dict(raw.dtypes)[CONTENT] == "variant":
        return raw.select(F.col(CONTENT).alias("_c"), F.col(METADATA).alias("_m"))
    parsed = F.struct(parse_json_text(F.col(CONTENT)).alias("_c"), parse_json_text(F.col(METADATA)).alias("_m"))
    return raw.select(F.inline(F.array(parsed)))


def _image(side: str, json_name: str, reader) -> Column:
    return reader(F.col("_c"), f"$.{side}.{json_name}")


def transport_columns() -> list[Column]:
    m = F.col("_m")
    return [
        json_int(m, "$.partition").alias("kafka_partition"),
        json_long(m, "$.offset").alias("kafka_offset"),
    ]


# Typed readers by type name, for path extraction with caller-chosen fields.
READERS = {"bigint": json_long, "int": json_int, "double": json_double, "string": json_string}

# The after-image fields read by default: (JSON path in the content, output name, type).
AFTER_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("$.after.id", "after_id", "bigint"),
    ("$.after.device_id", "device_id", "string"),
    ("$.after.latitude", "latitude", "double"),
    ("$.after.longitude", "longitude", "double"),
    ("$.after.aqi", "aqi", "int"),
    ("$.after.temperature", "temperature", "double"),
    ("$.after.timestamp", "timestamp_text", "string"),
)


def bronze_path_extract(raw: DataFrame, fields=AFTER_FIELDS) -> DataFrame:
    """Content fields by case-sensitive path, typed, without fallback, plus partition and offset.

    ``fields`` lists ``(path, name, type)`` with type one of ``bigint``,
    ``int``, ``double`` and ``string``; by default the after image, so
    deletes (whose after image is null) give NULL fields.
    """
    p = _parsed(raw)
    cols = [READERS[kind](F.col("_c"), path).alias(name) for path, name, kind in fields]
    return p.select(*cols, *transport_columns())


def bronze_row_image(raw: DataFrame) -> DataFrame:
    """The seven reading fields from ``after``, falling back to ``before`` field by field."""
    p = _parsed(raw)
    cols = [F.coalesce(_image("after", j, r), _image("before", j, r)).alias(o) for j, o, r in IMAGE_FIELDS]
    return p.select(*cols, *transport_columns())


def bronze_change_meta(raw: DataFrame) -> DataFrame:
    """Operation code and capture time of each change record."""
    p = _parsed(raw)
    c = F.col("_c")
    return p.select(
        *transport_columns(),
        json_string(c, "$.op").alias("op_type"),
        json_long(c, "$.ts_ms").alias("cdc_timestamp_ms"),
    )


def bronze_transport_meta(raw: DataFrame) -> DataFrame:
    """Topic partition, offset and broker create time of each landed record."""
    p = _parsed(raw)
    return p.select(*transport_columns(), json_long(F.col("_m"), "$.CreateTime").alias("kafka_ingest_timestamp_ms"))


def bronze_events(raw: DataFrame, with_after_image: bool = False) -> DataFrame:
    """The twelve-column bronze model over landed change records; drops no rows.

    With ``with_after_image`` the after-image fields are added, unmerged, as
    ``after_<field>`` columns for current-state views that must not fall back
    to the before image.
    """
    p = _parsed(raw)
    c, m = F.col("_c"), F.col("_m")
    cols = [F.coalesce(_image("after", j, r), _image("before", j, r)).alias(o) for j, o, r in IMAGE_FIELDS]
    cols += [
        json_string(c, "$.op").alias("op_type"),
        json_long(c, "$.ts_ms").alias("cdc_timestamp_ms"),
        *transport_columns(),
        json_long(m, "$.CreateTime").alias("kafka_ingest_timestamp_ms"),
    ]
    if with_after_image:
        cols += [_image("after", j, r).alias(f"after_{o}") for j, o, r in IMAGE_FIELDS[1:]]
    return p.select(*cols)


def bronze_view_sql(source: str) -> str:
    """Spark SQL of :func:`bronze_events` over a catalog table ``source``, for a persistent view."""
    fields = [
        f"coalesce({json_read_sql(r, '_c', f'$.after.{j}')}, {json_read_sql(r, '_c', f'$.before.{j}')}) AS {o}"
        for j, o, r in IMAGE_FIELDS
    ]
    fields += [
        f"{json_read_sql(json_string, '_c', '$.op')} AS op_type",
        f"{json_read_sql(json_long, '_c', '$.ts_ms')} AS cdc_timestamp_ms",
        f"{json_read_sql(json_int, '_m', '$.partition')} AS kafka_partition",
        f"{json_read_sql(json_long, '_m', '$.offset')} AS kafka_offset",
        f"{json_read_sql(json_long, '_m', '$.CreateTime')} AS kafka_ingest_timestamp_ms",
    ]
    select = ",\n    ".join(fields)
    return (
        f"SELECT\n    {select}\n"
        f"FROM (SELECT inline(array(struct({parse_json_sql(CONTENT)} AS _c, {parse_json_sql(METADATA)} AS _m))) FROM {source})"
    )


# Change topic whose temperatures arrive as base64 decimals.
READINGS_CHANGE_TOPIC = "cdc.public.iot_events"


def is_json_object_text(text: Column) -> Column:
    """True when the text is valid JSON whose top level is an object."""
    return parse_json_text(text).isNotNull() & text.rlike(r"^\s*\{")


def bronze_decimal_decode(messages: DataFrame, topic: str = READINGS_CHANGE_TOPIC, precision: int = 5, scale: int = 2) -> DataFrame:
    """Decode base64 two's-complement temperatures of a change topic into ``decimal(precision, scale)``.

    Only JSON strings are decoded; a JSON number, NULL, bad base64 or a value
    outside the decimal's range gives NULL.
    """
    text = F.col("value").cast("string")
    v = parse_json_text(text)
    temp = F.try_variant_get(v, "$.after.temperature", "variant")
    is_text = F.schema_of_variant(temp) == F.lit("STRING")
    decoded = F.when(is_text, base64_decimal(F.try_variant_get(v, "$.after.temperature", "string"), precision, scale))
    return (
        messages.filter((F.col("topic") == F.lit(topic)) & is_json_object_text(text))
        .select(
            F.col("partition").cast("int").alias("partition"),
            F.col("offset").cast("bigint").alias("offset"),
            F.coalesce(json_long(v, "$.after.id"), json_long(v, "$.before.id")).alias("event_id"),
            decoded.alias("temperature"),
        )
    )
