"""Schema drift in landed change records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.json import json_long, parse_json_text
from sensorflow.functions.times import epoch_millis_to_ts, utc_date
from sensorflow.operators.bronze import is_json_object_text

ENVELOPE_FIELDS = {"op": "string", "ts_ms": "integer"}
IMAGE_FIELDS = {
    "id": "integer",
    "aqi": "integer",
    "latitude": "number",
    "longitude": "number",
    "temperature": "number",
    "device_id": "string",
    "timestamp": "string",
}
_FOUND = "struct<field:string,drift:string,found_type:string>"


def json_type(value: Column) -> Column:
    """JSON type of a variant; numbers without a fractional part are integers."""
    kind, number = F.schema_of_variant(value), F.try_variant_get(value, "$", "double")
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "VOID", "null")
        .when(number == F.rint(number), "integer")
        .otherwise("number")
    )


def _drift(fields: Column, expected: dict[str, str], prefix: str) -> list[Column]:
    """One drift struct, or NULL, for each expected field of a map from names to variants."""
    found = []
    for name, kind in expected.items():
        own = json_type(F.try_element_at(fields, F.lit(name)))
        fits = own.isin(kind, "null", *(["integer"] if kind == "number" else []))
        drift = F.when(~F.map_contains_key(fields, name), "missing").when(~fits, "type")
        there = F.when(drift == "type", own)
        found.append(F.when(drift.isNotNull(), F.struct(F.lit(prefix + name).alias("field"), drift.alias("drift"), there.alias("found_type"))))
    return found


def schema_drift_report(raw: DataFrame) -> DataFrame:
    """Per day, fields that are missing, new or of another type than expected, with the records concerned."""
    arrived = json_long(parse_json_text(F.col("record_metadata")), "$.CreateTime")
    parsed = raw.where(is_json_object_text(F.col("record_content"))).select(
        utc_date(epoch_millis_to_ts(arrived)).alias("day"), parse_json_text(F.col("record_content")).alias("content")
    )
    maps = parsed.select(
        "day",
        F.try_variant_get("content", "$", "map<string,variant>").alias("envelope"),
        F.try_variant_get("content", "$.after", "map<string,variant>").alias("after"),
    )
    names = F.filter(F.map_keys("after"), lambda name: ~name.isin(*IMAGE_FIELDS))
    new = F.transform(
        names,
        lambda name: F.struct(
            F.concat(F.lit("after."), name).alias("field"), F.lit("new").alias("drift"), json_type(F.try_element_at("after", name)).alias("found_type")
        ),
    )
    image = F.when(F.col("after").isNotNull(), F.concat(F.array(*_drift(F.col("after"), IMAGE_FIELDS, "after.")), new))
    every = F.concat(F.array(*_drift(F.col("envelope"), ENVELOPE_FIELDS, "")), F.coalesce(image, F.array().cast(f"array<{_FOUND}>")))
    found = maps.select("day", F.inline(F.filter(every, lambda x: x.isNotNull())))
    return found.groupBy("day", "field", "drift", "found_type").agg(F.count(F.lit(1)).alias("records"))
