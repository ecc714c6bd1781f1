"""Reading ingest: decode topic messages, apply the table contract, number and quarantine.

Messages carry Kafka's columns; the value is a JSON reading.  Each message is
validated on its own (no shuffle) and gets either a reject reason or a typed
row.  Accepted rows are numbered in (partition, offset) order with
consecutive ids, block by block over offset ranges rather than in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.json import parse_json_text
from sensorflow.functions.times import parse_device_time, utc_date
from sensorflow.operators.ranking import dense_ids_by_offset
from sensorflow.operators.silver import DEFAULT_AS_OF, as_of_literal

MAX_DEVICE_CHARS = 50
TEMPERATURE_LIMIT = 999.995  # decimal(5,2) holds |t| < 999.995 after rounding
READING_COLUMNS = ("device_id", "latitude", "longitude", "aqi", "temperature", "timestamp")


FIELDS = ("device_id", "latitude", "longitude", "aqi", "temperature", "timestamp")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_number(js: Column) -> Column:
    """The field's JSON text is a number (``js`` is NULL when the key is absent)."""
    return F.coalesce(js.rlike(r"^-?[0-9]"), F.lit(False))


def _is_integral(js: Column) -> Column:
    """A JSON number without a fractional part, however it is written (``5``, ``5.0`` and ``5e0`` alike)."""
    number = F.when(_is_number(js), js.try_cast("double"))
    return F.coalesce(number == F.rint(number), F.lit(False))


def _is_string(js: Column) -> Column:
    return F.coalesce(js.startswith('"'), F.lit(False))


def _present(js: Column) -> Column:
    """The key is there and not JSON null."""
    return js.isNotNull() & (js != F.lit("null"))


def _barrier(df: DataFrame) -> DataFrame:
    """Passes rows through a one-row ``inline`` so that later filters cannot be pushed below it.

    Without it Catalyst pushes a filter on a derived column through the
    projections and inlines the JSON work into the predicate, doing it twice.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _decoded(messages: DataFrame) -> DataFrame:
    """Payload text, its parsed variant, whether it is an object, and each field's JSON text.

    The field texts are projected once here; the checks below only look at
    their first characters.
    """
    payload = F.col("value").cast("string")
    d = messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("key_text"),
        payload.alias("payload"),
    )
    d = _barrier(d.select("*", parse_json_text(F.col("payload")).alias("_v")))
    obj = F.col("_v").isNotNull() & F.coalesce(F.col("payload").rlike(r"^\s*\{"), F.lit(False))
    return d.select(
        "*",
        obj.alias("_obj"),
        *[F.when(obj, F.to_json(_field(F.col("_v"), f))).alias(f"_j_{f}") for f in FIELDS],
    )


def telemetry_decode(messages: DataFrame) -> DataFrame:
    """Six reading fields by exact name and JSON type; a non-object value is ``corrupt``; nothing is dropped."""
    d = _decoded(messages)
    v = F.col("_v")

    def typed(name: str, check, kind: str) -> Column:
        return F.when(check(F.col(f"_j_{name}")), F.try_variant_get(v, f"$.{name}", kind))

    return d.select(
        "partition",
        "offset",
        "broker_time",
        "key_text",
        "payload",
        typed("device_id", _is_string, "string").alias("device_id"),
        typed("latitude", _is_number, "double").alias("latitude"),
        typed("longitude", _is_number, "double").alias("longitude"),
        typed("aqi", _is_integral, "int").alias("aqi"),
        typed("temperature", _is_number, "double").alias("temperature"),
        typed("timestamp", _is_string, "string").alias("timestamp_text"),
        (~F.col("_obj")).alias("corrupt"),
    )


def _validated(messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    d = _decoded(messages)
    v = F.col("_v")
    j = {f: F.col(f"_j_{f}") for f in FIELDS}
    values = d.select(
        "*",
        F.try_variant_get(v, "$.device_id", "string").alias("_device_id"),
        F.try_variant_get(v, "$.latitude", "double").alias("_latitude"),
        F.try_variant_get(v, "$.longitude", "double").alias("_longitude"),
        F.try_variant_get(v, "$.aqi", "int").alias("_aqi"),
        F.try_variant_get(v, "$.temperature", "double").alias("_temp_double"),
        F.try_variant_get(v, "$.temperature", "decimal(5,2)").alias("_temperature"),
        parse_device_time(F.try_variant_get(v, "$.timestamp", "string")).alias("_parsed"),
    )
    reason = (
        F.when(~F.col("_obj"), F.lit("not_json"))
        .when(~_is_string(j["device_id"]) | (F.char_length(F.col("_device_id")) > MAX_DEVICE_CHARS), F.lit("device_id"))
        .when(~_is_number(j["latitude"]), F.lit("latitude"))
        .when(~_is_number(j["longitude"]), F.lit("longitude"))
        .when(_present(j["aqi"]) & ~(_is_integral(j["aqi"]) & F.col("_aqi").isNotNull()), F.lit("aqi"))
        .when(
            _present(j["temperature"])
            & ~(_is_number(j["temperature"]) & (F.abs(F.col("_temp_double")) < F.lit(TEMPERATURE_LIMIT))),
            F.lit("temperature"),
        )
        .when(_present(j["timestamp"]) & ~(_is_string(j["timestamp"]) & F.col("_parsed").isNotNull()), F.lit("timestamp"))
    )
    ts_value = F.when(j["timestamp"].isNull(), as_of_literal(as_of)).when(_present(j["timestamp"]), F.col("_parsed"))
    validated = values.select(
        "partition",
        "offset",
        "broker_time",
        "key_text",
        "payload",
        reason.alias("reject_reason"),
        "_device_id",
        "_latitude",
        "_longitude",
        "_aqi",
        "_temperature",
        ts_value.alias("_timestamp"),
    )
    return _barrier(validated)


def validate_messages(messages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every message validated once: transport columns, payload, ``reject_reason`` and the typed candidate fields.

    Jobs that need both the accepted rows and the rejects validate once and
    derive both from this frame (checkpointed when the input is large).
    """
    return _validated(messages, as_of)


def contract_rows(validated: DataFrame) -> DataFrame:
    ok = F.col("reject_reason").isNull()
    return validated.select(
        "partition",
        "offset",
        *[F.when(ok, F.col(f"_{c}")).alias(c) for c in READING_COLUMNS],
        "reject_reason",
    )


def reject_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "broker_time", "reject_reason", "payload"
    )


def ingest_contract(messages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per message: the first failing check as ``reject_reason``, or the typed, rounded reading."""
    return contract_rows(validate_messages(messages, as_of))


def ingest_rejects(messages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Messages failing the contract, with partition, offset, broker time, reason and unchanged payload."""
    return reject_rows(validate_messages(messages, as_of))


def ingest_assign_ids(contract: DataFrame, start: int = 1) -> DataFrame:
    """Accepted messages with consecutive ids from ``start`` in (partition, offset) order; same input, same ids."""
    accepted = contract.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    return dense_ids_by_offset(accepted, start)


def accepted_readings(messages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, start: int = 1) -> DataFrame:
    """Accepted readings as operational-table rows: id then the six typed fields."""
    numbered = ingest_assign_ids(ingest_contract(messages, as_of), start)
    return numbered.select("id", *READING_COLUMNS)


def ingest_reject_summary(messages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rejected messages per UTC day of the broker time and reason, with their share of that day's messages."""
    j = _validated(messages, as_of).select(utc_date(F.col("broker_time")).alias("day"), "reject_reason")
    per = j.groupBy("day", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("day").agg(F.sum("n").alias("day_total"))
    rejects = per.filter(F.col("reject_reason").isNotNull())
    joined = rejects.join(totals, rejects.day.eqNullSafe(totals.day), "inner").select(rejects.day, "reject_reason", "n", "day_total")
    return joined.select(
        "day",
        "reject_reason",
        F.col("n").alias("rejects"),
        (F.col("n").cast("double") / F.col("day_total").cast("double")).alias("share"),
    )


def reject_rate_by_key(messages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per message key (the sending device as the gateway names it): messages, accepted, rejected and share."""
    validated = _validated(messages, as_of)
    agg = validated.groupBy(F.col("key_text").alias("device_key")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    return agg.withColumn("reject_share", F.col("rejected").cast("double") / F.col("messages").cast("double"))
