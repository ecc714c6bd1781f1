"""Finds every row that belongs to a device, so that its data can be erased.

A device's id is looked for in all text of a row, as cut-off JSON and longer or differently written forms hold it too.  Delete records
carry only a reading's key, so messages with the same topic and key as one that names the device go with it.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.json import json_string, parse_json_text


def names_device(rows: DataFrame, device: str) -> Column:
    """Whether any text or binary value holds the id, in any case, with no ASCII letter or digit directly beside it."""
    pattern = f"(?i)(?<![a-z0-9]){re.escape(device)}(?![a-z0-9])"
    texts = [F.col(name).cast("string") for name, kind in rows.dtypes if kind in ("string", "binary")]
    return reduce(Column.__or__, [F.coalesce(text.rlike(pattern), F.lit(False)) for text in texts], F.lit(False))


def column_key(messages: DataFrame) -> Column:
    """Topic and JSON key of a message with Kafka's columns; NULL without a valid key."""
    return _topic_key(F.col("topic"), parse_json_text(F.col("key").cast("string")))


def landed_key(raw: DataFrame) -> Column:
    """Topic and JSON key of a landed record; NULL without a key."""
    metadata = parse_json_text(F.col("record_metadata"))
    return _topic_key(json_string(metadata, "$.topic"), F.try_variant_get(metadata, "$.key", "variant"))


def _topic_key(topic: Column, key: Column) -> Column:
    return F.when(topic.isNotNull() & key.isNotNull(), F.struct(topic.alias("topic"), F.to_json(key).alias("key")))


def without_device(rows: DataFrame, device: str, message_key: Column | None = None) -> DataFrame:
    """The rows that don't belong to the device, unchanged and with their repeats."""
    marked = rows.withColumn("_named", names_device(rows, device))
    if message_key is None:
        return marked.where("not _named").select(rows.columns)
    marked = marked.withColumn("_key", message_key)
    keys = marked.where("_named and _key is not null").select(F.col("_key").alias("_erased")).distinct()
    return marked.where("not _named").join(keys, F.col("_key") == F.col("_erased"), "left_anti").select(rows.columns)
