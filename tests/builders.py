"""Small hand-built inputs for edge-case tests (all values are made up for the tests)."""

from __future__ import annotations

import json


def change(op, after=None, before=None, ts_ms=1_700_000_000_000, partition=0, offset=0, create=None, raw_content=None):
    """One landed change record as the raw table stores it: two JSON texts."""
    content = raw_content if raw_content is not None else json.dumps(
        {"before": before, "after": after, "op": op, "ts_ms": ts_ms, "transaction": None}
    )
    meta = json.dumps(
        {"CreateTime": create or ts_ms + 50, "key": {"id": (after or before or {}).get("id")}, "offset": offset,
         "partition": partition, "topic": "cdc.public.iot_events"}
    )
    return (meta, content)


def reading(id_, device="dev_a", lat=51.5, lon=0.1, aqi=40, temp=20.5, ts="2026-03-30T12:00:00Z", **extra):
    row = {"id": id_, "device_id": device, "latitude": lat, "longitude": lon, "aqi": aqi, "temperature": temp, "timestamp": ts}
    row.update(extra)
    return row


def raw_df(spark, rows):
    return spark.createDataFrame(rows, "record_metadata string, record_content string")
