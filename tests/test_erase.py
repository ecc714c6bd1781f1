"""Erased tables against a plain-Python search of every row."""

import json
import os
import re

from sensorflow.plans import erase
from sensorflow.sources import archive
from sensorflow.sources.tables import read_table


def _texts(row):
    return [bytes(v).decode(errors="replace") if isinstance(v, (bytes, bytearray)) else v for v in row if isinstance(v, (str, bytes, bytearray))]


def _key(name, row):
    try:
        if name == "raw_iot_events":
            metadata = json.loads(row["record_metadata"])
            return json.dumps([metadata["topic"], metadata["key"]], sort_keys=True)
        return json.dumps([row["topic"], json.loads(bytes(row["key"]))], sort_keys=True)
    except (KeyError, ValueError):
        return None


def test_every_trace_of_a_device_goes(spark, data_root, tmp_path):
    folder, device = os.path.join(data_root, "odd"), re.compile("(?<![A-Za-z0-9])device_000007(?![A-Za-z0-9])", re.I | re.A)
    found = {row["table_name"]: (row["rows_removed"], row["rows_kept"]) for row in erase.erase_device(spark, folder, root=f"{tmp_path}/clean").collect()}
    assert len(found) == 6
    for name, counts in found.items():
        rows = read_table(spark, folder, name).collect()
        named = [any(device.search(text) for text in _texts(row)) for row in rows]
        if name in ("raw_iot_events", "cdc_messages"):
            keys = {_key(name, row) for row, hit in zip(rows, named) if hit} - {None}
            named = [hit or _key(name, row) in keys for row, hit in zip(rows, named)]
        assert counts == (sum(named), len(rows) - sum(named)), name
        kept = sorted(repr(row) for row, hit in zip(rows, named) if not hit)
        assert sorted(map(repr, read_table(spark, f"{tmp_path}/clean", name).collect())) == kept
    archived = archive.read_hourly_archive(spark, f"{tmp_path}/clean/archive").collect()
    assert archived and not any(device.search(text) for row in archived for text in _texts(row))
    again = erase.erase_device(spark, f"{tmp_path}/clean").collect()
    assert all(row["rows_removed"] == 0 for row in again)
