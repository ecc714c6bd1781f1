"""Rebuilt layers are checked before anyone can read them, and published together or not at all.

A release is a folder with its own silver and gold tables.  One small file names the release that readers use, and publishing replaces that
file in one step.  The checks are counted by Spark while it writes the layers (``DataFrame.observe``), so nothing is read again for them
but the ids of silver, which must be unique.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession

from sensorflow.operators import bronze as bz
from sensorflow.operators import gold as gd
from sensorflow.operators import quality as qa
from sensorflow.operators import silver as sv
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.session import arrow_filesystem, new_run_dir, use_utc
from sensorflow.sources import layers as st
from sensorflow.sources.tables import CLEAN_EVENTS, DEVICE_DAY_STATS, RAW_EVENTS, read_table

CHECK_RESULTS = "layer string, check_name string, column_name string, failures bigint, passed boolean, published boolean"


def publish(root: str, release: str) -> None:
    """Makes ``release``, a folder name below ``root``, the one that readers use."""
    system, folder = arrow_filesystem(root)
    system.create_dir(folder, recursive=True)
    draft = f"{folder}/.released-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(release.encode())
    system.move(draft, f"{folder}/released")


def released(root: str) -> str:
    """The folder of the published layers."""
    system, folder = arrow_filesystem(root)
    with system.open_input_stream(f"{folder}/released") as file:
        return f"{root}/{file.read().decode()}"


def _failures(layer: str, observed: Observation, written: DataFrame, rows: int) -> dict[tuple[str, str, str], int]:
    """The failure counts of a layer of so many ``rows``.  Tasks that ran again after a lost executor count twice; then it is counted anew."""
    found = observed.get
    if found["rows"] != rows:
        found = written.agg(*qa.check_counts(layer)).first().asDict()
    return {check: found["/".join(check)] for check in qa.DECLARED_CHECKS if "/".join(check) in found}


def release_layers(
    spark: SparkSession, raw: DataFrame, root: str, as_of: dt.datetime = DEFAULT_AS_OF, blocking: Collection[tuple[str, str, str]] = qa.DECLARED_CHECKS
) -> DataFrame:
    """Builds silver (current state) and gold from ``raw`` and publishes them below ``root`` if all ``blocking`` checks pass.

    Returns one row for each declared check.
    """
    use_utc(spark)
    release = f"release-{uuid.uuid4().hex}"
    build, seen = f"{root}/{release}", {layer: Observation() for layer in ("bronze", "silver", "gold")}
    bronze = bz.bronze_events(raw, with_after_image=True)
    silver = sv.silver_current_state(bronze.observe(seen["bronze"], *qa.check_counts("bronze")), as_of)
    st.write_partitioned(silver.observe(seen["silver"], *qa.check_counts("silver")), st.silver_path(build))
    silver = st.read_silver(spark, st.silver_path(build))
    st.write_partitioned(gd.gold_daily_device(silver, as_of).observe(seen["gold"], *qa.check_counts("gold")), st.gold_path(build))
    failures = {("silver", "unique", "event_id"): qa.check_unique(silver, "event_id").count()}
    gold = st.read_gold(spark, st.gold_path(build))
    for layer, written, stored in (("bronze", bronze, raw), ("silver", silver, silver), ("gold", gold, gold)):
        failures |= _failures(layer, seen[layer], written, stored.count())  # file footers hold the number of rows
    passed = all(failures[check] == 0 for check in blocking)
    if passed:
        publish(root, release)
    return spark.createDataFrame([(*check, failures[check], failures[check] == 0, passed) for check in qa.DECLARED_CHECKS], CHECK_RESULTS)


def release_checked_layers(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, blocking: Collection[tuple[str, str, str]] = qa.DECLARED_CHECKS
) -> DataFrame:
    """New layers from the landed changes, published in place of the stored ones only if the data checks pass; returns the checks.

    The stored layers are copied once into a folder of releases, so that they can be replaced.
    """
    use_utc(spark)
    root = new_run_dir(spark, "releases")
    st.write_partitioned(read_table(spark, folder, CLEAN_EVENTS), st.silver_path(f"{root}/first"))
    st.write_partitioned(read_table(spark, folder, DEVICE_DAY_STATS), st.gold_path(f"{root}/first"))
    publish(root, "first")
    return release_layers(spark, read_table(spark, folder, RAW_EVENTS), root, as_of, blocking)
