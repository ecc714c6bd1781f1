"""Declarative data checks: each returns its violations, and passes when there are none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.severity import AQI_LABELS


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found in more than one row, with their row counts."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str] = AQI_LABELS) -> DataFrame:
    """Non-NULL values outside ``values`` (exact text), with counts; NULL passes."""
    outside = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return outside.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))


# The declared checks: (layer, check, column); accepted values use the AQI labels.
DECLARED_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("bronze", "not_null", "event_id"),
    ("bronze", "not_null", "device_id"),
    ("silver", "not_null", "event_id"),
    ("silver", "not_null", "device_id"),
    ("silver", "not_null", "event_timestamp"),
    ("silver", "unique", "event_id"),
    ("silver", "accepted_values", "aqi_severity"),
    ("gold", "not_null", "device_id"),
    ("gold", "not_null", "event_date"),
    ("gold", "not_null", "total_readings"),
)


def check_counts(layer: str, accepted: Sequence[str] = AQI_LABELS) -> list[Column]:
    """Aggregates of a layer's rows: all ``rows``, and the failures of each declared check that needs no shuffle, named by the check."""
    counts = [F.count(F.lit(1)).alias("rows")]
    for check in DECLARED_CHECKS:
        column = F.col(check[2])
        if check[:2] == (layer, "not_null"):
            counts.append(F.count_if(column.isNull()).alias("/".join(check)))
        elif check[:2] == (layer, "accepted_values"):
            counts.append(F.size(F.collect_set(F.when(~column.isin(list(accepted)), column))).alias("/".join(check)))
    return counts


def _failure_counts(layer: str, df: DataFrame, checks, accepted: Sequence[str]) -> DataFrame:
    """One pass over a table for its NULL and accepted-value checks, unpivoted to one row per check."""
    aggs = []
    for i, (_, check, column) in enumerate(checks):
        if check == "not_null":
            aggs.append(F.count_if(F.col(column).isNull()).alias(f"c{i}"))
        elif check == "accepted_values":
            bad = F.when(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)), F.col(column))
            aggs.append(F.count_distinct(bad).alias(f"c{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), F.col(f"c{i}").alias("failures"))
        for i, (_, check, column) in enumerate(checks)
    ]
    return wide.select(F.lit(layer).alias("layer"), F.inline(F.array(*rows)))


def quality_suite(
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    checks: Sequence[tuple[str, str, str]] = DECLARED_CHECKS,
    accepted: Sequence[str] = AQI_LABELS,
) -> DataFrame:
    """Runs every check and reports one row per check with its failure count; a failing check stops nothing."""
    tables = {"bronze": bronze, "silver": silver, "gold": gold}
    parts = []
    for layer, df in tables.items():
        scan_checks = [c for c in checks if c[0] == layer and c[1] in ("not_null", "accepted_values")]
        if scan_checks:
            parts.append(_failure_counts(layer, df, scan_checks, accepted))
        for _, check, column in (c for c in checks if c[0] == layer and c[1] == "unique"):
            dupes = check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(
                dupes.select(
                    F.lit(layer).alias("layer"),
                    F.lit(check).alias("check_name"),
                    F.lit(column).alias("column_name"),
                    "failures",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", "check_name", "column_name", "failures", (F.col("failures") == 0).alias("passed"))
