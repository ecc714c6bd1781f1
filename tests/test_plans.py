"""Plan checks: no Python in the hot paths, filters and columns pushed into scans, partial aggregation."""

import importlib
import inspect
import os

import pytest

from sensorflow.operators import bronze as bz
from sensorflow.operators import ingest as ig
from sensorflow.operators import silver as sv
from sensorflow.plans import dashboard, export, layers
from sensorflow.sources.tables import RAW_EVENTS, READING_MESSAGES, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layers_have_no_python_and_partial_aggregation(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    plan = _plan(layers.gold_from_raw(spark, folder))
    assert "Python" not in plan
    assert plan.count("HashAggregate") >= 2  # partial and final
    silver = _plan(sv.silver_events_log(bz.bronze_events(read_table(spark, folder, RAW_EVENTS))))
    assert "Exchange" not in silver and "Python" not in silver  # the change log is a map-only stage


def test_written_rows_are_shuffled_at_most_once(spark, data_root):
    """Jobs that write return a scan of what they wrote, so the plans of the written rows are checked here."""
    folder = os.path.join(data_root, "sf0.01")
    messages = read_table(spark, folder, READING_MESSAGES)
    validated = _plan(ig.validate_messages(messages))
    assert "Exchange" not in validated and "Python" not in validated
    current = _plan(sv.silver_current_state(bz.bronze_events(read_table(spark, folder, RAW_EVENTS), with_after_image=True)))
    assert current.count("Exchange") == 1 and "Python" not in current


def test_dashboard_time_filter_reaches_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    df = dashboard.kpi_event_count(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp" in plan
    assert "ReadSchema: struct<event_timestamp:timestamp>" in plan


def test_export_window_reads_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    df = export.export_records(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "cdc_processed_at" not in plan.split("ReadSchema:")[-1].split("\n")[0]


def _jobs():
    found = []
    for module_name in ("layers", "checks", "dashboard", "capture", "ingest", "export", "medallion"):
        module = importlib.import_module(f"sensorflow.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and names[:2] == ["spark", "folder"] and optional_rest:
                found.append(pytest.param(fn, id=f"{module_name}.{name}"))
    return found


@pytest.mark.parametrize("job", _jobs())
def test_returned_plans_stay_on_the_jvm(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
