"""Every job that has a DuckDB statement beside it must return the same rows."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import sensorflow.plans as plans
from tests.compare import assert_same


def _pairs():
    found = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"sensorflow.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                job = getattr(module, name, None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=f"{info.name}.{name}"))
    return found


SCALES = os.environ.get("SENSORFLOW_TEST_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("folder", SCALES)
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_duckdb(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), path, sql)
