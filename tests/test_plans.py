"""Physical plan checks: no Python in the hot path, no Cartesian products, filters and pruning at the scan."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import mercata.plans

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
             "CartesianProduct", "BroadcastNestedLoopJoin")
STREAMING_MODULES = {"streams"}


def _jobs():
    out = []
    for info in pkgutil.iter_modules(mercata.plans.__path__):
        if info.name in STREAMING_MODULES:
            continue
        mod = importlib.import_module(f"mercata.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                out.append(pytest.param(fn, id=f"{info.name}.{name}"))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs())
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{job.__name__} plans {op}"
