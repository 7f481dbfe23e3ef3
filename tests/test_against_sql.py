"""Every job with a ``<NAME>_SQL`` constant must return the same bag of rows as DuckDB.

The SQL is an independent statement of each result over the raw tables; the
comparison runs on the sf0.01 tables and on the small table set with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import mercata.plans
from tests.helpers import assert_same_bag, duck_rows, spark_rows


def _pairs():
    out = []
    for mod_info in pkgutil.iter_modules(mercata.plans.__path__):
        mod = importlib.import_module(f"mercata.plans.{mod_info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, attr), id=f"{mod_info.name}.{job.__name__}"))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, dataset, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    df = job(spark, folder)
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    assert_same_bag(spark_rows(df), expected, job.__name__)
