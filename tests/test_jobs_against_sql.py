"""Check that every job with a reference SQL query matches the DuckDB result exactly."""

import importlib
import pkgutil

import pytest

from stayrisk import plans
from tests.support import assert_matches_sql

TABLES = ["awkward", "sf0.001"]


def discover_sql_jobs():
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name.endswith("_sql"):
            sql_module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            job_module = importlib.import_module(
                sql_module.__name__.removesuffix("_sql")
            )
            for name, job in vars(job_module).items():
                is_defined_in_module = (
                    getattr(job, "__module__", None) == job_module.__name__
                )
                if is_defined_in_module and hasattr(sql_module, name.upper()):
                    yield pytest.param(job, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("job", "sql"), list(discover_sql_jobs()))
def test_job_matches_sql(result, data_dir, sql):
    assert_matches_sql(result, data_dir, sql)
