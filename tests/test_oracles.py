"""Every job with a SQL statement of its result beside it must return exactly what the SQL returns."""

import importlib
import pkgutil

import pytest

import caresight.plans
import caresight.streaming
from tests.oracle import assert_same


def _modules():
    for pkg in (caresight.plans, caresight.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            yield importlib.import_module(f"{pkg.__name__}.{info.name}")


def _pairs():
    out = []
    for mod in _modules():
        for name in dir(mod):
            if name.endswith("_SQL") and isinstance(getattr(mod, name), str):
                job = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, name), id=job.__name__))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_its_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_its_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
