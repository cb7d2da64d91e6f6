"""Every job with check SQL returns what DuckDB computes from the same tables."""

import importlib

import pytest

from tests.oracle import assert_same

MODULES = ("summaries", "profiles", "quality", "series", "analysis", "feeds", "streams", "network", "models")


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"footfall.jobs.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and name.isupper() and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=fn.__name__))
    return out


CASES = _cases()


def test_cases_found():
    assert len(CASES) >= 50


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_duckdb_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
