"""Every job with a SQL statement of its result agrees with DuckDB on real and odd data."""

import os

import pytest

from changeflow.compare import diff, duckdb_rows, same_rows, spark_rows
from changeflow.plans import audit, clicks, music, pageviews, records, reminders, shop, shop_reports, words

MODULES = [clicks, words, music, shop, pageviews, records, reminders, audit, shop_reports]


def _pairs():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, name), id=f"{mod.__name__.rsplit('.', 1)[1]}.{fn.__name__}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", list(_pairs()))
def test_job_matches_sql(spark, data_root, folder, fn, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder under the test data")
    got = spark_rows(fn(spark, base))
    want = duckdb_rows(sql, base)
    assert same_rows(got, want), diff(got, want)
