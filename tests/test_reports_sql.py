"""Every report job against its DuckDB reference SQL, on the sf0.01 tables and on the odd tables."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from postpulse.plans import reports
from postpulse.plans import reports_sql

SQL_NAMES = {"clean_text": "CLEAN_TEXT_QUERY_SQL", "calendar_date": "CALENDAR_DATE_QUERY_SQL"}
JOBS = sorted(
    name for name in dir(reports)
    if not name.startswith("_") and hasattr(reports_sql, SQL_NAMES.get(name, name.upper() + "_SQL"))
    and callable(getattr(reports, name)) and getattr(getattr(reports, name), "__module__", "") == reports.__name__
)


@pytest.fixture(scope="module")
def duck_cons(data_root):
    return {folder: duck(os.path.join(data_root, folder)) for folder in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_root, duck_cons, folder, name):
    tables = os.path.join(data_root, folder)
    cols, got = spark_rows(getattr(reports, name)(spark, tables))
    want = duck_rows(duck_cons[folder], getattr(reports_sql, SQL_NAMES.get(name, name.upper() + "_SQL")), cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
