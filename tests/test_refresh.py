"""The report refresh: every table equals its own job, and a failed run leaves the last tables readable."""

import os
import uuid

import pytest

from postpulse.plans import refresh, reports


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _bag(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_refresh_writes_each_report(spark, tables, tmp_path):
    out = str(tmp_path / "reports")
    counts = {r["table_name"]: r["rows"] for r in refresh.refresh_reports(spark, tables, out).collect()}
    assert set(counts) == set(refresh.TABLES)
    for name in ("daily_sentiment_trend", "sentiment_counts", "engagement_report", "minmax_scale",
                 "sentiment_price_association"):
        got = refresh.read_report(spark, out, name)
        want = getattr(reports, name)(spark, tables).select(*got.columns)
        assert _bag(got) == _bag(want), name
        assert counts[name] == got.count()


def test_failed_run_keeps_previous_tables(spark, tables, tmp_path):
    out = str(tmp_path / "reports")
    refresh.refresh_reports(spark, tables, out)
    before = refresh.current_run(spark, out)
    with pytest.raises(Exception):
        refresh.refresh_reports(spark, os.path.join(str(tmp_path), "missing-" + uuid.uuid4().hex), out)
    assert refresh.current_run(spark, out) == before
    assert refresh.read_report(spark, out, "sentiment_counts").count() == 3
