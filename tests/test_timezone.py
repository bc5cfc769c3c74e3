"""Reports on timestamps without zone give the same rows whatever the session
time zone."""

from __future__ import annotations

import pytest

from ledgermatch import queries as q

from conftest import data_dir, spark_rows


@pytest.mark.parametrize("name", ["rfm_scores", "failure_rate_by_hour", "daily_trend", "cohort_retention",
                                  "processing_delays", "stream_hourly_failure_rate"])
def test_same_rows_in_any_zone(spark, name):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = spark_rows(getattr(q, name)(spark, root))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = spark_rows(getattr(q, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
