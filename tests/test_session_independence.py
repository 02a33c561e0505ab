"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest

from areametrics.plans import combined, permits, requests, valuation
from areametrics.streaming import requests as request_streams
from tests.oracle import assert_same_rows

CASES = [
    (requests.requests_clean, requests.REQUESTS_CLEAN_SQL),
    (requests.requests_daily_open_backlog, requests.REQUESTS_DAILY_OPEN_BACKLOG_SQL),
    (requests.requests_daily_surges, requests.REQUESTS_DAILY_SURGES_SQL),
    (requests.requests_late_closures, requests.REQUESTS_LATE_CLOSURES_SQL),
    (request_streams.requests_stream_hourly_closures, request_streams.REQUESTS_STREAM_HOURLY_CLOSURES_SQL),
    (permits.permits_cost_tiers, permits.PERMITS_COST_TIERS_SQL),
    (valuation.valuation_growth_by_zip, valuation.VALUATION_GROWTH_BY_ZIP_SQL),
    (combined.zip_year_activity_report, combined.ZIP_YEAR_ACTIVITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_other_zone_and_lenient_mode(spark, odd_dir, query, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = query(spark, odd_dir)
        # rows are collected in UTC so timestamps compare as UTC wall-clock values
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert_same_rows(df, sql, odd_dir, rel=1e-8)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.ansi.enabled", "true")
