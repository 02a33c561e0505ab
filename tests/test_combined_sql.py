"""Cross-track reports and streams against their reference SQL."""

from __future__ import annotations

import pytest

from areametrics.plans import combined as C
from areametrics.plans import merge as M
from areametrics.streaming import permits as SP
from areametrics.streaming import requests as SR
from tests.oracle import assert_same_rows

CASES = [
    (C.zip_year_activity_report, C.ZIP_YEAR_ACTIVITY_SQL),
    (C.borough_year_summary_report, C.BOROUGH_YEAR_SUMMARY_SQL),
    (C.zip_metric_correlations_report, C.ZIP_METRIC_CORRELATIONS_SQL),
    (M.permits_zip_summary, M.PERMITS_ZIP_SUMMARY_SQL),
    (M.zip_profile_report, M.ZIP_PROFILE_SQL),
    (SR.requests_stream_clean, SR.REQUESTS_STREAM_CLEAN_SQL),
    (SR.requests_stream_latest_state, SR.REQUESTS_STREAM_LATEST_STATE_SQL),
    (SR.requests_stream_hourly_closures, SR.REQUESTS_STREAM_HOURLY_CLOSURES_SQL),
    (SR.requests_stream_daily_surges, SR.REQUESTS_STREAM_DAILY_SURGES_SQL),
    (SR.requests_stream_bursts, SR.REQUESTS_STREAM_BURSTS_SQL),
    (SP.permits_stream_geocoded, SP.PERMITS_STREAM_GEOCODED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_scale_folder(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sql, sf_small, rel=1e-8)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir, rel=1e-8)
