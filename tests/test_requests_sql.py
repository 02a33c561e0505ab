"""Service-request queries against their reference SQL, on a scale folder and on odd rows."""

from __future__ import annotations

import pytest

from areametrics.plans import requests as R
from tests.oracle import assert_same_rows

CASES = [
    (R.requests_clean, R.REQUESTS_CLEAN_SQL),
    (R.requests_rejects, R.REQUESTS_REJECTS_SQL),
    (R.requests_type_counts, R.REQUESTS_TYPE_COUNTS_SQL),
    (R.requests_top_complaints, R.REQUESTS_TOP_COMPLAINTS_SQL),
    (R.requests_slowest_complaints, R.REQUESTS_SLOWEST_COMPLAINTS_SQL),
    (R.requests_completion_time, R.REQUESTS_COMPLETION_TIME_SQL),
    (R.requests_wide_complaint_counts, R.REQUESTS_WIDE_COMPLAINT_COUNTS_SQL),
    (R.requests_wide_completion_time, R.REQUESTS_WIDE_COMPLETION_TIME_SQL),
    (R.requests_wide_slowest_complaints, R.REQUESTS_WIDE_SLOWEST_COMPLAINTS_SQL),
    (R.requests_completion_tiers, R.REQUESTS_COMPLETION_TIERS_SQL),
    (R.requests_city_counts, R.REQUESTS_CITY_COUNTS_SQL),
    (R.requests_complaint_type_variants, R.REQUESTS_COMPLAINT_TYPE_VARIANTS_SQL),
    (R.requests_date_anomalies, R.REQUESTS_DATE_ANOMALIES_SQL),
    (R.requests_profile_ranges, R.REQUESTS_PROFILE_RANGES_SQL),
    (R.requests_daily_surges, R.REQUESTS_DAILY_SURGES_SQL),
    (R.zip_centroid_refit, R.REQUESTS_ZIP_CENTROID_REFIT_SQL),
    (R.requests_daily_open_backlog, R.REQUESTS_DAILY_OPEN_BACKLOG_SQL),
    (R.requests_latest_state, R.REQUESTS_LATEST_STATE_SQL),
    (R.requests_version_history, R.REQUESTS_VERSION_HISTORY_SQL),
    (R.requests_late_closures, R.REQUESTS_LATE_CLOSURES_SQL),
    (R.requests_repeat_locations, R.REQUESTS_REPEAT_LOCATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_scale_folder(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)
