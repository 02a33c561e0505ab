"""Permit queries against their reference SQL, on a scale folder and on odd rows."""

from __future__ import annotations

import pytest

from areametrics.plans import permits as P
from tests.oracle import assert_same_rows

CASES = [
    (P.permits_load, P.PERMITS_LOAD_SQL),
    (P.permits_current_documents, P.PERMITS_CURRENT_DOCUMENTS_SQL),
    (P.permits_clean, P.PERMITS_CLEAN_SQL),
    (P.permits_rejects, P.PERMITS_REJECTS_SQL),
    (P.permits_profile_ranges, P.PERMITS_PROFILE_RANGES_SQL),
    (P.permits_category_counts, P.PERMITS_CATEGORY_COUNTS_SQL),
    (P.permit_distinct_coordinates, P.PERMIT_DISTINCT_COORDINATES_SQL),
    (P.nearest_zip_centroids, P.NEAREST_ZIP_CENTROIDS_SQL),
    (P.permits_geocoded, P.PERMITS_GEOCODED_SQL),
    (P.permits_area_geocoded, P.PERMITS_AREA_GEOCODED_SQL),
    (P.geocode_match_counts, P.GEOCODE_MATCH_COUNTS_SQL),
    (P.geocode_expanding_radius, P.GEOCODE_EXPANDING_RADIUS_SQL),
    (P.permits_job_count_deltas, P.PERMITS_JOB_COUNT_DELTAS_SQL),
    (P.permits_cost_deltas, P.PERMITS_COST_DELTAS_SQL),
    (P.permits_avg_cost_deltas, P.PERMITS_AVG_COST_DELTAS_SQL),
    (P.permits_cost_tiers, P.PERMITS_COST_TIERS_SQL),
    (P.permits_keyword_counts, P.PERMITS_KEYWORD_COUNTS_SQL),
    (P.permits_tag_year_counts, P.PERMITS_TAG_YEAR_COUNTS_SQL),
    (P.permits_floor_area_by_occupancy, P.PERMITS_FLOOR_AREA_BY_OCCUPANCY_SQL),
    (P.permits_subtotals, P.PERMITS_SUBTOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_scale_folder(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)
