"""Valuation queries against their reference SQL, on a scale folder and on odd rows."""

from __future__ import annotations

import pytest

from areametrics.plans import valuation as V
from tests.oracle import assert_same_rows

CASES = [
    (V.valuation_clean, V.VALUATION_CLEAN_SQL),
    (V.valuation_rejects, V.VALUATION_REJECTS_SQL),
    (V.valuation_parcel_year_merge, V.VALUATION_PARCEL_YEAR_MERGE_SQL),
    (V.valuation_aligned_years, V.VALUATION_ALIGNED_YEARS_SQL),
    (V.valuation_parcel_growth, V.VALUATION_PARCEL_GROWTH_SQL),
    (V.valuation_latest_location, V.VALUATION_LATEST_LOCATION_SQL),
    (V.valuation_parcel_mean_growth, V.VALUATION_PARCEL_MEAN_GROWTH_SQL),
    (V.valuation_growth_by_zip, V.VALUATION_GROWTH_BY_ZIP_SQL),
    (V.valuation_yearly_growth_by_zip, V.VALUATION_YEARLY_GROWTH_BY_ZIP_SQL),
    (V.valuation_sigma_tiers, V.VALUATION_SIGMA_TIERS_SQL),
    (V.valuation_neighbour_growth, V.VALUATION_NEIGHBOUR_GROWTH_SQL),
    (V.valuation_summary_statistics, V.VALUATION_SUMMARY_STATISTICS_SQL),
    (V.valuation_value_bands, V.VALUATION_VALUE_BANDS_SQL),
    (V.valuation_value_counts, V.VALUATION_VALUE_COUNTS_SQL),
    (V.valuation_value_extremes, V.VALUATION_VALUE_EXTREMES_SQL),
    (V.valuation_length_counts, V.VALUATION_LENGTH_COUNTS_SQL),
    (V.valuation_malformed_keys, V.VALUATION_MALFORMED_KEYS_SQL),
    (V.valuation_growth_forecast, V.VALUATION_GROWTH_FORECAST_SQL),
    (V.valuation_taxclass_value_share, V.VALUATION_TAXCLASS_VALUE_SHARE_SQL),
    (V.valuation_comparables, V.VALUATION_COMPARABLES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_scale_folder(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sql, sf_small, rel=1e-8)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir, rel=1e-8)
