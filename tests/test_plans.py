"""Physical plan checks: no all-pairs joins, per-group limits before the shuffle, pruned scans."""

from __future__ import annotations

from areametrics.plans import permits, requests, valuation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geocoding_has_no_cartesian_or_nested_loop_join(spark, sf_tiny):
    plan = _plan(permits.nearest_zip_centroids(spark, sf_tiny))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_top_n_uses_window_group_limit(spark, sf_tiny):
    plan = _plan(requests.requests_top_complaints(spark, sf_tiny))
    assert "WindowGroupLimit" in plan


def test_request_scan_reads_only_needed_columns(spark, sf_tiny):
    plan = _plan(requests.requests_city_counts(spark, sf_tiny))
    assert "resolution_description" not in plan and "descriptor" not in plan


def test_no_python_evaluation_in_jobs(spark, sf_tiny):
    for df in (requests.requests_clean(spark, sf_tiny), permits.permits_geocoded(spark, sf_tiny),
               valuation.valuation_growth_by_zip(spark, sf_tiny)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_does_not_shuffle_requests(spark, sf_tiny):
    plan = _plan(requests.requests_clean(spark, sf_tiny))
    assert "BroadcastHashJoin" in plan
    # the only shuffle de-duplicates the small served-zip lookup before it is broadcast
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert all("_served_zip" in line for line in exchanges)


def test_valuation_panel_shuffles_once_by_parcel(spark, sf_tiny):
    plan = _plan(valuation.valuation_parcel_mean_growth(spark, sf_tiny))
    assert plan.count("Exchange hashpartitioning") == 1


def test_filters_reach_the_scans(spark, sf_tiny):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(requests.requests_top_complaints(spark, sf_tiny))
    assert "IsNotNull(closed_date)" in plan and "IsNotNull(incident_zip)" in plan
    plan = _plan(valuation.valuation_growth_by_zip(spark, sf_tiny))
    assert "GreaterThanOrEqual(fullval,10000)" in plan and "IsNotNull(taxclass)" in plan


def test_geocoding_reads_permits_once_and_shuffles_points_only_to_make_them_distinct(spark, sf_tiny):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(permits.nearest_zip_centroids(spark, sf_tiny))
        assert plan.count("Exchange hashpartitioning") == 1
        plan = _plan(permits.permits_geocoded(spark, sf_tiny))
        assert plan.count("permit_filings") == 1
        shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert all("_gy" in line for line in shuffled)  # the lists of near centroids, which are broadcast
        for query in (permits.permits_cost_tiers, permits.permits_keyword_counts):
            assert _plan(query(spark, sf_tiny)).count("permit_filings") <= 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
