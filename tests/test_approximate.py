"""Approximate queries checked against exact brute-force answers within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from areametrics.plans import permits, requests, valuation
from areametrics.sources.tables import load_table


def test_job_time_quantiles_within_rank_tolerance(spark, sf_small):
    approx = {(r.incident_zip, r.complaint_type): r for r in
              requests.requests_approx_job_time_quantiles(spark, sf_small).collect()}
    cleaned = requests.requests_clean(spark, sf_small).where(F.col("job_time").isNotNull())
    w = Window.partitionBy("incident_zip", "complaint_type").orderBy("job_time")
    ranked = cleaned.select("incident_zip", "complaint_type", "job_time",
                            F.row_number().over(w).alias("pos")).collect()
    groups: dict = {}
    for r in ranked:
        groups.setdefault((r.incident_zip, r.complaint_type), []).append(r.job_time)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        n = len(values)
        assert approx[key].rows == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, approx[key].p50), (0.9, approx[key].p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= tol, (key, q)


def test_frequent_types_include_all_heavy_and_no_light(spark, sf_small):
    got = {(r.year, r.complaint_type): r.approx_count
           for r in requests.requests_approx_top_complaint_types(spark, sf_small).collect()}
    cleaned = requests.requests_clean(spark, sf_small).where(F.col("year").between(2010, 2019))
    exact = cleaned.groupBy("year", "complaint_type").count().collect()
    totals: dict = {}
    for r in exact:
        totals[r.year] = totals.get(r.year, 0) + r["count"]
    for r in exact:
        n = totals[r.year]
        key = (r.year, r.complaint_type)
        if r.complaint_type is not None and r["count"] >= 0.01 * n:
            assert key in got and abs(got[key] - r["count"]) <= 0.001 * n
        if r["count"] < 0.009 * n:
            assert key not in got


def test_approx_distinct_jobs_within_five_percent(spark, sf_small):
    approx = permits.permits_approx_distinct_jobs(spark, sf_small)
    geo = permits.permits_geocoded(spark, sf_small).withColumn("year", F.year("permitted_date"))
    exact = geo.where(F.col("year").isNotNull()).groupBy("zip1", "job_type", "year").agg(
        F.count_distinct("job_num").alias("exact"))
    joined = exact.join(approx, [exact.zip1.eqNullSafe(approx.zip1), exact.job_type.eqNullSafe(approx.job_type),
                                 exact.year == approx.year], "full")
    bad = joined.where(F.col("exact").isNull() | F.col("approx_jobs").isNull() |
                       (F.abs(F.col("exact") - F.col("approx_jobs")) > F.greatest(F.lit(2), 0.05 * F.col("exact"))))
    assert bad.count() == 0


def test_approx_parcel_tiers_differ_only_near_cuts(spark, sf_small):
    from areametrics.operators.tiers import tier_by_quartile
    approx = valuation.valuation_approx_parcel_tiers(spark, sf_small)
    rows = valuation.valuation_parcel_mean_growth(spark, sf_small).where(F.col("growth_avg").isNotNull())
    exact = tier_by_quartile(rows.select("bble", "growth_avg"), "growth_avg", name="exact")
    n = rows.count()
    w = Window.orderBy("growth_avg")
    ranked = exact.withColumn("pos", F.row_number().over(w)).join(approx.select("bble", "tier"), "bble")
    for r in ranked.where(F.col("tier") != F.col("exact")).collect():
        assert min(abs(r.pos - q * n) for q in (0.25, 0.5, 0.75)) <= 0.005 * n + 1


def test_duration_model_beats_median_on_held_out_rows(spark, sf_small):
    from areametrics.plans.models import request_duration_model
    rows = {r.split: r for r in request_duration_model(spark, sf_small).collect()}
    assert rows["test"].rows > 0 and rows["train"].rows > rows["test"].rows
    assert rows["test"].mae_days < rows["test"].baseline_mae_days


def test_forecast_recovers_exact_exponential_trend(spark):
    from tests.builders import values_df
    # made-up parcels whose mean value grows exactly 10% a year
    rows = [{"bble": f"10000000{i:02d}", "year": f"{y}/{(y + 1) % 100:02d}", "fullval": int(100_000 * 1.1 ** (y - 2010))}
            for i in range(2) for y in range(2010, 2015)]
    merged = valuation.parcel_year_merge(valuation.clean(values_df(spark, rows)))
    r = valuation.growth_forecast(merged).first()
    assert r.years_used == 5 and abs(r.annual_rate - 0.1) < 1e-4
    assert abs(r.forecast_2019 / (100_000 * 1.1 ** 9) - 1) < 1e-4


def test_zip_areas_are_read_by_name(spark, sf_tiny):
    assert load_table(spark, sf_tiny, "zip_areas").columns == ["zip", "boro", "latitude", "longitude",
                                                                "serves_requests"]


def test_agency_completion_against_exact_values(spark, sf_small):
    got = {(r.agency, r.year): r for r in requests.requests_agency_completion(spark, sf_small).collect()}
    cleaned = requests.requests_clean(spark, sf_small).where(
        F.col("year").between(2010, 2019) & F.col("job_time").isNotNull())
    groups: dict = {}
    for r in cleaned.select("agency", "year", "job_time").collect():
        groups.setdefault((r.agency, r.year), []).append(r.job_time)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.requests == n
        assert math.isclose(row.avg_job_time, sum(values) / n, rel_tol=1e-9)
        assert math.isclose(row.share_within_week, sum(v <= 7 for v in values) / n, rel_tol=1e-12)
        positions = [i + 1 for i, v in enumerate(values) if v == row.median_job_time]
        assert positions and min(abs(p - math.ceil(0.5 * n)) for p in positions) <= max(1, n // 1000)


def test_late_closures_are_the_rows_the_stream_sets_aside(spark, sf_tiny):
    import tempfile
    from areametrics.streaming import requests as request_streams
    work = tempfile.mkdtemp(prefix="late-")
    zips = load_table(spark, sf_tiny, "zip_areas")
    request_streams.hourly_closures_stream(spark, f"{sf_tiny}/service_requests.parquet", zips, f"{work}/out",
                                           f"{work}/ck").awaitTermination()
    late = request_streams.hourly_closures_late(spark, f"{work}/out").select("unique_key", "loaded_at")
    batch = requests.requests_late_closures(spark, sf_tiny).select("unique_key", "loaded_at")
    assert late.exceptAll(batch).count() == 0 and batch.exceptAll(late).count() == 0
