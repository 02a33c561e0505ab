"""The zip profile merge and the generic operators (all hand-built rows are made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areametrics.operators import aggregates, columns, joins, profiling
from areametrics.plans import merge, requests
from areametrics.sources.tables import load_table


def test_zip_profile_matches_its_parts(spark, sf_small):
    profile = merge.zip_profile_report(spark, sf_small, match_borough=True)
    assert len(profile.columns) == 101
    zips = load_table(spark, sf_small, "zip_areas")
    completion = requests.wide_completion_time(requests.completion_time(
        requests.clean(load_table(spark, sf_small, "service_requests"), zips)))
    expected = {f"{r.incident_zip:05d}": r["2015_job_time"] for r in completion.collect()}
    rows = profile.select("postcode", "2015_job_time").collect()
    assert rows and all(r["2015_job_time"] == expected.get(r.postcode) for r in rows)
    loose = merge.zip_profile_report(spark, sf_small, match_borough=False)
    assert loose.count() >= profile.count()


def test_period_operators_never_bridge_gaps(spark):
    df = spark.createDataFrame([("a", 2010, 100.0), ("a", 2011, 110.0), ("a", 2013, 200.0), ("b", 2011, 50.0)],
                               "k string, year int, v double")
    got = {(r.k, r.year): (r.delta, r.growth) for r in aggregates.period_growth(
        aggregates.period_delta(df, ["k"], "year", "v"), ["k"], "year", "v").collect()}
    assert got[("a", 2011)] == (10.0, pytest.approx(0.1))
    assert got[("a", 2013)] == (None, None) and got[("a", 2010)] == (None, None)
    means = {r.k: r.growth_avg for r in aggregates.mean_growth(df, ["k"], "year", "v").collect()}
    assert means == {"a": pytest.approx(0.1), "b": None}
    wide = aggregates.align_periods(df, "k", "year", "v", [2010, 2011, 2012]).where(F.col("k") == "a").first()
    assert (wide.v_2010, wide.v_2011, wide.v_2012) == (100.0, 110.0, None)


def test_profiling_operators(spark):
    df = spark.createDataFrame([(1, "ab"), (5, None), (None, "abcd"), (5, "")], "n int, s string")
    assert profiling.row_count(df).first().rows == 4
    mm = profiling.min_max(df, ["n"], ["s"]).first()
    assert (mm.min_n, mm.max_n, mm.min_s_len, mm.max_s_len) == (1, 5, 0, 4)
    assert {r.n: r.rows for r in profiling.value_counts(df, "n").collect()} == {1: 1, 5: 2, None: 1}
    assert {r.length: r.rows for r in profiling.length_counts(df, "s").collect()} == {2: 1, None: 1, 4: 1, 0: 1}
    missing = profiling.missing_counts(df, ["s"]).first()
    assert (missing.s_missing, missing.s_present) == (1, 2)
    ext = profiling.extremes(df, "n", 1, descending=True).first()
    assert (ext.position, ext.n) == (1, 5)
    summary = profiling.summarize(df, ["n"], exact=True).first()
    assert summary["count"] == 3 and summary.p50 == 5.0 and summary["min"] == 1.0


def test_join_helpers(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 10), ("x", 20), ("y", 30)], "k string, b int")
    merged = {r.k: (r.a, r.b) for r in joins.inner_merge([a, b], "k").collect()}
    assert merged == {None: (1, 10), "x": (2, 20)}
    pts = spark.createDataFrame([(1.0000004, 2.0)], "lon double, lat double")
    lookup = spark.createDataFrame([(1.0, 2.0, "z")], "lon double, lat double, zip string")
    assert joins.join_on_rounded(pts, lookup, ["lon", "lat"]).first().zip == "z"
    spine = spark.createDataFrame([("x", 1)], "key string, v int")
    other = spark.createDataFrame([("x", 5)], "other_key string, w int")
    out = joins.left_merge(spine, "key", [(other, "other_key")])
    assert out.columns == ["key", "v", "w"] and out.first().w == 5


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2)], "`Created Date` int, `X Coordinate (State Plane)` int")
    assert columns.normalize_names(df).columns == ["created_date", "x_coordinate_state_plane"]
    assert columns.suffix_columns(columns.normalize_names(df), ["created_date"], "_cnt").columns == \
        ["created_date", "x_coordinate_state_plane_cnt"]


def test_quantile_methods_agree_on_small_input(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "v double")
    disc = profiling.quantiles(df, "v", method="disc").first()
    approx = profiling.quantiles(df, "v").first()
    assert (disc.p25, disc.p50, disc.p75) == (25.0, 50.0, 75.0)
    assert (approx.p25, approx.p50, approx.p75) == (25.0, 50.0, 75.0)
