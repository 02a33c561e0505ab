"""Hand-built cases for the rules that are easy to get wrong (all input rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from areametrics.functions.text import keyword_tags, parse_currency, squash_text
from areametrics.plans import permits, requests, valuation
from tests.builders import permits_df, requests_df, values_df, zip_areas_df


def test_request_cleaning_rules(spark):
    raw = requests_df(spark, [
        {"unique_key": 1, "created_date": "03/04/2015 01:00:00 PM", "closed_date": "03/06/2015 01:00:00 AM"},
        {"unique_key": 2, "created_date": "03/06/2015 01:00:00 AM", "closed_date": "03/04/2015 01:00:00 PM",
         "incident_zip": "10001.0"},
        {"unique_key": 3, "created_date": "12/31/2009 12:00:00 PM", "closed_date": "01/01/2010 12:00:00 PM"},
        {"unique_key": 4, "created_date": "x", "closed_date": "01/01/2015 12:00:00 AM"},
        {"unique_key": 5, "created_date": "01/01/2015 12:00:00 AM", "closed_date": None},
        {"unique_key": 6, "created_date": "01/01/2015 12:00:00 AM", "closed_date": "01/01/1900 12:00:00 AM"},
        {"unique_key": 7, "created_date": "01/01/2015 12:00:00 AM", "closed_date": "01/02/2015 12:00:00 AM",
         "incident_zip": "N/A"},
        {"unique_key": 8, "created_date": "01/01/2015 12:00:00 AM", "closed_date": "01/02/2015 12:00:00 AM",
         "incident_zip": "10001-1234"},
        {"unique_key": 9, "created_date": "01/01/2015 12:00:00 AM", "closed_date": "01/02/2015 12:00:00 AM",
         "incident_zip": "10065"},
        {"unique_key": 10, "created_date": "02/31/2015 12:00:00 AM", "closed_date": "2015-03-01T10:00:00"},
        {"unique_key": 11, "created_date": "01/01/2015 12:00:00 AM", "closed_date": "01/02/2015 12:00:00 AM",
         "city": " Long Island\tCity "},
    ])
    zips = zip_areas_df(spark)
    got = {r.unique_key: r for r in requests.clean(raw, zips).collect()}
    assert sorted(got) == [1, 2, 3, 4, 11]
    assert got[1].job_time == pytest.approx(1.5) and got[1].year == 2015
    assert got[2].job_time == pytest.approx(1.5) and got[2].incident_zip == 10001
    assert got[3].job_time == pytest.approx(1.0) and got[3].year == 2009 and got[3].closed_year == 2010
    assert got[4].job_time is None and got[4].year is None
    assert got[11].city == "longislandcity"
    reasons = {r.unique_key: r.reason for r in requests.rejects(raw, zips).collect()}
    assert reasons == {5: "closed_missing", 6: "closed_before_2010", 7: "zip_invalid", 8: "zip_invalid",
                       9: "zip_not_served", 10: "closed_missing"}


def test_times_do_not_depend_on_session_zone(spark):
    raw = requests_df(spark, [{"created_date": "03/10/2019 01:30:00 AM", "closed_date": "03/11/2019 01:30:00 AM"}])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = requests.clean(raw, zip_areas_df(spark)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.job_time == pytest.approx(1.0) and row.year == 2019


def test_text_and_money_functions(spark):
    df = spark.createDataFrame([("INSTALL NEW BOILER", "$12.50"), ("NEW DOOR, MODIFY WALL", "$$5$"),
                                ("REMOVE SIGN; DEBRIS REMOVAL", "$1,200.00"), ("RENEWAL", "-$5"),
                                ("RENOVATION", None), ("install", "$12.00$"), (None, "12")], "d string, c string")
    rows = df.select(keyword_tags("d").alias("k"), parse_currency("c").alias("v")).collect()
    assert [r.k for r in rows] == ["install,new", "modify,new", "remove,remove", "new", "", "", ""]
    assert [r.v for r in rows] == [12.5, 5.0, None, None, None, 12.0, 12.0]
    assert spark.createDataFrame([("Long Island City",)], "c string").select(squash_text("c")).first()[0] == \
        "longislandcity"


def test_top_five_ties_break_by_year_then_type(spark):
    raw = requests_df(spark, [
        {"unique_key": y, "created_date": f"06/01/{y} 10:00:00 AM", "closed_date": f"06/02/{y} 10:00:00 AM"}
        for y in range(2010, 2016)])
    top = requests.top_complaints(requests.clean(raw, zip_areas_df(spark)))
    assert sorted(r.year for r in top.collect()) == [2010, 2011, 2012, 2013, 2014]


def test_wide_fill_and_deltas_leave_gaps(spark):
    raw = requests_df(spark, [
        {"unique_key": 1, "created_date": "06/01/2010 10:00:00 AM", "closed_date": "06/02/2010 10:00:00 AM"},
        {"unique_key": 2, "created_date": "06/01/2012 10:00:00 AM", "closed_date": "06/02/2012 10:00:00 AM"}])
    wide = requests.wide_complaint_counts(requests.top_complaints(requests.clean(raw, zip_areas_df(spark))))
    row = wide.first()
    assert row["2010_incident_count"] == 1 and row["2011_incident_count"] == 0 and row["2012_incident_count"] == 1
    filings = permits_df(spark, [{"fully_permitted": "05/06/2010"}, {"fully_permitted": "05/06/2012"}])
    geo = permits.geocode(permits.clean(permits.load(filings)), zip_areas_df(spark))
    deltas = permits.job_count_deltas(geo).first()
    assert deltas["2011"] is None and deltas["delta_2011"] is None and deltas["delta_2012"] is None


def test_permit_window_is_strict_on_both_ends(spark):
    filings = permits_df(spark, [{"doc_num": i, "fully_permitted": d} for i, d in enumerate(
        ["12/31/2009", "01/01/2010", "07/30/2019", "07/31/2019", "7/30/2019", "2015-01-01"])])
    kept = sorted(r.permitted_date for r in permits.clean(permits.load(filings)).collect())
    assert kept == [dt.date(2010, 1, 1), dt.date(2019, 7, 30)]


def test_geocoding_two_nearest_within_radius(spark):
    points = spark.createDataFrame([(-74.00, 40.705), (-74.00, 40.68), (-74.00, 40.60)],
                                   "longitude double, latitude double")
    zips = zip_areas_df(spark)
    got = {r.latitude: (r.zip1, r.zip2) for r in permits.nearest_centroids(points, zips).collect()}
    assert got == {40.705: ("10001", "10002"), 40.68: ("10001", None), 40.60: (None, None)}


def test_geocoding_keeps_rows_without_coordinates(spark):
    filings = permits_df(spark, [{"doc_num": 1}, {"doc_num": 2, "gis_latitude": None, "gis_longitude": None},
                                 {"doc_num": 3}])
    geo = permits.geocode(permits.clean(permits.load(filings)), zip_areas_df(spark))
    got = {r.doc_num: r.zip1 for r in geo.collect()}
    assert got == {1: "10001", 2: None, 3: "10001"}


def test_keyword_report_requires_every_tag_and_keeps_null_zip(spark):
    tags = ["modify", "install", "new", "demolition", "no_change"]
    rows = []
    for i, t in enumerate(tags):
        rows.append({"zip1": "10001", "job_num": f"j{i}", "year": 2015, "job_descrip_keyword": t})
        rows.append({"zip1": None, "job_num": f"n{i}", "year": 2015, "job_descrip_keyword": t})
    rows.append({"zip1": "10002", "job_num": "x", "year": 2015, "job_descrip_keyword": "modify,install,new,demolition"})
    df = spark.createDataFrame([(r["zip1"], r["job_num"], dt.date(r["year"], 5, 1), r["job_descrip_keyword"])
                                for r in rows], "zip1 string, job_num string, permitted_date date, "
                                                "job_descrip_keyword string")
    got = {r.zip1: r["2015_new_cnt"] for r in permits.keyword_counts(df).collect()}
    assert got == {"10001": 1, None: 1}


def test_cost_counts_every_document_but_jobs_once(spark):
    filings = permits_df(spark, [{"doc_num": 1}, {"doc_num": 2}])
    geo = permits.geocode(permits.clean(permits.load(filings)), zip_areas_df(spark))
    assert permits.job_count_deltas(geo).first()["2015"] == 1
    assert permits.cost_deltas(geo).first()["2015"] == 200.0


def test_growth_rules(spark):
    raw = values_df(spark, [
        {"bble": "1000000001", "year": "2010/11", "fullval": 100_000},
        {"bble": "1000000001", "year": "2011/12", "fullval": 110_000},
        {"bble": "1000000001", "year": "2012/13", "fullval": 132_000},
        {"bble": "1000000002", "year": "2010/11", "fullval": 100_000},
        {"bble": "1000000002", "year": "2012/13", "fullval": 200_000},
        {"bble": "1000000003", "year": "2010/11", "fullval": 10_000},
        {"bble": "1000000003", "year": "2011/12", "fullval": 160_000},
        {"bble": "1000000004", "year": "2017/18", "fullval": 100_000, "postcode": "10001"},
        {"bble": "1000000004", "year": "2018/19", "fullval": 90_000, "postcode": "10002"},
        {"bble": "1000000004", "year": "2018/19", "fullval": 80_000, "postcode": "10003"},
    ])
    measures = valuation.parcel_measures(valuation.panel(valuation.clean(raw)))
    got = {r.bble: r for r in measures.collect()}
    assert got["1000000001"].growth_avg == pytest.approx(0.15) and got["1000000001"].valid_pairs == 2
    assert got["1000000002"].growth_avg is None
    assert got["1000000003"].growth_avg == pytest.approx(15.0)
    assert got["1000000004"].growth_avg == pytest.approx(-0.1) and got["1000000004"].postcode == "10002"
    by_zip = {r.postcode: r.avg_growth for r in valuation.growth_by_zip(measures).collect()}
    assert by_zip == {"10001": pytest.approx(0.15), "10002": pytest.approx(-0.1)}
    yearly = {r.postcode: r["10_11growth"] for r in valuation.yearly_growth_by_zip(measures).collect()}
    assert yearly["10001"] == pytest.approx((0.1 + 15.0) / 2)


def test_valuation_rejects_first_reason_and_law(spark):
    raw = values_df(spark, [
        {"bble": "1000000001E", "taxclass": "4"}, {"taxclass": None}, {"taxclass": "null"},
        {"fullval": 9_999}, {"fullval": None}, {"year": "FINAL"}, {"year": None},
        {"postcode": "1 ELM ST"}, {"postcode": None}, {}, {"taxclass": "1A"}])
    reasons = [r.reason for r in valuation.rejects(raw).collect()]
    assert sorted(reasons) == sorted(["key_length", "taxclass", "taxclass", "value_range", "value_range",
                                      "year_label", "year_label", "postcode_length", "postcode_length"])
    assert valuation.clean(raw).count() + len(reasons) == raw.count()


def test_value_bands_count_shared_bounds_twice(spark):
    raw = values_df(spark, [{"fullval": 10_000}, {"fullval": 2_000_000_000}, {"fullval": None}])
    got = {r.band: r.rows for r in valuation.value_bands(raw).collect()}
    assert got["0-10k"] == 1 and got["10k-100k"] == 1 and got[">1B"] == 1 and got["100k-1M"] == 0


def test_three_tier_rules_disagree_as_documented(spark):
    from areametrics.operators.tiers import average_percent_rank, tier_by_quartile, tier_by_rank, tier_by_sigma
    df = spark.createDataFrame([(i, v) for i, v in enumerate([10.0, 20.0, 20.0, 30.0, 40.0, None])],
                               "id int, v double")
    pct = {r.id: r.pct for r in average_percent_rank(df, "v").collect()}
    assert pct == {0: pytest.approx(0.2), 1: pytest.approx(0.5), 2: pytest.approx(0.5), 3: pytest.approx(0.8),
                   4: pytest.approx(1.0), 5: None}
    rank = {r.id: r.tier for r in tier_by_rank(df, "v", null_label="poor").collect()}
    quart = {r.id: r.tier for r in tier_by_quartile(df, "v", null_label="excellent").collect()}
    sigma = {r.id: r.tier for r in tier_by_sigma(df, "v", null_label="good").collect()}
    assert rank == {0: "poor", 1: "fair", 2: "fair", 3: "excellent", 4: "excellent", 5: "poor"}
    assert quart == {0: "poor", 1: "good", 2: "good", 3: "excellent", 4: "excellent", 5: "excellent"}
    assert sigma == {0: "fair", 1: "fair", 2: "fair", 3: "good", 4: "good", 5: "good"}


def test_summary_keeps_measures_without_values(spark):
    raw = values_df(spark, [
        {"bble": "1000000001", "year": "2010/11", "fullval": 100_000},
        {"bble": "1000000001", "year": "2011/12", "fullval": 110_000}])
    measures = valuation.parcel_measures(valuation.panel(valuation.clean(raw)))
    stats = {r.measure: r for r in valuation.summary_statistics(
        valuation.growth_by_zip(measures), valuation.yearly_growth_by_zip(measures)).collect()}
    assert len(stats) == 9
    assert stats["10_11growth"]["count"] == 1 and stats["10_11growth"].stddev is None
    assert stats["12_13growth"]["count"] == 0 and stats["12_13growth"].mean is None


def test_geocoding_refuses_extents_it_cannot_grid(spark):
    from areametrics.operators.geo import nearest_within
    points = spark.createDataFrame([(0.0, 0.0)], "longitude double, latitude double")
    polar = zip_areas_df(spark, [{"zip": "00001", "boro": 1, "latitude": 89.5, "longitude": 0.0,
                                  "serves_requests": True}])
    with pytest.raises(ValueError):
        nearest_within(points, polar, 2.0).collect()
    dateline = zip_areas_df(spark, [{"zip": "00002", "boro": 1, "latitude": 10.0, "longitude": 179.999,
                                     "serves_requests": True}])
    with pytest.raises(ValueError):
        nearest_within(points, dateline, 2.0).collect()
