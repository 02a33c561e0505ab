"""Areas that enclose points, recovered zips and comparable lots on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from areametrics.operators.areas import enclosing_area
from areametrics.plans import requests, valuation
from tests.builders import requests_df, values_df, zip_areas_df

BOUNDARIES = "zip string, boundary array<struct<longitude: double, latitude: double>>"
NAN = float("nan")


def square(x: float, y: float, side: float = 1.0) -> list[tuple[float, float]]:
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


def test_areas_with_a_notch_overlaps_and_broken_outlines(spark):
    notched = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 1.0), (0.0, 4.0), (0.0, 0.0)]
    outlines = spark.createDataFrame([
        ("b", notched), ("b", notched), ("c", square(0.0, 0.0, 2.0)[::-1]), ("a", square(10.0, 10.0)),
        ("0", None), ("1", []), ("2", [(0.0, 0.0), None, (9.0, 9.0)]), ("3", [(0.0, 0.0), (NAN, 1.0), (9.0, 9.0)])], BOUNDARIES)
    expected = {1: (0.5, 0.5, "b"), 2: (2.0, 3.0, None), 3: (1.9, 1.9, "c"), 4: (10.5, 10.5, "a"), 5: (-1.0, 0.5, None),
                6: (None, 0.5, None), 7: (NAN, 0.5, None), 8: (0.5, float("inf"), None), 9: (3.9, 3.5, "b"), 10: (1e300, -1e300, None)}
    points = spark.createDataFrame([(k, x, y) for k, (x, y, _) in expected.items()], "k int, longitude double, latitude double")
    found = {r.k: r.zip for r in enclosing_area(points, outlines).collect()}
    assert found == {k: area for k, (_, _, area) in expected.items()}
    assert {r.zip for r in enclosing_area(points, outlines.limit(0)).collect()} == {None}


def test_zips_are_recovered_from_text_or_location(spark):
    closed = {"created_date": "01/01/2015 01:00:00 AM", "closed_date": "01/02/2015 01:00:00 AM"}
    inside, unserved = {"longitude": 0.5, "latitude": 0.5}, {"longitude": 5.5, "latitude": 5.5}
    raw = requests_df(spark, [
        {"unique_key": 1, "incident_zip": "10001-1234", **closed, **unserved},
        {"unique_key": 2, "incident_zip": None, **closed, **inside},
        {"unique_key": 3, "incident_zip": "99999", **closed, **inside},
        {"unique_key": 4, "incident_zip": "10065", **closed, **inside},       # known, but not served
        {"unique_key": 5, "incident_zip": "10065-0000", **closed, **inside},  # so is this one
        {"unique_key": 6, "incident_zip": "N/A", **closed, **unserved},
        {"unique_key": 7, "incident_zip": "N/A", **inside},                   # still open
        {"unique_key": 8, "incident_zip": "10001", **closed, **inside},       # clean
        {"unique_key": 9, "incident_zip": "77777-0000", **closed, **inside}])
    outlines = spark.createDataFrame([("10002", square(0.0, 0.0)), ("10065", square(5.0, 5.0))], BOUNDARIES)
    found = requests.recovered_zips(raw, zip_areas_df(spark), outlines)
    assert sorted((r.unique_key, r.incident_zip, r.zip_from) for r in found.collect()) == [
        (1, 10001, "text"), (2, 10002, "location"), (3, 10002, "location"), (9, 10002, "location")]


def test_comparables_among_many_lots_of_one_size(spark):
    rows = [{"bble": f"1{i:09d}", "fullval": 100_000 + 1000 * i, "year": "2018/19", "ltfront": 10.0 + (i > 20), "ltdepth": 10.0}
            for i in range(25)]
    found = {r.bble: r for r in valuation.comparables(values_df(spark, rows)).collect()}
    assert len(found) == 25
    assert found["1000000010"].estimate == 102_000  # lots 0 to 4
    assert found["1000000002"].estimate == 103_000  # 0, 1, 3, 4 and 5
    last = found["1000000024"]                      # 21, 22 and 23, then 0 and 1
    assert last.comparables == 5 and round(last.estimate) == 121_000


def test_open_requests_get_a_prediction_without_closed_ones(spark):
    from areametrics.plans.models import predicted_closure
    raw = requests_df(spark, [{"unique_key": 1, "created_date": "01/01/2015 01:00:00 AM", "complaint_type": None, "agency": None}])
    assert [tuple(r) for r in predicted_closure(raw, zip_areas_df(spark)).collect()] == [(1, 0.0)]
    assert predicted_closure(raw.where(F.lit(False)), zip_areas_df(spark)).count() == 0
