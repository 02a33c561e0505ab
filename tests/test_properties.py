"""Property tests: operators against direct computations on random made-up inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from areametrics.operators.geo import EARTH_RADIUS_MILES, nearest_within
from areametrics.operators.tiers import average_percent_rank

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _haversine(lat1, lon1, lat2, lon2):
    dlat, dlon = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * math.asin(min(1.0, math.sqrt(a)))


@SETTINGS
@given(center_lat=st.floats(-70, 70), center_lon=st.floats(-170, 170), radius=st.floats(0.5, 5.0),
       seed=st.integers(0, 10_000))
def test_grid_geocoding_equals_brute_force(spark, center_lat, center_lon, radius, seed):
    import random
    rng = random.Random(seed)
    spread = 0.15
    centroids = [(f"{i:05d}", round(center_lat + rng.uniform(-spread, spread), 6),
                  round(center_lon + rng.uniform(-spread, spread), 6)) for i in range(25)]
    points = sorted({(round(center_lon + rng.uniform(-spread, spread), 6),
                      round(center_lat + rng.uniform(-spread, spread), 6)) for _ in range(60)})
    cdf = spark.createDataFrame(centroids, "zip string, latitude double, longitude double")
    pdf = spark.createDataFrame(points, "longitude double, latitude double")
    got = {(r.longitude, r.latitude): (r.zip1, r.zip2) for r in nearest_within(pdf, cdf, radius, k=2).collect()}
    for lon, lat in points:
        ranked = sorted((_haversine(lat, lon, clat, clon), z) for z, clat, clon in centroids)
        inside = [z for d, z in ranked if d <= radius]
        expected = (inside[0] if inside else None, inside[1] if len(inside) > 1 else None)
        assert got[(lon, lat)] == expected


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 6).map(float)), min_size=1, max_size=25))
def test_average_percent_rank_matches_definition(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id int, v double")
    got = {r.id: r.pct for r in average_percent_rank(df, "v").collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i] is None
            continue
        below = sum(1 for x in present if x < v)
        ties = sum(1 for x in present if x == v)
        expected = (below + (ties + 1) / 2) / len(present)
        assert math.isclose(got[i], expected, rel_tol=1e-12)


def _py_timestamp(text):
    import datetime as dt
    import re
    if text is None or not re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)", text, flags=re.ASCII):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


timestamp_text = st.builds(
    lambda mo, d, y, h, mi, s, ap, pad: (f"{mo:02d}" if pad else str(mo)) + f"/{d:02d}/{y} {h:02d}:{mi:02d}:{s:02d} {ap}",
    st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2021), st.integers(0, 13), st.integers(0, 60),
    st.integers(0, 60), st.sampled_from(["AM", "PM", "am", "XM"]), st.booleans())


@SETTINGS
@given(texts=st.lists(st.one_of(timestamp_text, timestamp_text.map(lambda t: t + "\n"), st.text(max_size=12),
                                st.none()), min_size=1, max_size=30))
def test_timestamp_parsing_matches_strict_python(spark, texts):
    from pyspark.sql import functions as F

    from areametrics.functions.times import parse_us_timestamp, us_timestamp_year
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    rows = df.select("id", F.unix_seconds(parse_us_timestamp("t")).alias("s"),
                     us_timestamp_year("t").alias("y")).collect()
    import calendar
    for r in rows:
        expected = _py_timestamp(texts[r.id])
        if expected is None:
            assert r.s is None and r.y is None, texts[r.id]
        else:
            assert r.s == calendar.timegm(expected.timetuple()) and r.y == expected.year, texts[r.id]


@SETTINGS
@given(texts=st.lists(st.one_of(st.from_regex(r"\$*-?\$?[0-9,]{0,6}(\.[0-9]{0,3})?\$*", fullmatch=True),
                                st.from_regex(r"[0-9]{1,6}(\.[0-9])?\n", fullmatch=True),
                                st.text(max_size=8), st.none()), min_size=1, max_size=30))
def test_currency_and_zip_parsing_match_python(spark, texts):
    import re

    from areametrics.functions.text import lenient_int, parse_currency
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    rows = df.select("id", parse_currency("t").alias("c"), lenient_int("t").alias("z")).collect()
    for r in rows:
        text = texts[r.id]
        money = None
        if text is not None:
            core = text.strip("$")
            if re.fullmatch(r"-?\d+(\.\d+)?", core, flags=re.ASCII):
                money = float(core)
        zip_value = None
        if text is not None:
            stripped = re.sub(r"\.\d+\Z", "", text, flags=re.ASCII)
            if re.fullmatch(r"\d+", stripped, flags=re.ASCII) and int(stripped) <= 2**31 - 1:
                zip_value = int(stripped)
        assert r.c == money and r.z == zip_value, text


value_row = st.fixed_dictionaries({
    "bble": st.sampled_from(["1000010001", "1000010001E", "100001000", None]),
    "taxclass": st.sampled_from(["1", "2A", "4", "3", "null", "R4", "B2", None]),
    "fullval": st.one_of(st.none(), st.sampled_from([0, 9_999, 10_000, 500_000, 1_000_000_000, 1_000_000_001])),
    "year": st.sampled_from(["2010/11", "2018/19", "FINAL", "null", None, "2019/20"]),
    "postcode": st.sampled_from(["10001", "1 ELM ST", "0", None, "10001-0001"]),
})


@SETTINGS
@given(rows=st.lists(value_row, min_size=1, max_size=25))
def test_valuation_clean_and_rejects_partition_the_input(spark, rows):
    from areametrics.plans import valuation
    from tests.builders import values_df
    raw = values_df(spark, rows)
    kept = valuation.clean(raw).count()
    reasons = [r.reason for r in valuation.rejects(raw).collect()]
    assert kept + len(reasons) == len(rows)
    excluded = {"null", "R4", "B1", "B2", "S1", "S2", "3", "4"}

    def first_reason(r):
        if r["bble"] is None or len(r["bble"]) != 10:
            return "key_length"
        if r["taxclass"] is None or r["taxclass"] in excluded:
            return "taxclass"
        if r["fullval"] is None or not 10_000 <= r["fullval"] <= 1_000_000_000:
            return "value_range"
        if r["year"] is None or r["year"] in ("FINAL", "null"):
            return "year_label"
        if r["postcode"] is None or len(r["postcode"]) != 5:
            return "postcode_length"
        return None
    expected = sorted(x for x in (first_reason({**{"bble": "1000010001", "taxclass": "1", "fullval": 100_000,
                                                    "postcode": "10001", "year": "2010/11"}, **r}) for r in rows)
                      if x is not None)
    assert sorted(reasons) == expected
