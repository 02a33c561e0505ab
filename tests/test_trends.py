"""Median closing times with open requests, and lasting shifts, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from areametrics.plans import trends
from areametrics.sources.tables import SERVICE_REQUESTS_SCHEMA, ZIP_AREAS_SCHEMA
from tests.test_nearby import rows_of, stamp


def kaplan_meier(spans):
    share = 1.0
    for t in sorted({d for d, is_open in spans if not is_open}):
        share *= 1 - sum(d == t and not is_open for d, is_open in spans) / sum(d >= t for d, _ in spans)
        if share <= 0.5 + 1e-9:
            return t
    return None


def test_medians_equal_the_plain_estimate(spark):
    chance, end = random.Random(2), dt.datetime(2020, 1, 1)
    rows, groups = [], {}
    for key in range(1500):
        agency = chance.choice(["A", "B", None, "C"])
        made = dt.datetime(chance.choice([2015, 2019]), 1, 1) + dt.timedelta(hours=chance.randrange(8000))
        left_open = chance.random() < {"A": 0.1, "B": 0.45, None: 0.5, "C": 0.98}[agency]
        closed = None if left_open else made + dt.timedelta(hours=chance.choice([5, 5, 26, 30, 240, 9000]))
        rows.append({"unique_key": key, "agency": agency, "created_date": stamp(made), "closed_date": closed and stamp(closed), "loaded_at": made})
        is_open = closed is None or closed >= end
        groups.setdefault((agency, made.year), []).append((((end if is_open else closed) - made).total_seconds() / 86400, is_open))
    old = [r | {"closed_date": None, "loaded_at": r["loaded_at"] - dt.timedelta(days=1)} for r in rows[:300]]
    odd = [{"unique_key": -1, "created_date": "x", "loaded_at": end}, {"unique_key": -2, "created_date": stamp(end), "loaded_at": end},
           {"unique_key": -3, "created_date": stamp(dt.datetime(2015, 5, 5)), "closed_date": "01/01/1900 12:00:00 AM", "loaded_at": end}]
    got = trends.median_closing_time(rows_of(spark, SERVICE_REQUESTS_SCHEMA, rows + old + odd)).collect()
    assert len(got) == len(groups)
    for r in got:
        spans = groups[r["agency"], r["year"]]
        assert (r["requests"], r["still_open"]) == (len(spans), sum(o for _, o in spans))
        want = kaplan_meier(spans)
        assert r["median_days"] is None if want is None else math.isclose(r["median_days"], want, rel_tol=1e-12)
    assert {r["median_days"] is None for r in got} == {True, False}


def test_one_version_of_each_key_counts(spark):
    made = dt.datetime(2015, 1, 1)
    closed = {None: [None, 1, 2], 1: [3, None], 2: [None, None], 3: [4, 4]}  # days until closed, of versions loaded together
    rows = [{"unique_key": key, "agency": "A", "created_date": stamp(made), "closed_date": d and stamp(made + dt.timedelta(days=d)), "loaded_at": made}
            for key, days in closed.items() for d in days]
    got = trends.median_closing_time(rows_of(spark, SERVICE_REQUESTS_SCHEMA, rows)).collect()
    assert [tuple(r) for r in got] == [("A", 2015, 4, 1, 3.0)]
    assert trends.median_closing_time(rows_of(spark, SERVICE_REQUESTS_SCHEMA, [])).collect() == []


def test_medians_shuffle_versions_and_times_once(spark, sf_tiny):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = trends.requests_median_closing_time(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(unique_key") == 1
    # single times go to their day once, and only results of a group are joined by sorting
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert not any("day#" in line for line in joins)


def total_cost(counts, cuts):
    ends = [0, *cuts, len(counts)]
    parts = [counts[a:b] for a, b in zip(ends, ends[1:])]
    return 25 * len(cuts) + sum(2 * p.sum() * math.log(len(p) / p.sum()) for p in parts if p.sum())


def test_cuts_cost_least():
    chance = np.random.default_rng(3)
    for levels in ((1, 3), (2, 2.4, 1), (0, 0), (0, 4, 0)):
        counts = np.concatenate([chance.poisson(level, 20) for level in levels])
        cuts = trends.shifts(counts, least=8)
        days = range(8, len(counts) - 7)
        tried = [[]] + [[a] for a in days] + [[a, b] for a in days for b in days if b - a >= 8]
        assert total_cost(counts, cuts) <= min(total_cost(counts, c) for c in tried) + 1e-9
        assert all(b - a >= 8 for a, b in zip([0, *cuts], [*cuts, len(counts)]))


def test_planted_shifts_are_found_and_steady_zips_have_none(spark):
    first, rows = dt.datetime(2010, 1, 1), []
    for day in range(3652):
        for zip_code, n in ((10001, 1), (10002, 1 if day < 1000 else 3), (10003, 2)):
            rows += [{"unique_key": len(rows) + i, "created_date": stamp(first + dt.timedelta(days=day)), "incident_zip": f"{zip_code}.0",
                      "loaded_at": first} for i in range(n)]
    areas = spark.createDataFrame([(z, 1, 40.0, -74.0, z != "10003") for z in ("10001", "10002", "10003")], ZIP_AREAS_SCHEMA)
    got = trends.lasting_shifts(rows_of(spark, SERVICE_REQUESTS_SCHEMA, rows + rows[:500]), areas).collect()
    assert [tuple(r) for r in got] == [(10002, (first + dt.timedelta(days=1000)).date(), 1.0, 3.0)]


def test_bursts_equal_chains_of_sorted_times(spark):
    chance, first, rows = random.Random(5), dt.datetime(2015, 3, 1), []
    for kind in ("Noise", " noise", "Heat", None):
        at = first
        for _ in range(400):
            at += dt.timedelta(seconds=chance.choice([0, 60, 3600, 7199, 7200, 7201] if chance.random() < 0.97 else [9000, 90000]))
            rows.append({"unique_key": chance.randrange(300), "created_date": stamp(at), "incident_zip": "10001",
                         "complaint_type": kind, "loaded_at": at + dt.timedelta(days=chance.choice([0, 1, 30]))})
    late = [r | {"created_date": stamp(first), "loaded_at": first + dt.timedelta(days=d, seconds=1)} for r in rows[:20] for d in (-1, 30)]
    areas = spark.createDataFrame([("10001", 1, 40.0, -74.0, True)], ZIP_AREAS_SCHEMA)
    seen = trends.reports(rows_of(spark, SERVICE_REQUESTS_SCHEMA, rows + rows[:50] + late), areas)
    assert seen.where("late").count() == len([r for r in late if r["complaint_type"]])

    want = set()
    for kind in ("noise", "heat"):
        chain, times = [], sorted((dt.datetime.strptime(r["created_date"], "%m/%d/%Y %I:%M:%S %p"), r["unique_key"])
                                  for r in rows if (r["complaint_type"] or "").strip().lower() == kind)
        for time, key in [*times, (dt.datetime.max, 0)]:
            if chain and (time - chain[-1][0]).total_seconds() > 7200:
                if len({k for _, k in chain}) >= 10:
                    want.add((10001, kind, chain[0][0], chain[-1][0], len({k for _, k in chain})))
                chain = []
            chain.append((time, key))
    assert len(want) > 3 and {tuple(r) for r in trends.bursts(seen.where("not late")).collect()} == want
