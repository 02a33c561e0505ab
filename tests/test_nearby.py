"""Requests and permits close to one another, against comparing every pair."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from areametrics.operators.proximity import chained, join_in_reach, patch
from areametrics.plans import nearby, permits, requests
from areametrics.sources.tables import PERMIT_FILINGS_SCHEMA, SERVICE_REQUESTS_SCHEMA, load_table


def miles(a, b):
    (y1, x1), (y2, x2) = [(math.radians(p[0]), math.radians(p[1])) for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1, math.sqrt(h)))


def rows_of(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def stamp(t):
    return t.strftime("%m/%d/%Y %I:%M:%S %p")


def request_rows(seed=4, n=350):
    """Made-up requests around three places, one of them at a pole and one on the date line, and one busy building."""
    chance = random.Random(seed)
    start, rows = dt.datetime(2015, 3, 1), []
    for key in range(n):
        y, x = chance.choice([(40.7, -74.0), (40.7, -74.0), (89.9999, 20.0), (10.0, 179.9999)])
        if key % 3:
            y, x = min(y + chance.uniform(-0.004, 0.004), 90.0), x + chance.uniform(-0.004, 0.004)
            x = x - 360 if x > 180 else x
        made = start + dt.timedelta(seconds=chance.randrange(8 * 86400))
        rows.append({"unique_key": chance.randrange(10**6) * 1000 + key, "created_date": stamp(made), "complaint_type": chance.choice(["Noise", " noise", "Heat"]),
                     "latitude": y, "longitude": x, "loaded_at": made})
    odd = [{"latitude": None}, {"longitude": float("nan")}, {"latitude": 91.0}, {"complaint_type": None}, {"created_date": "x"}]
    return rows + [rows[i] | change | {"unique_key": i + 1} for i, change in enumerate(odd)] + rows[:5]


def brute_incidents(rows):
    nodes = {}
    for r in rows:
        if r["complaint_type"] and r["created_date"] != "x" and r["latitude"] is not None and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180:
            nodes[r["unique_key"]] = (r["complaint_type"].strip().lower(), dt.datetime.strptime(r["created_date"], "%m/%d/%Y %I:%M:%S %p"), (r["latitude"], r["longitude"]))
    root = {k: k for k in nodes}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a, (type_a, made_a, at_a) in nodes.items():
        for b, (type_b, made_b, at_b) in nodes.items():
            if a < b and type_a == type_b and abs(made_a - made_b) <= dt.timedelta(hours=6) and miles(at_a, at_b) <= 0.1:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    groups = [find(k) for k in nodes]
    return sorted((k, find(k), groups.count(find(k))) for k in nodes)


def test_incidents_equal_comparing_every_pair(spark):
    rows = request_rows()
    got = nearby.incidents(rows_of(spark, SERVICE_REQUESTS_SCHEMA, rows).repartition(3))
    want = brute_incidents(rows)
    assert sorted(map(tuple, got.collect())) == want
    assert 1 < max(n for *_, n in want) and len({i for _, i, _ in want}) > 20


def test_a_long_chain_of_reports_is_one_incident(spark):
    start = dt.datetime(2015, 1, 1)
    chain = [{"unique_key": (i * 7919) % 1000, "created_date": stamp(start + dt.timedelta(hours=6 * i)), "complaint_type": "Heat",
              "latitude": 40.0, "longitude": -73.0, "loaded_at": start} for i in range(1000)]
    got = nearby.incidents(rows_of(spark, SERVICE_REQUESTS_SCHEMA, chain)).select("incident_id", "reports").distinct().collect()
    assert [tuple(r) for r in got] == [(0, 1000)]


def test_incidents_on_tables(spark, odd_dir):
    raw = load_table(spark, odd_dir, "service_requests")
    rows = [r.asDict() for r in requests.latest_state(raw).collect()]
    some = {r["unique_key"] for r in rows if r["complaint_type"] and r["complaint_type"].lower().startswith("n")}
    kept = raw.join(spark.createDataFrame([(k,) for k in some], "unique_key long"), "unique_key")
    current = requests.typed(requests.latest_state(kept))
    known = {r["unique_key"] for r in current.where("created_date is not null").select("unique_key").collect()}
    rows = [r for r in rows if r["unique_key"] in some & known and r["latitude"] is not None and r["longitude"] is not None]
    got = nearby.incidents(kept).collect()
    assert sorted(map(tuple, got)) == brute_incidents(rows) and got


def test_many_reports_close_together_make_few_links(spark, monkeypatch):
    chance, start, links = random.Random(2), dt.datetime(2015, 1, 1), []
    rows = [{"unique_key": i, "created_date": stamp(start + dt.timedelta(seconds=chance.randrange(5 * 3600))), "complaint_type": "Noise",
             "latitude": 40.7 + chance.uniform(0, 0.002), "longitude": -74.0 + chance.uniform(0, 0.002), "loaded_at": start} for i in range(400)]
    monkeypatch.setattr(nearby, "chained", lambda found: links.append(found.where("a != b").distinct().count()) or chained(found))
    got = nearby.incidents(rows_of(spark, SERVICE_REQUESTS_SCHEMA, rows)).collect()
    assert sorted(map(tuple, got)) == brute_incidents(rows)
    assert links[0] < len(rows)


def places(seed, n):
    """Made-up places in a town, around both poles and on both sides of the date line."""
    chance = random.Random(seed)
    corners = [(40.7, -74.0), (90.0, 0.0), (-90.0, 50.0), (0.0, 180.0), (0.0, -180.0), (60.0, 180.0)]
    moved = [(y + chance.gauss(0, 0.3), x + chance.gauss(0, 0.3) * chance.choice([1, 1, 300])) for y, x in chance.choices(corners, k=n)]
    return corners + [(max(-90.0, min(90.0, y)), (x + 180) % 360 - 180) for y, x in moved]


def test_pairs_in_reach_equal_comparing_every_pair(spark):
    rows = [(i, y, x, i % 7) for i, (y, x) in enumerate(places(3, 250))]
    left = spark.createDataFrame([(i, y, x, at, at + 2) for i, y, x, at in rows], "a long, latitude double, longitude double, since long, until long")
    right = spark.createDataFrame(rows, "b long, latitude double, longitude double, at long")
    for reach in (5.0, 40.0, 3000.0, 9000.0):
        got = sorted(tuple(r) for r in join_in_reach(left, right, reach, 3).select("a", "b").collect())
        want = sorted((a[0], b[0]) for a in rows for b in rows if a[3] <= b[3] <= a[3] + 2 and miles(a[1:3], b[1:3]) <= reach)
        assert got == want and len(got) > len(rows) / 2


def test_places_in_one_patch_are_in_reach(spark):
    at = spark.createDataFrame(places(5, 1500), "latitude double, longitude double")
    for reach in (3.0, 30.0, 5000.0):
        patches = {}
        for y, x, p in at.select("*", patch(reach).alias("patch")).collect():
            patches.setdefault(tuple(p), []).append((y, x))
        assert all(miles(a, b) <= reach for within in patches.values() for a in within for b in within)
        assert max(map(len, patches.values())) > 3


def test_rows_are_copied_to_few_cells(spark):
    chance = random.Random(6)
    rows = [(40.7 + chance.uniform(-0.1, 0.1), -74.0 + chance.uniform(-0.1, 0.1), chance.randrange(1000)) for _ in range(2000)]
    right = spark.createDataFrame(rows, "latitude double, longitude double, at long")
    left = right.selectExpr("latitude", "longitude", "at as since", "at + 6 as until")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        met = join_in_reach(left, right, 0.1, 12)
        met.collect()
        plans, shuffled = [met._jdf.queryExecution().executedPlan()], 0
        while plans:
            plan = plans.pop()
            if plan.nodeName() == "Exchange":
                shuffled += plan.metrics().apply("shuffleRecordsWritten").value()
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) * 2 < shuffled < len(rows) * 6


def test_chains_of_any_shape(spark):
    chance = random.Random(1)
    pairs = [(i, i + 1) for i in range(100, 300)] + [(500, chance.randrange(501, 900)) for _ in range(99)] + [(7, 7), (950, 940), (940, 950)]
    got = {r["id"]: r["root"] for r in chained(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 301)} | {i: 500 for p in pairs[200:299] for i in p} | {940: 940, 950: 940}
    assert got == want
    assert chained(spark.createDataFrame([], "a long, b long")).count() == 0


def test_complaints_around_permits_equal_comparing_every_pair(spark):
    chance, start = random.Random(8), dt.date(2014, 1, 1)
    made_up = request_rows(seed=9, n=500)
    for r in made_up:
        if r["created_date"] != "x":
            r["created_date"] = stamp(dt.datetime(2014, 1, 1) + dt.timedelta(hours=chance.randrange(24 * 700)))
    moved = [r | {"latitude": 40.701, "longitude": -74.001} for r in made_up[:60]]  # later versions in another place
    raw = rows_of(spark, SERVICE_REQUESTS_SCHEMA, made_up + moved)
    filings = []
    for i in range(60):
        y, x = chance.choice([(40.7, -74.0), (89.9999, 20.0), (40.7 + chance.uniform(-0.003, 0.003), -74.0)])
        day = start + dt.timedelta(days=chance.randrange(600))
        filings.append({"job_num": str(i // 2), "doc_num": i % 2 + 1, "job_type": f"A{i % 2}", "fully_permitted": day.strftime("%m/%d/%Y"),
                        "gis_latitude": y, "gis_longitude": x})
    table = rows_of(spark, PERMIT_FILINGS_SCHEMA, filings + filings[:7])
    got = {r["job_num"]: tuple(r)[1:] for r in nearby.complaints_around_permits(table, raw).collect()}
    seen = [(r["unique_key"], (r["latitude"], r["longitude"]), dt.datetime.strptime(r["created_date"], "%m/%d/%Y %I:%M:%S %p").date())
            for r in made_up + moved if r["created_date"] != "x" and r["latitude"] is not None and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180]
    want = {}
    for job in {f["job_num"] for f in filings}:
        day, _, first = min((dt.datetime.strptime(f["fully_permitted"], "%m/%d/%Y").date(), f["doc_num"], i) for i, f in enumerate(filings) if f["job_num"] == job)
        place = (filings[first]["gis_latitude"], filings[first]["gis_longitude"])
        close = [(key, (at - day).days) for key, where, at in seen if miles(place, where) <= 0.1]
        want[job] = (filings[first]["job_type"], day, len({k for k, d in close if -180 <= d < 0}), len({k for k, d in close if 0 <= d < 180}))
    assert got == want and sum(w[2] + w[3] for w in want.values()) > 100


def test_jobs_without_complaints_stay(spark, sf_tiny):
    filings = load_table(spark, sf_tiny, "permit_filings")
    none = load_table(spark, sf_tiny, "service_requests").limit(0)
    rows = nearby.complaints_around_permits(filings, none)
    jobs = permits.clean(permits.load(filings)).where("latitude is not null and longitude is not null")
    assert rows.count() == jobs.select(F.count_distinct("job_num")).first()[0]
    assert rows.where("complaints_before + complaints_after > 0").count() == 0
