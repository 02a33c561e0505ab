"""Streams and upserts: restarts, replays, batch splits and arrival order do not change results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from areametrics.functions.times import utc_hour_start
from areametrics.operators.upsert import merge_into, read_state, snapshots
from areametrics.plans import permits, requests, trends, valuation
from areametrics.sources.tables import load_table
from areametrics.streaming import permits as permit_streams
from areametrics.streaming import requests as request_streams


def _split(spark, df, folder: str, parts: int, order_col: str) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files ordered by ``order_col``; return their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col))))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _files(path: str) -> list[str]:
    return [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]


def test_clean_stream_resumes_without_loss_or_duplicates(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="stream-clean-")
    raw = load_table(spark, sf_tiny, "service_requests")
    zips = load_table(spark, sf_tiny, "zip_areas")
    parts = _split(spark, raw, work, 3, "loaded_at")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for i, part in enumerate(parts):
        for f in _files(part):
            os.link(f, os.path.join(inbox, f"{i}-{os.path.basename(f)}"))
        # each run stops after the files present so far, as after an interruption
        request_streams.clean_stream(spark, inbox, zips, out, ck, max_files_per_trigger=1).awaitTermination()
    result = spark.read.parquet(out).select(*requests.CLEAN_COLUMNS)
    assert _same(result, requests.clean(raw, zips))


def test_state_stream_is_independent_of_order_and_restarts(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="stream-state-")
    raw = load_table(spark, sf_tiny, "service_requests")
    parts = _split(spark, raw, work, 3, "loaded_at")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    table, ck = os.path.join(work, "state"), os.path.join(work, "ck")
    for i, part in enumerate(reversed(parts)):
        for f in _files(part):
            os.link(f, os.path.join(inbox, f"{i}-{os.path.basename(f)}"))
        request_streams.latest_state_stream(spark, inbox, table, ck).awaitTermination()
    assert _same(read_state(spark, table), requests.latest_state(raw))


def test_upsert_is_idempotent_and_order_free(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="upsert-")
    raw = load_table(spark, sf_tiny, "property_values")
    merged = valuation.parcel_year_merge(valuation.clean(raw))
    recs = valuation.with_fiscal_year(valuation.clean(raw)).select(
        "bble", "fiscal_year", "boro", "postcode", "fullval", "taxclass")
    halves = recs.randomSplit([0.5, 0.5], seed=3)
    rank = [-F.col("fullval"), F.col("postcode"), F.col("boro")]
    table = os.path.join(work, "parcel_years")
    for part in (halves[1], halves[0], halves[1]):
        state = merge_into(spark, table, part, ["bble", "fiscal_year"], rank, pick="min")
    assert _same(state, merged)


def test_hourly_closures_stream_matches_rule(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="stream-hourly-")
    raw = load_table(spark, sf_tiny, "service_requests")
    zips = load_table(spark, sf_tiny, "zip_areas")
    parts = _split(spark, raw, work, 5, "unique_key")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for i, part in enumerate(parts):
        for f in _files(part):
            os.link(f, os.path.join(inbox, f"{i}-{os.path.basename(f)}"))
        request_streams.hourly_closures_stream(spark, inbox, zips, out, ck, compact_every=2).awaitTermination()
    assert sorted(os.listdir(os.path.join(out, "snapshots"))) == ["upto=1", "upto=3"]
    got = request_streams.hourly_closures_result(spark, out)
    whole = requests.clean(raw, zips)
    on_time = whole.where(requests.hours_late(F.col("closed_date"), F.col("loaded_at")) <= 0)
    expected = on_time.groupBy(utc_hour_start(F.col("closed_date")).alias("window_start"), "incident_zip").agg(
        F.count(F.lit(1)).alias("closures"), F.avg("job_time").alias("avg_job_time"))
    key = ["window_start", "incident_zip"]
    assert got.count() == expected.count()
    assert got.join(expected, key).where(
        (got["closures"] != expected["closures"])
        | (F.abs(got["avg_job_time"] - expected["avg_job_time"]) > 1e-9)).count() == 0
    late = request_streams.hourly_closures_late(spark, out)
    cleaned = requests.clean(raw, zips)
    assert got.agg(F.sum("closures")).first()[0] + late.count() == cleaned.count()


def test_permit_stream_equals_batch(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="stream-permits-")
    raw = load_table(spark, sf_tiny, "permit_filings")
    zips = load_table(spark, sf_tiny, "zip_areas")
    parts = _split(spark, raw, work, 2, "job_num")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for i, part in enumerate(parts):
        for f in _files(part):
            os.link(f, os.path.join(inbox, f"{i}-{os.path.basename(f)}"))
        permit_streams.geocoded_stream(spark, inbox, zips, out, ck).awaitTermination()
    expected = permits.geocode(permits.clean(permits.load(raw)), zips)
    assert _same(permit_streams.geocoded_result(spark, out), expected)


def test_surges_from_stream_equal_batch(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-surges-")
    raw = load_table(spark, sf_small, "service_requests")
    zips = load_table(spark, sf_small, "zip_areas")
    parts = _split(spark, raw, work, 3, "unique_key")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for i, part in enumerate(parts):
        for f in _files(part):
            os.link(f, os.path.join(inbox, f"{i}-{os.path.basename(f)}"))
        request_streams.daily_counts_stream(spark, inbox, zips, out, ck).awaitTermination()
    assert _same(request_streams.daily_surges_result(spark, out), requests.daily_surges(requests.clean(raw, zips)))


def test_bursts_from_stream_do_not_depend_on_order_and_restarts(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-bursts-")
    raw, zips = load_table(spark, sf_small, "service_requests"), load_table(spark, sf_small, "zip_areas")
    inbox, out, ck = (os.path.join(work, name) for name in ("inbox", "out", "ck"))
    os.makedirs(inbox)
    parts = _split(spark, raw, work, 3, "unique_key")
    for i, part in enumerate([*reversed(parts), parts[0]]):
        for f in _files(part):
            os.link(f, os.path.join(inbox, f"{i}-{os.path.basename(f)}"))
        request_streams.bursts_stream(spark, inbox, zips, out, ck).awaitTermination()
    seen = trends.reports(raw, zips)
    whole = trends.bursts(seen.where("not late"))
    assert whole.count() > 0 and _same(request_streams.bursts_result(spark, out), whole)
    late = request_streams.bursts_late(spark, out)
    assert late.count() > 0 and _same(late, seen.where("late").drop("late").distinct())


def test_merges_survive_stops(spark, sf_tiny):
    table = os.path.join(tempfile.mkdtemp(prefix="snapshots-"), "state")
    raw = load_table(spark, sf_tiny, "service_requests").select(*requests.RAW_COLUMNS)
    rule = (["unique_key"], [F.col("loaded_at")])
    want = {r["unique_key"]: r["loaded_at"] for r in merge_into(spark, table, raw, *rule).collect()}
    for step in range(1, 4):
        # a stop while a snapshot is written leaves a folder without its marker
        os.makedirs(os.path.join(table, f"snapshot-{9 * step:08d}-stopped"))
        newer = raw.orderBy("unique_key", "loaded_at").limit(step).withColumn(
            "loaded_at", F.col("loaded_at") + F.expr(f"INTERVAL {step} YEAR")).checkpoint()
        merge_into(spark, table, newer, *rule)
        for r in newer.collect():
            want[r["unique_key"]] = max(want[r["unique_key"]], r["loaded_at"])
        assert {r["unique_key"]: r["loaded_at"] for r in read_state(spark, table).collect()} == want
    assert len(snapshots(spark, table)) == 4


def test_history_is_the_same_for_any_order_and_repetition(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="history-")
    raw = load_table(spark, odd_dir, "service_requests")
    parts = _split(spark, raw, work, 4, "loaded_at")
    table = os.path.join(work, "history")
    for part in (parts[2], parts[0], parts[3], parts[2], parts[1]):
        history = requests.run_version_history(spark, part, table)
    assert _same(history, requests.version_history(raw).select(*history.columns))
    assert history.where("version > 1").count() > 0
    current = history.where("valid_to is null").withColumnRenamed("valid_from", "loaded_at")
    assert _same(current.select(*requests.RAW_COLUMNS), requests.latest_state(raw).select(*requests.RAW_COLUMNS))


def test_streams_refuse_the_output_of_another_checkpoint(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="stream-claim-")
    zips = load_table(spark, sf_tiny, "zip_areas")
    inbox, out = os.path.join(sf_tiny, "service_requests.parquet"), os.path.join(work, "out")
    for start in (request_streams.hourly_closures_stream, request_streams.daily_counts_stream):
        folder = f"{out}-{start.__name__}"
        start(spark, inbox, zips, folder, f"{folder}-ck").awaitTermination()
        start(spark, inbox, zips, folder, f"{folder}-ck").awaitTermination()
        with pytest.raises(ValueError, match="another checkpoint"):
            start(spark, inbox, zips, folder, f"{folder}-new")


def test_empty_merge_leaves_table_unchanged(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="empty-merge-")
    table = os.path.join(work, "state")
    raw = load_table(spark, sf_tiny, "service_requests").select(*requests.RAW_COLUMNS)
    rank = [F.col("loaded_at")]
    assert merge_into(spark, table, raw.limit(0), ["unique_key"], rank).count() == 0
    first = merge_into(spark, table, raw, ["unique_key"], rank).count()
    assert merge_into(spark, table, raw.limit(0), ["unique_key"], rank).count() == first
