"""End-to-end file jobs: raw CSV in, cleaned Parquet and reports out (made-up rows are marked)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from areametrics.plans import permits, requests, valuation
from areametrics.sources.tables import PERMIT_FILINGS_SCHEMA, load_table, read_raw


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="jobs-")


def test_request_jobs_round_trip_through_csv(spark, sf_tiny):
    work = _fresh()
    raw = load_table(spark, sf_tiny, "service_requests")
    csv_path = os.path.join(work, "raw_csv")
    # a raw export as text with extra columns and a shuffled column order
    (raw.withColumn("extra", F.lit("x")).select("extra", *reversed(raw.columns))
        .write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(csv_path))
    out = os.path.join(work, "clean")
    requests.run_clean(spark, csv_path, os.path.join(sf_tiny, "zip_areas.parquet"), out, fmt="csv")
    stored = spark.read.parquet(out).select(*requests.CLEAN_COLUMNS)
    expected = requests.clean(raw, load_table(spark, sf_tiny, "zip_areas"))
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    assert os.path.isdir(os.path.join(out, "year=2015"))
    assert spark.read.parquet(out + "_rejects").count() + stored.count() == raw.count()
    with pytest.raises(Exception):
        requests.run_clean(spark, csv_path, os.path.join(sf_tiny, "zip_areas.parquet"), out, fmt="csv")
    requests.run_metrics(spark, out, os.path.join(work, "metrics"))
    written = spark.read.parquet(os.path.join(work, "metrics", "slowest_complaints"))
    direct = requests.slowest_complaints(expected)
    assert written.count() == direct.count()
    joined = written.join(direct, ["year", "incident_zip", "complaint_type"], "full")
    assert joined.where(F.col("year").isNull() & F.col("incident_zip").isNull()).count() == 0
    top = spark.read.parquet(os.path.join(work, "metrics", "top_complaints"))
    assert top.exceptAll(requests.top_complaints(expected)).count() == 0
    requests.run_wide_reports(spark, os.path.join(work, "metrics"), os.path.join(work, "reports"))
    wide = spark.read.option("header", True).csv(os.path.join(work, "reports", "complaint_counts"))
    assert "2010_incident_count" in wide.columns and wide.count() > 0


def test_permit_jobs_write_outputs(spark, sf_tiny):
    work = _fresh()
    profile = permits.run_load(spark, os.path.join(sf_tiny, "permit_filings.parquet"), os.path.join(work, "loaded"))
    assert profile["ranges"]["rows"] == load_table(spark, sf_tiny, "permit_filings").count()
    permits.run_clean(spark, os.path.join(work, "loaded"), os.path.join(work, "clean"), os.path.join(work, "coords"),
                      os.path.join(work, "rejects"))
    assert spark.read.parquet(os.path.join(work, "rejects")).count() == \
        permits.permits_rejects(spark, sf_tiny).count()
    coords = spark.read.csv(os.path.join(work, "coords"), schema="longitude double, latitude double, count long")
    assert coords.agg(F.sum("count")).first()[0] == spark.read.parquet(os.path.join(work, "clean")).count()
    missing = permits.run_geocode(spark, os.path.join(work, "clean"), os.path.join(sf_tiny, "zip_areas.parquet"),
                                  os.path.join(work, "geo"))
    assert missing == spark.read.parquet(os.path.join(work, "geo")).where(F.col("zip1").isNull()).count()
    permits.run_metrics(spark, os.path.join(work, "geo"), os.path.join(work, "reports"))
    tiers_dir = os.path.join(work, "reports", "cost_tiers")
    assert len([f for f in os.listdir(tiers_dir) if f.endswith(".csv")]) == 1


def test_valuation_jobs_round_trip_through_csv(spark, sf_tiny):
    work = _fresh()
    raw = load_table(spark, sf_tiny, "property_values")
    # made-up address holding quotes and a comma, which must not shift columns
    raw = raw.withColumn("staddr", F.when(F.col("lot") % 7 == 0, F.lit('1 "A" ST, REAR')).otherwise(F.col("staddr")))
    csv_path = os.path.join(work, "roll_csv")
    raw.write.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False).csv(csv_path)
    valuation.run_clean(spark, csv_path, os.path.join(work, "clean"), os.path.join(work, "rejects"))
    stored = spark.read.option("header", True).option("escape", '"').csv(os.path.join(work, "clean"))
    assert stored.count() == valuation.clean(raw).count()
    assert stored.where(F.col("staddr") == '1 "A" ST, REAR').count() == \
        valuation.clean(raw).where(F.col("staddr") == '1 "A" ST, REAR').count()
    valuation.run_growth_reports(spark, os.path.join(work, "clean"), os.path.join(work, "reports"))
    growth = spark.read.option("header", True).option("inferSchema", True).csv(
        os.path.join(work, "reports", "growth_by_zip"))
    assert growth.count() == valuation.growth_by_zip(
        valuation.parcel_measures(valuation.panel(valuation.clean(raw)))).count()


def test_publishers_headings_and_line_breaks_in_text(spark, sf_tiny, tmp_path):
    raw = load_table(spark, sf_tiny, "permit_filings")
    # made-up text with the characters that CSV has to quote
    odd = raw.withColumn("job_description", F.concat("job_description", F.lit('",\nx')))
    named = odd.withColumnsRenamed({c: c.replace("_", " ").title() for c in odd.columns}).withColumnsRenamed(
        {"Job Num": "Job #", "Doc Num": "DOC #"})
    path = str(tmp_path / "permits.csv")
    named.write.option("header", True).option("escape", '"').csv(path)
    read = read_raw(spark, path, PERMIT_FILINGS_SCHEMA)
    assert read.exceptAll(odd.select(read.columns)).count() == 0 and read.count() == raw.count()


def test_upsert_jobs_are_idempotent(spark, sf_tiny):
    work = _fresh()
    table = os.path.join(work, "state")
    path = os.path.join(sf_tiny, "service_requests.parquet")
    first = sorted(requests.run_latest_state(spark, path, table).collect())
    again = requests.run_latest_state(spark, path, table)
    expected = requests.latest_state(load_table(spark, sf_tiny, "service_requests"))
    assert sorted(again.collect()) == first
    assert expected.exceptAll(again).count() == 0 and again.exceptAll(expected).count() == 0
    assert again.count() == again.select("unique_key").distinct().count()
    docs = permits.run_current_documents(spark, os.path.join(sf_tiny, "permit_filings.parquet"),
                                         os.path.join(work, "docs"))
    assert docs.count() == docs.select("job_num", "doc_num").distinct().count()
    years = valuation.run_parcel_year_merge(spark, os.path.join(sf_tiny, "property_values.parquet"),
                                            os.path.join(work, "years"))
    expected_years = valuation.parcel_year_merge(valuation.clean(load_table(spark, sf_tiny, "property_values")))
    assert years.exceptAll(expected_years).count() == 0 and expected_years.exceptAll(years).count() == 0


def test_command_line_runs_a_query(spark, sf_tiny):
    from areametrics.cli import main
    out = os.path.join(_fresh(), "growth")
    assert main(["query", "valuation_growth_by_zip", "--tables", sf_tiny, "--output", out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(out).count() == \
        valuation.valuation_growth_by_zip(spark, sf_tiny).count()


def test_commands_lead_from_raw_files_to_the_merged_profile(spark, sf_small):
    from areametrics.cli import main
    from areametrics.plans.merge import zip_profile_report
    work, raw = _fresh(), {t: os.path.join(sf_small, f"{t}.parquet") for t in (
        "service_requests", "permit_filings", "property_values", "zip_areas")}

    def run(job, **options):
        paths = [x for k, v in options.items() for x in (f"--{k}", v if v.startswith("/") else os.path.join(work, v))]
        assert main([job, *paths, *(["--match-borough"] if job == "zip-profile" else [])]) == 0
    run("requests-clean", requests=raw["service_requests"], zips=raw["zip_areas"], output="requests")
    run("requests-metrics", clean="requests", output="metrics")
    run("requests-reports", metrics="metrics", output="request_reports")
    run("permits-load", filings=raw["permit_filings"], output="loaded")
    run("permits-clean", loaded="loaded", output="permits", coordinates="points")
    run("permits-geocode", clean="permits", zips=raw["zip_areas"], output="geocoded")
    run("permits-summary", geocoded="geocoded", output="summary")
    run("valuation-clean", roll=raw["property_values"], output="values")
    run("valuation-reports", clean="values", output="value_reports")
    run("zip-profile", growth="value_reports/growth_by_zip", yearly="value_reports/yearly_growth_by_zip",
        permits="summary", requests="request_reports/completion_time", output="profile")
    merged = spark.read.option("header", True).csv(os.path.join(work, "profile"))
    expected = zip_profile_report(spark, sf_small)
    assert merged.columns == expected.columns

    def rows(df):
        found = [[None if v in (None, "") else v for v in map(lambda v: v and str(v), r)] for r in df.collect()]
        return sorted(found, key=lambda r: r[:3])
    for got, want in zip(rows(merged), rows(expected), strict=True):
        for name, a, b in zip(merged.columns, got, want):
            same = a == b or a is not None and b is not None and float(a) == pytest.approx(float(b), rel=1e-6)
            assert same, (name, a, b)


def test_catalog_names_every_query_function():
    import inspect
    from areametrics.catalog import QUERIES
    assert len(QUERIES) >= 70
    for name, fn in QUERIES.items():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"], name


def test_failed_write_leaves_no_partial_output(spark):
    from areametrics.sources.files import write_parquet
    work = _fresh()
    target = os.path.join(work, "out")
    # a made-up row that makes the job fail while writing
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
                                     .alias("id"))
    with pytest.raises(Exception):
        write_parquet(failing, target)
    assert os.listdir(work) == []
    write_parquet(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(3), target)
