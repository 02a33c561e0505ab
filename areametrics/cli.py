"""Command-line entry points for the jobs that read raw inputs and write outputs.

Examples::

    python -m areametrics requests-clean --requests raw/311.csv --zips zip_areas.parquet --output out/requests
    python -m areametrics permits-load --filings raw/dob.csv --output out/permits_loaded
    python -m areametrics valuation-clean --roll raw/values.csv --output out/values_clean
    python -m areametrics query valuation_growth_by_zip --tables data/ --output out/growth.csv --format csv

Use ``--master`` (or the usual ``spark-submit`` settings) to choose the cluster.
"""

from __future__ import annotations

import argparse
import json
import sys

from areametrics.session import build_session
from areametrics.sources.files import write_csv


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="areametrics", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master; default: from spark-submit or local[*]")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("requests-clean", help="clean raw service requests into year-partitioned Parquet")
    s.add_argument("--requests", required=True)
    s.add_argument("--zips", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--rejects", default=None)

    s = sub.add_parser("requests-state", help="upsert raw request versions into the current-state table")
    s.add_argument("--requests", required=True)
    s.add_argument("--table", required=True)

    s = sub.add_parser("permits-documents", help="upsert filings into the current permit document table")
    s.add_argument("--filings", required=True)
    s.add_argument("--table", required=True)

    s = sub.add_parser("valuation-parcel-years", help="upsert valuation records into the parcel-year table")
    s.add_argument("--roll", required=True)
    s.add_argument("--table", required=True)

    s = sub.add_parser("requests-metrics", help="top complaints, completion time and slowest complaints")
    s.add_argument("--clean", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("requests-reports", help="year-per-column CSV reports of the request metrics")
    s.add_argument("--metrics", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("permits-load", help="typed permit filings as Parquet, with a profile")
    s.add_argument("--filings", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("permits-clean", help="window and tag permits; distinct coordinates as CSV")
    s.add_argument("--loaded", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--coordinates", required=True)
    s.add_argument("--rejects", default=None)

    s = sub.add_parser("permits-geocode", help="attach the two nearest zips to every permit")
    s.add_argument("--clean", required=True)
    s.add_argument("--zips", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("permits-reports", help="per-zip permit reports as CSV")
    s.add_argument("--geocoded", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("valuation-clean", help="clean the value roll into CSV with a header")
    s.add_argument("--roll", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--rejects", default=None)

    s = sub.add_parser("valuation-reports", help="zip growth and yearly growth reports")
    s.add_argument("--clean", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("permits-summary", help="keyword job counts, cost and cost tiers of each zip as one CSV file")
    s.add_argument("--geocoded", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("zip-profile", help="merge the reports of all three tracks into one CSV file")
    s.add_argument("--growth", required=True, help="growth_by_zip of valuation-reports")
    s.add_argument("--yearly", required=True, help="yearly_growth_by_zip of valuation-reports")
    s.add_argument("--permits", required=True, help="output of permits-summary")
    s.add_argument("--requests", required=True, help="completion_time of requests-reports")
    s.add_argument("--output", required=True)
    s.add_argument("--match-borough", action="store_true", help="match yearly growth by borough and postcode")

    s = sub.add_parser("requests-history", help="merge request versions into the history table")
    s.add_argument("--requests", required=True)
    s.add_argument("--table", required=True)

    s = sub.add_parser("load-exports", help="clean all three raw exports, with a quarantine and counts for each")
    s.add_argument("--requests", required=True)
    s.add_argument("--filings", required=True)
    s.add_argument("--roll", required=True)
    s.add_argument("--zips", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("query", help="run a named query over a folder of <table>.parquet files")
    s.add_argument("name")
    s.add_argument("--tables", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    from areametrics.plans import exports, merge, permits, requests, valuation
    if args.job == "requests-clean":
        requests.run_clean(spark, args.requests, args.zips, args.output, args.rejects)
    elif args.job == "requests-state":
        requests.run_latest_state(spark, args.requests, args.table)
    elif args.job == "permits-documents":
        permits.run_current_documents(spark, args.filings, args.table)
    elif args.job == "valuation-parcel-years":
        valuation.run_parcel_year_merge(spark, args.roll, args.table)
    elif args.job == "requests-metrics":
        requests.run_metrics(spark, args.clean, args.output)
    elif args.job == "requests-reports":
        requests.run_wide_reports(spark, args.metrics, args.output)
    elif args.job == "permits-load":
        profile = permits.run_load(spark, args.filings, args.output)
        print(json.dumps(profile["ranges"], default=str))
        counts = f"{args.output.rstrip('/')}_category_counts"
        write_csv(profile["category_counts"], counts, order_by=["column", "value"])
        print(f"category counts: {counts}")
    elif args.job == "permits-clean":
        permits.run_clean(spark, args.loaded, args.output, args.coordinates, args.rejects)
    elif args.job == "permits-geocode":
        print(json.dumps({"rows_without_zip1": permits.run_geocode(spark, args.clean, args.zips, args.output)}))
    elif args.job == "permits-reports":
        permits.run_metrics(spark, args.geocoded, args.output)
    elif args.job == "valuation-clean":
        valuation.run_clean(spark, args.roll, args.output, args.rejects)
    elif args.job == "valuation-reports":
        valuation.run_growth_reports(spark, args.clean, args.output)
    elif args.job == "permits-summary":
        merge.run_permit_summary(spark, args.geocoded, args.output)
    elif args.job == "zip-profile":
        merge.run_merge(spark, args.growth, args.yearly, args.permits, args.requests, args.output, args.match_borough)
    elif args.job == "requests-history":
        requests.run_version_history(spark, args.requests, args.table)
    elif args.job == "load-exports":
        paths = {"service_requests": args.requests, "permit_filings": args.filings, "property_values": args.roll}
        for row in exports.load_exports(spark, paths, args.zips, args.output).collect():
            print(json.dumps(row.asDict()))
    elif args.job == "query":
        from areametrics.catalog import QUERIES as registry
        if args.name not in registry:
            print(f"unknown query {args.name!r}; known: {', '.join(sorted(registry))}", file=sys.stderr)
            return 2
        df = registry[args.name](spark, args.tables)
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).option("escape", '"').csv(args.output)
        else:
            writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
