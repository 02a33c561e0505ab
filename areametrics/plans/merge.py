"""One wide profile per zip: value growth, yearly growth, permit activity and request speed.

The spine is the zip growth report (one row per borough and postcode).  The other
reports are left-joined to it by postcode and contribute only their non-key
columns.  Every input is already aggregated to zip level, so these joins are
between small tables.  By default the yearly report is matched on postcode alone,
so a postcode that spans two boroughs yields one row per pairing; with
``match_borough=True`` it is matched on borough and postcode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.functions.text import zip_text
from areametrics.operators.joins import inner_merge, left_merge
from areametrics.plans import permits, requests, valuation
from areametrics.sources.files import write_csv
from areametrics.sources.tables import load_table


def permit_zip_summary(geocoded: DataFrame) -> DataFrame:
    """Keyword job counts joined to yearly cost and cost tiers, for zips having every tag.

    NULL zips (permits that found no zip) match each other, as one key.
    """
    return inner_merge([permits.keyword_counts(geocoded), permits.cost_tiers(geocoded)], "zip1")


def zip_profile(by_zip: DataFrame, yearly: DataFrame, permit_summary: DataFrame, wide_completion: DataFrame,
                match_borough: bool = False) -> DataFrame:
    """The growth report widened with the yearly, permit and request columns of each postcode."""
    yearly_cols = [c for c in yearly.columns if c not in ("boro", "boro_name", "postcode")]
    if match_borough:
        spine = left_merge(by_zip, "postcode", [(yearly.select("boro", "postcode", *yearly_cols), "postcode")],
                           match=[("boro", "boro")])
        spine = spine.select(*by_zip.columns, *[F.col(f"`{c}`") for c in yearly_cols])
    else:
        spine = left_merge(by_zip, "postcode", [(yearly.select("postcode", *yearly_cols), "postcode")])
    completion = wide_completion.select(zip_text("incident_zip").alias("zip"),
                                        *[F.col(f"`{c}`") for c in wide_completion.columns if c != "incident_zip"])
    return left_merge(spine, "postcode", [(permit_summary, "zip1"), (completion, "zip")])


def permits_zip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    zip_areas = load_table(spark, tables_dir, "zip_areas")
    geocoded = permits.geocode(permits.clean(permits.load(load_table(spark, tables_dir, "permit_filings"))),
                               zip_areas)
    return permit_zip_summary(geocoded)


def zip_profile_report(spark: SparkSession, tables_dir: str, match_borough: bool = True) -> DataFrame:
    zip_areas = load_table(spark, tables_dir, "zip_areas")
    measures = valuation.parcel_measures(valuation.panel(valuation.clean(
        load_table(spark, tables_dir, "property_values"))))
    geocoded = permits.geocode(permits.clean(permits.load(load_table(spark, tables_dir, "permit_filings"))),
                               zip_areas)
    cleaned = requests.clean(load_table(spark, tables_dir, "service_requests"), zip_areas)
    return zip_profile(valuation.growth_by_zip(measures), valuation.yearly_growth_by_zip(measures),
                       permit_zip_summary(geocoded), requests.wide_completion_time(requests.completion_time(cleaned)),
                       match_borough)


def run_permit_summary(spark: SparkSession, geocoded_path: str, output_path: str) -> None:
    """Write the permit summary of each zip as one CSV file with a header."""
    write_csv(permit_zip_summary(spark.read.parquet(geocoded_path)), output_path, single_file=True, order_by=["zip1"])


def run_merge(spark: SparkSession, growth_path: str, yearly_path: str, permit_summary_path: str,
              completion_path: str, output_path: str, match_borough: bool = False) -> None:
    """Merge the four report CSVs (with headers) into one CSV file with a header."""
    def read(path: str) -> DataFrame:
        return spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)
    by_zip = read(growth_path).withColumn("postcode", zip_text("postcode"))
    yearly = read(yearly_path).withColumn("postcode", zip_text("postcode"))
    summary = read(permit_summary_path).withColumn("zip1", F.col("zip1").cast("string"))
    profile = zip_profile(by_zip, yearly, summary, read(completion_path), match_borough)
    write_csv(profile, output_path, single_file=True, order_by=["boro", "postcode"])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What the permit summary and the zip profile return, in DuckDB SQL over the raw tables
# registered as views under their own names.  Tests compare the Spark results with it.

_SUMMARY_CTES = permits._GEO_CTES + permits._KEYWORD_CTES + permits._COST_TIER_CTES + """,
summary AS (
  SELECT kw.*, """ + ", ".join(f'ct."{y}"' for y in permits.REPORT_YEARS) + ", " + ", ".join(
    f'ct."{y}_cat"' for y in permits.REPORT_YEARS) + """
  FROM kw JOIN ct ON kw.zip1 IS NOT DISTINCT FROM ct.zip1)"""

PERMITS_ZIP_SUMMARY_SQL = "WITH" + _SUMMARY_CTES + "\nSELECT * FROM summary"

_YEARLY_COLS = [c for p in valuation.PAIRS for c in (f"{p}growth", f"{p}_cat")]
_SUMMARY_COLS = ([f"{y}_{t}_cnt" for t in permits.REPORT_TAGS for y in permits.REPORT_YEARS]
                 + [str(y) for y in permits.REPORT_YEARS] + [f"{y}_cat" for y in permits.REPORT_YEARS])

ZIP_PROFILE_SQL = ("WITH" + requests._CLEAN_CTES + requests._COMPLETION + "," + _SUMMARY_CTES + ","
                   + valuation._BY_ZIP_CTES + valuation._YEARLY_CTES + """,
wide_completion AS (
  SELECT lpad(CAST(incident_zip AS VARCHAR), 5, '0') AS zip, """ + ", ".join(
    f"coalesce(max(CASE WHEN year = {y} THEN avg_job_time END), 0.0) AS \"{y}_job_time\""
    for y in requests.REPORT_YEARS) + """
  FROM completion GROUP BY incident_zip)
SELECT b.boro, b.boro_name, b.postcode, b.avg_growth, b.categorization, """
                   + ", ".join(f'y."{c}"' for c in _YEARLY_COLS) + ", "
                   + ", ".join(f's."{c}"' for c in _SUMMARY_COLS) + ", "
                   + ", ".join(f'w."{y}_job_time"' for y in requests.REPORT_YEARS) + """
FROM by_zip b
LEFT JOIN yearly y ON y.postcode = b.postcode AND y.boro = b.boro
LEFT JOIN summary s ON s.zip1 = b.postcode
LEFT JOIN wide_completion w ON w.zip = b.postcode""")
