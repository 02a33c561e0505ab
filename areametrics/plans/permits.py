"""Building permits: load, clean and tag, geocode to zips, and yearly metrics per zip.

* ``load``     - eleven typed columns from the raw filing export; money text such as
  ``$12.50`` and ``MM/dd/yyyy`` dates are parsed with built-in expressions.
* ``clean``    - permits issued strictly inside the study window, tagged by keyword
  substrings of their job description.
* ``geocode``  - coordinates rounded to 6 decimals, each matched to its two nearest zip
  centroids within two miles (grid cells, see :mod:`areametrics.operators.geo`).
* metrics     - distinct jobs, total and mean cost per zip, job type and year, pivoted
  to one column per year with year-over-year deltas, rank tiers and keyword counts.

Money is summed as ``decimal(38,6)`` so totals are exact and independent of the
order in which partitions are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areametrics.functions.text import DEFAULT_KEYWORD_RULES, keyword_tags, parse_currency
from areametrics.functions.times import parse_us_date
from areametrics.operators.areas import enclosing_area
from areametrics.operators.aggregates import best_per_key, counts_per_column, period_deltas, pivot_periods
from areametrics.operators.filters import first_failure
from areametrics.operators.geo import (KEY_X, KEY_Y, distinct_points, key_coordinates, nearest_by_key, nearest_within,
                                       round_coordinates, with_nearest, with_point_key)
from areametrics.operators.lookups import broadcast_if_small
from areametrics.operators.tiers import TIER_LABELS, tier_by_rank
from areametrics.sources.files import write_csv, write_parquet
from areametrics.sources.tables import PERMIT_FILINGS_SCHEMA, ZIP_AREAS_SCHEMA, load_table, read_raw

REPORT_YEARS: tuple[int, ...] = tuple(range(2010, 2020))
# Study window: permits issued strictly after WINDOW_AFTER and strictly before WINDOW_BEFORE.
WINDOW_AFTER = "2009-12-31"
WINDOW_BEFORE = "2019-07-31"
RADIUS_MILES = 2.0
# Tags counted per zip in the keyword report, in column order.
REPORT_TAGS: tuple[str, ...] = ("modify", "install", "new", "demolition", "no_change")

LOADED_COLUMNS = ["job_num", "doc_num", "latitude", "longitude", "construction_area", "job_descrip",
                  "initial_cost", "job_type", "permitted_date", "proposed_occup_code", "neighborhood"]
CLEAN_COLUMNS = LOADED_COLUMNS + ["job_descrip_keyword"]
GEOCODED_COLUMNS = CLEAN_COLUMNS + ["zip1", "zip2"]
RAW_COLUMNS = [f.name for f in PERMIT_FILINGS_SCHEMA.fields]


def _in_window(date_col: str = "permitted_date"):
    d = F.col(date_col)
    return (d > F.to_date(F.lit(WINDOW_AFTER))) & (d < F.to_date(F.lit(WINDOW_BEFORE)))


# ---------------------------------------------------------------- preparation

def load(raw: DataFrame) -> DataFrame:
    """Eleven typed columns; money and dates parsed, junk becomes NULL, every row kept."""
    return raw.select(
        "job_num", "doc_num",
        F.col("gis_latitude").alias("latitude"), F.col("gis_longitude").alias("longitude"),
        F.col("total_construction_floor_area").alias("construction_area"),
        F.col("job_description").alias("job_descrip"),
        parse_currency("initial_cost").alias("initial_cost"),
        "job_type",
        parse_us_date("fully_permitted").alias("permitted_date"),
        F.col("proposed_occupancy").alias("proposed_occup_code"),
        F.col("gis_nta_name").alias("neighborhood"))


def clean(loaded: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_KEYWORD_RULES) -> DataFrame:
    """Permits issued inside the study window, with comma-joined keyword tags."""
    return (loaded.where(_in_window())
            .withColumn("job_descrip_keyword", keyword_tags("job_descrip", rules)))


def rejects(loaded: DataFrame) -> DataFrame:
    """Loaded permits that cannot be counted, with the first reason found."""
    rules = [
        ("date_missing", F.col("permitted_date").isNotNull()),
        ("date_outside_window", _in_window()),
        ("cost_missing", F.col("initial_cost").isNotNull()),
        ("no_coordinates", F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
    ]
    return (loaded.withColumn("reason", first_failure(rules)).where(F.col("reason").isNotNull())
            .select("job_num", "doc_num", "reason"))


def distinct_coordinates(cleaned: DataFrame) -> DataFrame:
    """Distinct rounded (longitude, latitude) pairs with row counts; NULL parts group together."""
    return distinct_points(cleaned).select("longitude", "latitude", "count")


def nearest_centroids(points: DataFrame, zip_areas: DataFrame, radius_miles: float = RADIUS_MILES) -> DataFrame:
    """Two nearest zip centroids (and distances) within ``radius_miles`` of each located point."""
    return nearest_within(points, zip_areas, radius_miles, k=2).select(
        "longitude", "latitude", "zip1", "dist1", "zip2", "dist2")


def geocode(cleaned: DataFrame, zip_areas: DataFrame, radius_miles: float = RADIUS_MILES) -> DataFrame:
    """Every permit with ``zip1``/``zip2``, its two nearest zip centroids.

    Zips are looked up row by row in broadcast lists of near centroids, so the permits are read once and not
    shuffled, and a busy building costs no more than any other.
    """
    return with_nearest(with_point_key(round_coordinates(cleaned)), zip_areas, radius_miles, k=2).select(*GEOCODED_COLUMNS)


def geocode_by_area(cleaned: DataFrame, zip_boundaries: DataFrame) -> DataFrame:
    """Every permit with the ``zip`` whose outline encloses its location, rounded to 6 decimals."""
    return enclosing_area(round_coordinates(cleaned), zip_boundaries).select(*CLEAN_COLUMNS, "zip")


def match_counts(geocoded: DataFrame) -> DataFrame:
    """Rows, and rows lacking coordinates, a first zip or a second zip."""
    return geocoded.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("no_coordinates"),
        F.count_if(F.col("zip1").isNull()).alias("no_zip1"),
        F.count_if(F.col("zip2").isNull()).alias("no_zip2"))


# ---------------------------------------------------------------- profiling

def profile_ranges(loaded: DataFrame) -> DataFrame:
    """Row count and both ends of each numeric, text-length and date column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in ("doc_num", "latitude", "longitude", "initial_cost", "permitted_date"):
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    for c in ("job_descrip", "job_num"):
        aggs += [F.min(F.length(c)).alias(f"min_{c}_len"), F.max(F.length(c)).alias(f"max_{c}_len")]
    return loaded.agg(*aggs)


def category_counts(loaded: DataFrame) -> DataFrame:
    """Row counts per stored value of job type, occupancy code and neighbourhood."""
    return counts_per_column(loaded, ["job_type", "proposed_occup_code", "neighborhood"])


def current_documents(raw: DataFrame) -> DataFrame:
    """One row per (job_num, doc_num): the version with the latest action date."""
    return best_per_key(raw.select(*RAW_COLUMNS), ["job_num", "doc_num"], [F.col("latest_action_date")], pick="max")


# ---------------------------------------------------------------- metrics

def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("permitted_date"))


#: Amounts from here on are summed as doubles: so many digits would overflow an exact sum.
EXACT_BELOW = 1e15


def total_money(c: Column) -> Column:
    """Sum of ``c`` as a double, exact and independent of the rows' order for amounts below 1e15."""
    exact = F.sum(F.when(F.abs(c) < EXACT_BELOW, c).try_cast("decimal(38,6)")).cast("double")
    large = F.sum(F.when(F.abs(c) >= EXACT_BELOW, c))
    return F.coalesce(exact + large, exact, large)


def job_count_deltas(geocoded: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Distinct jobs per (zip1, job type) and year, NULL when none, with yearly deltas."""
    cells = (_with_year(geocoded).groupBy("zip1", "job_type", "year")
             .agg(F.count_distinct("job_num").alias("jobs")))
    wide = pivot_periods(cells, ["zip1", "job_type"], "year", "jobs", years)
    return period_deltas(wide, years)


def cost_deltas(geocoded: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Total cost of every document row per (zip1, job type) and year, with yearly deltas."""
    wide = pivot_periods(_with_year(geocoded), ["zip1", "job_type"], "year", F.col("initial_cost"), years,
                         agg=total_money)
    return period_deltas(wide, years)


def avg_cost_deltas(geocoded: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Mean document cost per (zip1, job type) and year, with yearly deltas."""
    wide = pivot_periods(_with_year(geocoded), ["zip1", "job_type"], "year", F.col("initial_cost"), years,
                         agg=lambda c: F.try_divide(total_money(c), F.count(c)))
    return period_deltas(wide, years)


def cost_tiers(geocoded: DataFrame, years: Sequence[int] = REPORT_YEARS, null_label: str = "poor") -> DataFrame:
    """Total cost per zip and year, each year graded by average percent rank.

    Ranking runs on the long (zip, year) table, partitioned by year; the wide form
    is built last, so a cell that exists only after the pivot still gets its tier.
    """
    cells = (_with_year(geocoded).groupBy("zip1", "year")
             .agg(total_money(F.col("initial_cost")).alias("cost")))
    tiered = tier_by_rank(cells, "cost", by=["year"], labels=TIER_LABELS)
    per_year = tiered.groupBy("zip1").agg(
        *[F.max(F.when(F.col("year") == y, F.col("cost"))).alias(str(y)) for y in years],
        *[F.max(F.when(F.col("year") == y, F.col("tier"))).alias(f"{y}_cat") for y in years])
    return per_year.select("zip1", *[F.col(f"`{y}`") for y in years],
                       *[F.coalesce(F.col(f"`{y}_cat`"), F.lit(null_label)).alias(f"{y}_cat") for y in years])


def keyword_counts(geocoded: DataFrame, tags: Sequence[str] = REPORT_TAGS,
                   years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Distinct jobs per zip and year for each tag, for zips having every tag.

    The tags of each row are exploded once and all tags are counted in one
    aggregate, instead of one filter-and-pivot pass per tag.  Whether a zip has every
    tag is a window over its own (tag, year) counts, and the wide table is one
    conditional aggregate on the same zip partitioning.
    """
    carried = F.filter(F.array(*[F.lit(t) for t in tags]), lambda t: F.col("job_descrip_keyword").contains(t))
    rows = (_with_year(geocoded).where(F.col("year").isin(list(years)))
            .select("zip1", "year", "job_num", F.explode(carried).alias("tag")))
    cells = rows.groupBy("zip1", "tag", "year").agg(F.count_distinct("job_num").alias("jobs"))
    tags_of_zip = F.size(F.collect_set("tag").over(Window.partitionBy("zip1")))
    complete = cells.withColumn("_tags", tags_of_zip).where(F.col("_tags") == len(tags))
    cols = [F.max(F.when((F.col("tag") == t) & (F.col("year") == y), F.col("jobs"))).alias(f"{y}_{t}_cnt")
            for t in tags for y in years]
    return complete.groupBy("zip1").agg(*cols)


def tag_year_counts(cleaned: DataFrame) -> DataFrame:
    """Distinct jobs and rows per keyword tag and year; each tag counts once per row."""
    tags = F.array_distinct(F.split(F.col("job_descrip_keyword"), ","))
    return (_with_year(cleaned).select("year", "job_num", F.explode(tags).alias("tag"))
            .where(F.col("tag") != "")
            .groupBy("tag", "year").agg(F.count_distinct("job_num").alias("jobs"),
                                        F.count(F.lit(1)).alias("rows")))


#: Columns of each level of :func:`subtotals`, and the bits that ``grouping_id`` sets for the columns left out.
LEVELS = {"type": 0b000, "zip": 0b001, "boro": 0b011, "city": 0b111}


def subtotals(geocoded: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Distinct jobs and total cost by borough, zip and job type, with subtotals by zip, by borough and for the city.

    All four levels come from one pass.  ``level`` tells a subtotal from a group whose own zip or type is NULL.
    """
    areas = zip_areas.select(F.col("zip").alias("zip1"), "boro")
    placed = geocoded.select("zip1", "job_type", "job_num", "initial_cost").join(broadcast_if_small(areas), "zip1", "left")
    groups = placed.groupingSets([["boro", "zip1", "job_type"], ["boro", "zip1"], ["boro"], []], "boro", "zip1", "job_type").agg(
        F.grouping_id().alias("left_out"), F.count_distinct("job_num").alias("jobs"),
        total_money(F.col("initial_cost")).alias("permit_cost"))
    level = F.coalesce(*[F.when(F.col("left_out") == bits, name) for name, bits in LEVELS.items()])
    return groups.select(level.alias("level"), "boro", "zip1", "job_type", "jobs", "permit_cost")


def approx_distinct_jobs(geocoded: DataFrame, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct jobs per (zip1, job type, year), within about 1% (2^14 buckets).

    Only sketches are shuffled, so a group holding a large share of the rows costs no more than any
    other, and the sketch of a small group stays small.
    """
    return (_with_year(geocoded).where(F.col("year").isNotNull())
            .groupBy("zip1", "job_type", "year").agg(
                F.hll_sketch_estimate(F.hll_sketch_agg("job_num", log_buckets)).alias("approx_jobs")))



def floor_area_by_occupancy(geocoded: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Per zip, proposed occupancy code and permit year: distinct jobs, documents with a
    floor area, and the total and mean construction floor area of those documents.

    Rows with the same job and document number are copies of one document; the one with the
    largest area, then the latest date, counts."""
    area = F.col("construction_area")
    fields = F.struct("construction_area", "permitted_date", "zip1", "proposed_occup_code")
    documents = geocoded.groupBy("job_num", "doc_num").agg(F.max(fields).alias("d")).select("job_num", "d.*")
    return (_with_year(documents).where(F.col("year").isin(list(years)))
            .groupBy("zip1", "proposed_occup_code", "year")
            .agg(F.count_distinct("job_num").alias("jobs"), F.count(area).alias("documents_with_area"),
                 F.sum(area).alias("total_area"), F.avg(area).alias("avg_area")))

# ---------------------------------------------------------------- table-level queries

def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(load_table(spark, tables_dir, "permit_filings"))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(_loaded(spark, tables_dir))


def _geocoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode(_cleaned(spark, tables_dir), load_table(spark, tables_dir, "zip_areas"))


def permits_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded(spark, tables_dir)


def permits_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir)


def permits_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(_loaded(spark, tables_dir))


def permits_profile_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ranges(_loaded(spark, tables_dir))


def permits_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_counts(_loaded(spark, tables_dir))


def permits_current_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_documents(load_table(spark, tables_dir, "permit_filings"))


def permit_distinct_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_coordinates(_cleaned(spark, tables_dir))


def nearest_zip_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = distinct_points(_cleaned(spark, tables_dir)).where(F.col(KEY_X).isNotNull() & F.col(KEY_Y).isNotNull())
    found = nearest_by_key(points.select(KEY_X, KEY_Y), load_table(spark, tables_dir, "zip_areas"), RADIUS_MILES, k=2)
    return found.select(*key_coordinates(), "zip1", "dist1", "zip2", "dist2")


def permits_geocoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _geocoded(spark, tables_dir)


def permits_area_geocoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned permits with the postal area that encloses them."""
    return geocode_by_area(_cleaned(spark, tables_dir), load_table(spark, tables_dir, "zip_boundaries"))


def geocode_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_counts(_geocoded(spark, tables_dir))


def geocode_expanding_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    from areametrics.operators.geo import nearest_expanding
    return nearest_expanding(_cleaned(spark, tables_dir), load_table(spark, tables_dir, "zip_areas"))


def permits_job_count_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_count_deltas(_geocoded(spark, tables_dir))


def permits_cost_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_deltas(_geocoded(spark, tables_dir))


def permits_avg_cost_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_cost_deltas(_geocoded(spark, tables_dir))


def permits_cost_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_tiers(_geocoded(spark, tables_dir))


def permits_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_counts(_geocoded(spark, tables_dir))


def permits_tag_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_year_counts(_cleaned(spark, tables_dir))


def permits_floor_area_by_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return floor_area_by_occupancy(_geocoded(spark, tables_dir))


def permits_approx_distinct_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_jobs(_geocoded(spark, tables_dir))


def permits_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subtotals(_geocoded(spark, tables_dir), load_table(spark, tables_dir, "zip_areas"))


# ---------------------------------------------------------------- jobs that write

def run_load(spark: SparkSession, filings_path: str, output_path: str, fmt: str | None = None) -> dict:
    """Load raw filings into typed Parquet (replacing earlier output) and return a profile.

    The profile holds the row count, both ends of the numeric, length and date
    columns, and the row counts per job type, occupancy code and neighbourhood.
    """
    loaded = load(read_raw(spark, filings_path, PERMIT_FILINGS_SCHEMA, fmt))
    write_parquet(loaded, output_path, mode="overwrite")
    stored = spark.read.parquet(output_path)
    ranges = profile_ranges(stored).first().asDict()
    return {"ranges": ranges, "category_counts": category_counts(stored)}


def run_clean(spark: SparkSession, loaded_path: str, output_path: str, coordinates_path: str,
              rejects_path: str | None = None) -> None:
    """Window and tag loaded permits into Parquet, and write the distinct coordinate pairs
    with counts as headerless CSV (both replacing earlier output).  With ``rejects_path``
    the permits that cannot be counted are written there too, with their reason."""
    loaded = spark.read.parquet(loaded_path)
    write_parquet(clean(loaded), output_path, mode="overwrite")
    if rejects_path:
        write_parquet(rejects(loaded), rejects_path, mode="overwrite")
    write_csv(distinct_coordinates(spark.read.parquet(output_path)), coordinates_path, header=False)


def run_geocode(spark: SparkSession, clean_path: str, zip_areas_path: str, output_path: str) -> int:
    """Attach zip1/zip2 to every cleaned permit, write Parquet, return rows without zip1."""
    zips = read_raw(spark, zip_areas_path, ZIP_AREAS_SCHEMA, None)
    write_parquet(geocode(spark.read.parquet(clean_path), zips), output_path, mode="overwrite")
    return spark.read.parquet(output_path).where(F.col("zip1").isNull()).count()


def run_metrics(spark: SparkSession, geocoded_path: str, output_dir: str) -> None:
    """Write the per-zip permit reports as CSV; the tier report as one file with a header."""
    geocoded = spark.read.parquet(geocoded_path)
    out = output_dir.rstrip("/")
    write_csv(job_count_deltas(geocoded), f"{out}/job_count_deltas")
    write_csv(cost_deltas(geocoded), f"{out}/cost_deltas")
    write_csv(avg_cost_deltas(geocoded), f"{out}/avg_cost_deltas")
    write_csv(cost_tiers(geocoded), f"{out}/cost_tiers", single_file=True, order_by=["zip1"])
    write_csv(keyword_counts(geocoded), f"{out}/keyword_counts", single_file=True, order_by=["zip1"])



def run_current_documents(spark: SparkSession, filings_path: str, table: str, fmt: str | None = None) -> DataFrame:
    """Upsert re-exported filings into the permit document table at ``table``.

    One row per (job_num, doc_num): the version with the latest action date wins.  The merge is
    idempotent, so reruns and repeated inputs change nothing.
    """
    from areametrics.operators.upsert import merge_into
    raw = read_raw(spark, filings_path, PERMIT_FILINGS_SCHEMA, fmt).select(*RAW_COLUMNS)
    return merge_into(spark, table, raw, ["job_num", "doc_num"], [F.col("latest_action_date")], pick="max")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what one query returns, in DuckDB SQL over the raw tables
# registered as views under their own names.  Tests compare the Spark result with it.
# The geocoding statements compare every point with every centroid (brute force).

_KEYWORD_SQL = "concat_ws(',', " + ", ".join(
    f"CASE WHEN contains(job_descrip, '{needle}') THEN '{tag}' END" for needle, tag in DEFAULT_KEYWORD_RULES) + ")"


def _half_up(c: str) -> str:
    return f"CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(24,12)), 6) AS DOUBLE)"


_LOAD_CTES = r"""
loaded AS (
  SELECT job_num, doc_num, gis_latitude AS latitude, gis_longitude AS longitude,
         total_construction_floor_area AS construction_area, job_description AS job_descrip,
         CASE WHEN regexp_full_match(trim(initial_cost, '$'), '-?\d+(\.\d+)?')
              THEN TRY_CAST(trim(initial_cost, '$') AS DOUBLE) END AS initial_cost,
         job_type,
         CASE WHEN regexp_full_match(fully_permitted, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(fully_permitted, '%m/%d/%Y') AS DATE) END AS permitted_date,
         proposed_occupancy AS proposed_occup_code, gis_nta_name AS neighborhood
  FROM permit_filings),
cleaned AS (
  SELECT *, """ + _KEYWORD_SQL + r""" AS job_descrip_keyword FROM loaded
  WHERE permitted_date > DATE '2009-12-31' AND permitted_date < DATE '2019-07-31')"""

_GEO_CTES = _LOAD_CTES + f""",
rounded AS (
  SELECT job_num, doc_num, {_half_up("latitude")} AS latitude, {_half_up("longitude")} AS longitude,
         construction_area, job_descrip, initial_cost, job_type, permitted_date, proposed_occup_code,
         neighborhood, job_descrip_keyword
  FROM cleaned),
points AS (SELECT DISTINCT longitude, latitude FROM rounded WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
pairs AS (
  SELECT p.longitude, p.latitude, z.zip,
         2 * 3958.8 * asin(least(1.0, sqrt(pow(sin(radians(z.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(z.latitude)) * pow(sin(radians(z.longitude - p.longitude) / 2), 2))))
           AS d
  FROM points p CROSS JOIN zip_areas z),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY longitude, latitude ORDER BY d, zip) AS rn FROM pairs WHERE d <= 2.0),
nearest AS (
  SELECT p.longitude, p.latitude,
         max(r.zip) FILTER (WHERE r.rn = 1) AS zip1, max(r.d) FILTER (WHERE r.rn = 1) AS dist1,
         max(r.zip) FILTER (WHERE r.rn = 2) AS zip2, max(r.d) FILTER (WHERE r.rn = 2) AS dist2
  FROM points p LEFT JOIN ranked r ON p.longitude = r.longitude AND p.latitude = r.latitude
  GROUP BY p.longitude, p.latitude),
geocoded AS (
  SELECT r.*, n.zip1, n.zip2 FROM rounded r
  LEFT JOIN nearest n ON r.longitude = n.longitude AND r.latitude = n.latitude),
g AS (SELECT *, CAST(year(permitted_date) AS INTEGER) AS year FROM geocoded)"""

PERMITS_LOAD_SQL = "WITH" + _LOAD_CTES + "\nSELECT * FROM loaded"
PERMITS_CLEAN_SQL = "WITH" + _LOAD_CTES + "\nSELECT * FROM cleaned"

PERMITS_REJECTS_SQL = "WITH" + _LOAD_CTES + r""",
reasons AS (
  SELECT job_num, doc_num,
         CASE WHEN permitted_date IS NULL THEN 'date_missing'
              WHEN NOT (permitted_date > DATE '2009-12-31' AND permitted_date < DATE '2019-07-31')
                THEN 'date_outside_window'
              WHEN initial_cost IS NULL THEN 'cost_missing'
              WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates' END AS reason
  FROM loaded)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

PERMITS_PROFILE_RANGES_SQL = "WITH" + _LOAD_CTES + r"""
SELECT count(*) AS rows, min(doc_num) AS min_doc_num, max(doc_num) AS max_doc_num,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       min(initial_cost) AS min_initial_cost, max(initial_cost) AS max_initial_cost,
       min(permitted_date) AS min_permitted_date, max(permitted_date) AS max_permitted_date,
       min(length(job_descrip)) AS min_job_descrip_len, max(length(job_descrip)) AS max_job_descrip_len,
       min(length(job_num)) AS min_job_num_len, max(length(job_num)) AS max_job_num_len
FROM loaded"""

PERMITS_CATEGORY_COUNTS_SQL = "WITH" + _LOAD_CTES + r"""
SELECT 'job_type' AS "column", job_type AS value, count(*) AS rows FROM loaded GROUP BY 2
UNION ALL SELECT 'proposed_occup_code', proposed_occup_code, count(*) FROM loaded GROUP BY 2
UNION ALL SELECT 'neighborhood', neighborhood, count(*) FROM loaded GROUP BY 2"""

PERMIT_DISTINCT_COORDINATES_SQL = "WITH" + _GEO_CTES + r"""
SELECT longitude, latitude, count(*) AS count FROM rounded GROUP BY longitude, latitude"""

NEAREST_ZIP_CENTROIDS_SQL = "WITH" + _GEO_CTES + "\nSELECT * FROM nearest"

PERMITS_GEOCODED_SQL = "WITH" + _GEO_CTES + "\nSELECT * FROM geocoded"

GEOCODE_MATCH_COUNTS_SQL = "WITH" + _GEO_CTES + r"""
SELECT count(*) AS rows, count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS no_coordinates,
       count(*) FILTER (WHERE zip1 IS NULL) AS no_zip1, count(*) FILTER (WHERE zip2 IS NULL) AS no_zip2
FROM geocoded"""

GEOCODE_EXPANDING_RADIUS_SQL = "WITH" + _GEO_CTES + r""",
best AS (
  SELECT longitude, latitude, zip, d FROM pairs
  QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY d, zip) = 1)
SELECT longitude, latitude,
       CASE WHEN d <= 16 THEN zip END AS zip,
       CASE WHEN d <= 2 THEN 2 WHEN d <= 4 THEN 4 WHEN d <= 8 THEN 8 WHEN d <= 16 THEN 16 END AS radius_miles,
       CASE WHEN d <= 16 THEN d END AS distance
FROM best"""


def _year_pivot(value: str, years=REPORT_YEARS) -> str:
    return ", ".join(f'max(CASE WHEN year = {y} THEN {value} END) AS "{y}"' for y in years)


def _deltas(years=REPORT_YEARS) -> str:
    return ", ".join(f'"{b}" - "{a}" AS delta_{b}' for a, b in zip(years, years[1:]))


PERMITS_JOB_COUNT_DELTAS_SQL = "WITH" + _GEO_CTES + f""",
cells AS (SELECT zip1, job_type, year, count(DISTINCT job_num) AS jobs FROM g GROUP BY ALL),
wide AS (SELECT zip1, job_type, {_year_pivot("jobs")} FROM cells GROUP BY zip1, job_type)
SELECT *, {_deltas()} FROM wide"""

PERMITS_COST_DELTAS_SQL = "WITH" + _GEO_CTES + f""",
cells AS (SELECT zip1, job_type, year, CAST(sum(CAST(initial_cost AS DECIMAL(38,6))) AS DOUBLE) AS cost
          FROM g GROUP BY ALL),
wide AS (SELECT zip1, job_type, {_year_pivot("cost")} FROM cells GROUP BY zip1, job_type)
SELECT *, {_deltas()} FROM wide"""

PERMITS_AVG_COST_DELTAS_SQL = "WITH" + _GEO_CTES + f""",
cells AS (SELECT zip1, job_type, year, CAST(avg(CAST(initial_cost AS DECIMAL(38,6))) AS DOUBLE) AS cost
          FROM g GROUP BY ALL),
wide AS (SELECT zip1, job_type, {_year_pivot("cost")} FROM cells GROUP BY zip1, job_type)
SELECT *, {_deltas()} FROM wide"""

# Cost per zip and year with its rank tier (result CTE: ct), and keyword job counts for
# zips having every tag (result CTE: kw); both follow the geocoding CTEs.
_COST_TIER_CTES = """,
ct_cells AS (SELECT zip1, year, CAST(sum(CAST(initial_cost AS DECIMAL(38,6))) AS DOUBLE) AS cost
             FROM g GROUP BY ALL),
ct_ranked AS (
  SELECT *, CASE WHEN cost IS NOT NULL THEN
           (rank() OVER (PARTITION BY year ORDER BY cost ASC NULLS LAST)
            + (count(*) OVER (PARTITION BY year, cost) - 1) / 2.0) / count(cost) OVER (PARTITION BY year) END AS pct
  FROM ct_cells),
ct_tiered AS (
  SELECT *, CASE WHEN cost IS NULL THEN NULL WHEN pct <= 0.25 THEN 'poor' WHEN pct <= 0.5 THEN 'fair'
                 WHEN pct <= 0.75 THEN 'good' ELSE 'excellent' END AS tier FROM ct_ranked),
ct AS (
  SELECT zip1, """ + _year_pivot("cost") + ", " + ", ".join(
    f"coalesce(max(CASE WHEN year = {y} THEN tier END), 'poor') AS \"{y}_cat\"" for y in REPORT_YEARS) + """
  FROM ct_tiered GROUP BY zip1)"""

_KEYWORD_CTES = """,
kw_tags AS (SELECT unnest([""" + ", ".join(f"'{t}'" for t in REPORT_TAGS) + """]) AS tag),
kw_tagged AS (SELECT g.zip1, g.year, g.job_num, kw_tags.tag FROM g CROSS JOIN kw_tags
              WHERE contains(g.job_descrip_keyword, kw_tags.tag) AND g.year BETWEEN 2010 AND 2019),
kw_cells AS (SELECT zip1, tag, year, count(DISTINCT job_num) AS jobs FROM kw_tagged GROUP BY ALL),
kw_complete AS (SELECT zip1 FROM kw_cells GROUP BY zip1 HAVING count(DISTINCT tag) = """ + str(len(REPORT_TAGS)) + """),
kw AS (
  SELECT c.zip1, """ + ", ".join(
    f"max(CASE WHEN tag = '{t}' AND year = {y} THEN jobs END) AS \"{y}_{t}_cnt\""
    for t in REPORT_TAGS for y in REPORT_YEARS) + """
  FROM kw_cells c WHERE EXISTS (SELECT 1 FROM kw_complete k WHERE k.zip1 IS NOT DISTINCT FROM c.zip1)
  GROUP BY c.zip1)"""

PERMITS_COST_TIERS_SQL = "WITH" + _GEO_CTES + _COST_TIER_CTES + "\nSELECT * FROM ct"

PERMITS_KEYWORD_COUNTS_SQL = "WITH" + _GEO_CTES + _KEYWORD_CTES + "\nSELECT * FROM kw"

PERMITS_TAG_YEAR_COUNTS_SQL = "WITH" + _LOAD_CTES + """,
tagged AS (SELECT CAST(year(permitted_date) AS INTEGER) AS year, job_num,
                  unnest(list_distinct(string_split(job_descrip_keyword, ','))) AS tag FROM cleaned)
SELECT tag, year, count(DISTINCT job_num) AS jobs, count(*) AS rows FROM tagged WHERE tag <> '' GROUP BY ALL"""

# Latest version per (job, document); equal action dates are broken by the other
# columns, the way the Spark aggregate compares its row structs (NULL lowest).
PERMITS_CURRENT_DOCUMENTS_SQL = """
SELECT * FROM permit_filings
QUALIFY row_number() OVER (PARTITION BY job_num, doc_num ORDER BY """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in ["latest_action_date"] + [c for c in RAW_COLUMNS if c not in (
        "job_num", "doc_num", "latest_action_date")]) + ") = 1"

PERMITS_FLOOR_AREA_BY_OCCUPANCY_SQL = "WITH" + _GEO_CTES + """
SELECT zip1, proposed_occup_code, year, count(DISTINCT job_num) AS jobs,
       count(construction_area) AS documents_with_area, sum(construction_area) AS total_area,
       avg(construction_area) AS avg_area
FROM (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY job_num, doc_num ORDER BY
        construction_area DESC NULLS LAST, permitted_date DESC NULLS LAST, zip1 DESC NULLS LAST,
        proposed_occup_code DESC NULLS LAST) = 1)
WHERE year BETWEEN 2010 AND 2019 GROUP BY ALL"""

PERMITS_AREA_GEOCODED_SQL = f"""
WITH cleaned AS ({PERMITS_CLEAN_SQL}),
rounded AS (SELECT * REPLACE (round(latitude, 6) AS latitude, round(longitude, 6) AS longitude) FROM cleaned),
outlines AS (
  SELECT DISTINCT zip, boundary FROM zip_boundaries WHERE len(boundary) = len(list_filter(boundary,
    lambda c: coalesce(isfinite(c.longitude) AND isfinite(c.latitude), false)))),
edges AS (
  SELECT zip, boundary, unnest(boundary) AS a, unnest(list_concat(boundary[2:], boundary[1:1])) AS b FROM outlines),
points AS (SELECT DISTINCT latitude AS y, longitude AS x FROM rounded WHERE isfinite(latitude) AND isfinite(longitude)),
inside AS (
  SELECT y, x, zip FROM points JOIN edges ON (a.latitude > y) <> (b.latitude > y)
    AND x < a.longitude + (b.longitude - a.longitude) * (y - a.latitude) / (b.latitude - a.latitude)
  GROUP BY y, x, zip, boundary HAVING count(*) % 2 = 1),
found AS (SELECT y, x, min(zip) AS zip FROM inside GROUP BY y, x)
SELECT rounded.*, found.zip FROM rounded LEFT JOIN found ON latitude = y AND longitude = x"""

PERMITS_SUBTOTALS_SQL = "WITH" + _GEO_CTES + """,
placed AS (SELECT g.*, a.boro FROM geocoded g LEFT JOIN zip_areas a ON g.zip1 = a.zip),
jobs AS (SELECT boro, zip1, job_type, count(DISTINCT job_num) AS jobs, sum(initial_cost) AS permit_cost
         FROM placed GROUP BY ALL)
SELECT 'type' AS level, * FROM jobs
UNION ALL SELECT 'zip', boro, zip1, NULL, count(DISTINCT job_num), sum(initial_cost) FROM placed GROUP BY boro, zip1
UNION ALL SELECT 'boro', boro, NULL, NULL, count(DISTINCT job_num), sum(initial_cost) FROM placed GROUP BY boro
UNION ALL SELECT 'city', NULL, NULL, NULL, count(DISTINCT job_num), sum(initial_cost) FROM placed"""
