"""Service requests: cleaning, quarantine, per-zip metrics and their wide reports.

Cleaning turns raw exports into typed, closed requests in served zips:

* ``created_date`` / ``closed_date`` parse from ``MM/dd/yyyy hh:mm:ss AM|PM`` (UTC);
* ``job_time`` is the absolute difference in days (swapped times stay positive);
* ``year`` / ``closed_year`` are the calendar years of the two times;
* ``city`` is lower-cased with all white space removed;
* ``incident_zip`` loses one trailing ``.digits`` fraction and must then be digits;
* a row is kept when its zip is served and it closed in 2010 or later.

One ordered rule list decides both the kept rows and the quarantine reason, so
clean rows plus rejected rows always equal the input.  The served-zip lookup is a
small fixed table and is broadcast (after a size check), so cleaning never
shuffles the request table, whatever the skew across zips.

Metrics aggregate first (a partial aggregate in every task, then one shuffle of
per-group partial results), and only then rank or pivot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areametrics.functions.text import canonical_text, lenient_int, squash_text, zip_text
from areametrics.functions.times import (elapsed_days, parse_us_timestamp, us_timestamp_date,
                                         us_timestamp_year)
from areametrics.operators.areas import enclosing_area
from areametrics.operators.aggregates import best_per_key, pivot_periods, top_n
from areametrics.operators.filters import first_failure
from areametrics.operators.lookups import broadcast_if_small
from areametrics.operators.tiers import tier_by_rank
from areametrics.operators.upsert import merge_into, read_state, write_state
from areametrics.sources.files import staged, write_csv, write_parquet
from areametrics.sources.tables import SERVICE_REQUESTS_SCHEMA, ZIP_AREAS_SCHEMA, load_table, read_raw

REPORT_YEARS: tuple[int, ...] = tuple(range(2010, 2020))
MIN_CLOSED_YEAR = 2010

CLEAN_COLUMNS = ["unique_key", "created_date", "closed_date", "agency", "complaint_type", "descriptor",
                 "incident_zip", "city", "borough", "latitude", "longitude", "status",
                 "resolution_description", "loaded_at", "job_time", "year", "closed_year"]
RAW_COLUMNS = [f.name for f in SERVICE_REQUESTS_SCHEMA.fields]


# ---------------------------------------------------------------- cleaning

def served_zips(zip_areas: DataFrame) -> DataFrame:
    """Integer zips whose service requests are accepted (the request allow-list)."""
    return (zip_areas.where(F.col("serves_requests"))
            .select(F.col("zip").try_cast("int").alias("_served_zip"))
            .where(F.col("_served_zip").isNotNull()).dropDuplicates())


def typed(raw: DataFrame) -> DataFrame:
    """Parse and derive the cleaned columns, keeping the raw text as ``_raw_*``."""
    created = parse_us_timestamp("created_date")
    closed = parse_us_timestamp("closed_date")
    return raw.select(
        "unique_key",
        created.alias("created_date"), closed.alias("closed_date"),
        "agency", "complaint_type", "descriptor",
        lenient_int("incident_zip").alias("incident_zip"),
        squash_text("city").alias("city"),
        "borough", "latitude", "longitude", "status", "resolution_description", "loaded_at",
        elapsed_days(created, closed).alias("job_time"),
        us_timestamp_year("created_date").alias("year"),
        us_timestamp_year("closed_date").alias("closed_year"),
        F.col("created_date").alias("_raw_created_date"),
        F.col("closed_date").alias("_raw_closed_date"),
        F.col("incident_zip").alias("_raw_incident_zip"),
    )


def classify(raw: DataFrame, zip_areas: DataFrame, min_closed_year: int = MIN_CLOSED_YEAR) -> DataFrame:
    """Typed requests with ``reason``: the first cleaning rule they fail, NULL when kept."""
    t = typed(raw)
    served = broadcast_if_small(served_zips(zip_areas))
    joined = t.join(served, t["incident_zip"] == served["_served_zip"], "left")
    rules = [
        ("zip_invalid", F.col("incident_zip").isNotNull()),
        ("zip_not_served", F.col("_served_zip").isNotNull()),
        ("closed_missing", F.col("closed_date").isNotNull()),
        (f"closed_before_{min_closed_year}", F.col("closed_year") >= F.lit(min_closed_year)),
    ]
    return joined.withColumn("reason", first_failure(rules)).drop("_served_zip")


def clean(raw: DataFrame, zip_areas: DataFrame, min_closed_year: int = MIN_CLOSED_YEAR) -> DataFrame:
    """Typed, closed requests in served zips with ``job_time``, ``year`` and ``closed_year``.

    Rows without closing time or zip text can never pass, so they are filtered on the
    raw columns first, where the filter is pushed down to the scan.
    """
    present = raw.where(F.col("closed_date").isNotNull() & F.col("incident_zip").isNotNull())
    return classify(present, zip_areas, min_closed_year).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejects(raw: DataFrame, zip_areas: DataFrame, min_closed_year: int = MIN_CLOSED_YEAR) -> DataFrame:
    """Every dropped request with its raw time and zip text and the first rule it fails."""
    return (classify(raw, zip_areas, min_closed_year).where(F.col("reason").isNotNull())
            .select("unique_key", F.col("_raw_created_date").alias("created_date"),
                    F.col("_raw_closed_date").alias("closed_date"),
                    F.col("_raw_incident_zip").alias("incident_zip"), "reason"))


# ---------------------------------------------------------------- metrics

def type_counts(cleaned: DataFrame) -> DataFrame:
    """Per (year, zip, complaint type): non-NULL type count, all rows and mean days to close."""
    return cleaned.groupBy("year", "incident_zip", "complaint_type").agg(
        F.count("complaint_type").alias("incident_count"),
        F.count(F.lit(1)).alias("requests"),
        F.avg("job_time").alias("avg_job_time"))


def top_complaints(cleaned: DataFrame, n: int = 5, partition_by: Sequence[str] = ("incident_zip",)) -> DataFrame:
    """Each zip's ``n`` largest (year, type) counts across all years; ties by year, then type."""
    counts = cleaned.groupBy("year", "incident_zip", "complaint_type").agg(
        F.count("complaint_type").alias("incident_count"))
    order = [F.col("incident_count").desc(), F.col("year").asc_nulls_last(),
             F.col("complaint_type").asc_nulls_last()]
    return top_n(counts, list(partition_by), order, n).select(
        "year", "incident_zip", "complaint_type", "incident_count")


def completion_time(cleaned: DataFrame) -> DataFrame:
    """Mean days to close per (creation year, zip), NULL year included."""
    return cleaned.groupBy("year", "incident_zip").agg(F.avg("job_time").alias("avg_job_time"))


def slowest_complaints(cleaned: DataFrame, n: int = 5, partition_by: Sequence[str] = ("incident_zip",)) -> DataFrame:
    """Each zip's ``n`` slowest (year, type) pairs by mean days to close; NULL means last."""
    means = cleaned.groupBy("year", "incident_zip", "complaint_type").agg(
        F.avg("job_time").alias("avg_job_time"))
    order = [F.col("avg_job_time").desc_nulls_last(), F.col("year").asc_nulls_last(),
             F.col("complaint_type").asc_nulls_last()]
    return top_n(means, list(partition_by), order, n).select(
        "year", "incident_zip", "complaint_type", "avg_job_time")


def wide_complaint_counts(top: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Top complaint counts with one ``<Y>_incident_count`` column per year, 0 when absent."""
    return pivot_periods(top, ["incident_zip", "complaint_type"], "year", "incident_count",
                         years, "{p}_incident_count", fill=0)


def wide_completion_time(completion: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Mean days to close with one ``<Y>_job_time`` column per year, 0 when absent or NULL."""
    return pivot_periods(completion, ["incident_zip"], "year", "avg_job_time",
                         years, "{p}_job_time", fill=0.0, agg=F.max)


def wide_slowest_complaints(slowest: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Slowest pairs with one ``<Y>_job_time`` column per year, 0 when absent or NULL."""
    return pivot_periods(slowest, ["incident_zip", "complaint_type"], "year", "avg_job_time",
                         years, "{p}_job_time", fill=0.0, agg=F.max)


def completion_tiers(completion: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Grade zips per year by mean days to close: slowest quarter 'poor', fastest 'excellent'."""
    rows = completion.where(F.col("year").isin(list(years)) & F.col("avg_job_time").isNotNull())
    return tier_by_rank(rows, "avg_job_time", by=["year"], descending=True).select(
        "year", "incident_zip", "avg_job_time", "tier")


def city_counts(cleaned: DataFrame) -> DataFrame:
    """Requests per normalised city name; NULL city is a group."""
    return cleaned.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))


def complaint_type_variants(raw: DataFrame) -> DataFrame:
    """Stored spellings of each complaint type that differ only in case or white space."""
    return (raw.where(F.col("complaint_type").isNotNull())
            .groupBy(canonical_text("complaint_type").alias("canonical"), F.col("complaint_type").alias("variant"))
            .agg(F.count(F.lit(1)).alias("rows")))


def date_anomalies(raw: DataFrame) -> DataFrame:
    """Per creation year: rows, and rows with missing, placeholder or reversed closing times."""
    created = parse_us_timestamp("created_date")
    closed = parse_us_timestamp("closed_date")
    return (raw.select(us_timestamp_year("created_date").alias("year"), created.alias("_c"), closed.alias("_d"),
                       us_timestamp_year("closed_date").alias("_dy"))
            .groupBy("year").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_d").isNull()).alias("closed_missing"),
                F.count_if(F.col("_dy") < 1990).alias("closed_before_1990"),
                F.count_if(F.col("_d") < F.col("_c")).alias("closed_before_created")))


def profile_ranges(cleaned: DataFrame) -> DataFrame:
    """One row: counts and both ends of the time and duration columns."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unique_key").alias("distinct_keys"),
        F.min("created_date").alias("min_created"), F.max("created_date").alias("max_created"),
        F.min("closed_date").alias("min_closed"), F.max("closed_date").alias("max_closed"),
        F.min("job_time").alias("min_job_time"), F.max("job_time").alias("max_job_time"),
        F.count_if(F.col("closed_date") < F.col("created_date")).alias("swapped"))


def latest_state(raw: DataFrame) -> DataFrame:
    """One row per request key: the version with the greatest ``loaded_at``."""
    return best_per_key(raw.select(*RAW_COLUMNS), ["unique_key"], [F.col("loaded_at")], pick="max")


def version_history(raw: DataFrame) -> DataFrame:
    """Every exported version of a request with the period in which it was the current one.

    Copies of a version count once.  A late version takes its place among the others, whatever the
    order of the input.  The versions of one request are sorted in one task.
    """
    versions = best_per_key(raw.select(*RAW_COLUMNS), ["unique_key", "loaded_at"], [])
    w = Window.partitionBy("unique_key").orderBy("loaded_at")
    return versions.select(
        *[c for c in RAW_COLUMNS if c != "loaded_at"], F.row_number().over(w).alias("version"),
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(w).alias("valid_to"))


def recovered_zips(raw: DataFrame, zip_areas: DataFrame, zip_boundaries: DataFrame,
                   min_closed_year: int = MIN_CLOSED_YEAR) -> DataFrame:
    """Closed requests without a usable zip whose zip can be told from its first digits or their location.

    ``zip_from`` says which: ``text`` for a nine-digit zip of a known area, else ``location``.  Requests
    of a known area that is not served stay out.
    """
    areas = broadcast_if_small(zip_areas.groupBy(F.col("zip").try_cast("int").alias("_area")).agg(
        F.bool_or("serves_requests").alias("_served")).where("_area is not null"))
    lost = (typed(raw).where(F.col("closed_year") >= min_closed_year)
            .join(areas, F.col("incident_zip") == F.col("_area"), "left_anti"))
    nine_digits = F.col("_raw_incident_zip").rlike(r"^[0-9]{5}-[0-9]{4}\z")
    lost = lost.withColumn("_text", F.when(nine_digits, F.substring("_raw_incident_zip", 1, 5).try_cast("int")))
    lost = lost.join(areas.select(F.col("_area").alias("_text_area")), F.col("_text") == F.col("_text_area"), "left")
    placed = enclosing_area(lost, zip_boundaries, name="_location")
    found = placed.withColumn("incident_zip", F.coalesce("_text_area", F.col("_location").try_cast("int"))).withColumn(
        "zip_from", F.when(F.col("_text_area").isNotNull(), "text").otherwise("location"))
    served = areas.where("_served")
    return found.join(served, F.col("incident_zip") == F.col("_area"), "left_semi").select(*CLEAN_COLUMNS, "zip_from")


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_surges(cleaned: DataFrame, min_requests: int = 20, factor: float = 3.0, lookback_days: int = 7) -> DataFrame:
    """Zip-days with at least ``min_requests`` and ``factor`` times the mean of the previous days.

    The baseline is the mean count over the ``lookback_days`` preceding calendar days,
    days without requests counting 0: a range window over day numbers sums whatever
    days exist, and dividing by the window length supplies the zeros.
    """
    days = (cleaned.select("incident_zip", utc_day(F.col("created_date")).alias("day"))
            .where(F.col("day").isNotNull())
            .groupBy("incident_zip", "day").agg(F.count(F.lit(1)).alias("requests")))
    return surges_from_counts(days, min_requests, factor, lookback_days)


def surges_from_counts(days: DataFrame, min_requests: int = 20, factor: float = 3.0,
                       lookback_days: int = 7) -> DataFrame:
    """Apply the surge rule to per-(zip, day) request counts."""
    w = Window.partitionBy("incident_zip").orderBy(F.unix_date("day")).rangeBetween(-lookback_days, -1)
    with_base = days.withColumn("baseline", F.coalesce(F.sum("requests").over(w), F.lit(0)) / F.lit(float(lookback_days)))
    return with_base.where((F.col("requests") >= min_requests)
                           & (F.col("requests") >= F.lit(factor) * F.col("baseline"))).select(
        "incident_zip", "day", "requests", "baseline")


def daily_open_backlog(raw: DataFrame, zip_areas: DataFrame, first_day: str = "2010-01-01",
                       last_day: str = "2019-12-31") -> DataFrame:
    """Open requests per served zip at the end of each day in [first_day, last_day].

    The current version of a request is its newest export (equal load times are
    broken by the time and zip text).  Each request contributes +1 on its creation day
    and -1 on its closing day
    (when that comes later); a running sum per zip over the days with changes gives
    the open count, which then holds until the next change.  Only the per-zip daily
    changes are windowed, so the work is bounded by zips x days, not by requests.
    """
    # Only four columns are needed, so the newest version per key is chosen on them
    # alone; the long text columns never enter the shuffle.
    needed = ["unique_key", "loaded_at", "created_date", "closed_date", "incident_zip"]
    current = best_per_key(raw.select(*needed), ["unique_key"], [F.col("loaded_at")], pick="max")
    served = broadcast_if_small(served_zips(zip_areas))
    z = lenient_int("incident_zip")
    opened = us_timestamp_date("created_date")
    closed = us_timestamp_date("closed_date")
    base = (current.select(z.alias("incident_zip"), opened.alias("_open"), closed.alias("_close"))
            .where(F.col("_open").isNotNull())
            .join(served, F.col("incident_zip") == served["_served_zip"], "left_semi")
            .where(F.col("_close").isNull() | (F.col("_close") > F.col("_open"))))
    changes = base.select("incident_zip", F.explode(F.array(
        F.struct(F.col("_open").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.col("_close").alias("day"), F.lit(-1).alias("delta")))).alias("_c")).select(
        "incident_zip", "_c.day", "_c.delta").where(F.col("day").isNotNull())
    daily = changes.groupBy("incident_zip", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("incident_zip").orderBy("day")
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    spans = (daily.withColumn("open", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_next", F.lead("day").over(w))
             .withColumn("_from", F.greatest(F.col("day"), lo))
             .withColumn("_to", F.least(F.coalesce(F.date_sub(F.col("_next"), 1), hi), hi))
             .where((F.col("open") > 0) & (F.col("_from") <= F.col("_to"))))
    return spans.select("incident_zip", F.explode(F.sequence("_from", "_to")).alias("day"),
                        F.col("open").cast("long").alias("open"))


def refit_centroids(cleaned: DataFrame) -> DataFrame:
    """Mean request location per zip, as an estimate of the zip's centroid."""
    return (cleaned.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy("incident_zip").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                                         F.count(F.lit(1)).alias("requests"))
            .select(zip_text("incident_zip").alias("zip"), "latitude", "longitude", "requests"))


def approx_job_time_quantiles(cleaned: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of days to close per zip and complaint type.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    rows / accuracy), merged map-side, instead of sorting every group.
    """
    return (cleaned.where(F.col("job_time").isNotNull())
            .groupBy("incident_zip", "complaint_type").agg(
                F.count(F.lit(1)).alias("rows"),
                F.percentile_approx("job_time", 0.5, accuracy).alias("p50"),
                F.percentile_approx("job_time", 0.9, accuracy).alias("p90")))


def frequent_complaint_types(cleaned: DataFrame, share: float = 0.01,
                             years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Complaint types with at least ``share`` of their year's requests, with their counts.

    Counting per (year, type) keeps one partial counter per type in every task, so
    the shuffle carries at most tasks x types rows whatever the input size; the
    per-year totals come from the same counts.
    """
    counts = (cleaned.where(F.col("year").isin(list(years)))
              .groupBy("year", "complaint_type").agg(F.count(F.lit(1)).alias("approx_count")))
    w = Window.partitionBy("year")
    return (counts.withColumn("_n", F.sum("approx_count").over(w))
            .where(F.col("complaint_type").isNotNull() & (F.col("approx_count") >= F.lit(share) * F.col("_n")))
            .select("year", "complaint_type", "approx_count"))



LATE_AFTER_DAYS = 3


def late_closures(cleaned: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Requests loaded more than ``late_after_days`` after the end of the UTC hour they closed in.

    These are the rows an hourly closure count sets aside; ``hours_late`` says how far
    past that deadline each one arrived.
    """
    from areametrics.functions.times import utc_hour_start
    start = utc_hour_start(F.col("closed_date"))
    return (cleaned.select("unique_key", "incident_zip", "complaint_type", "closed_date", "loaded_at",
                           start.alias("window_start"),
                           hours_late(F.col("closed_date"), F.col("loaded_at"), late_after_days).alias("hours_late"))
            .where(F.col("hours_late") > 0))


def hours_late(closed, loaded, late_after_days: int = LATE_AFTER_DAYS):
    """Hours by which ``loaded`` passes the deadline: the end of the UTC hour containing
    ``closed`` plus ``late_after_days`` days of 24 hours (no calendar or zone rules)."""
    from areametrics.functions.times import utc_hour_start
    deadline = F.unix_seconds(utc_hour_start(closed)) + F.lit(3600 + 86400 * int(late_after_days))
    return (F.unix_micros(loaded) / F.lit(1e6) - deadline) / F.lit(3600.0)


def agency_completion(cleaned: DataFrame, years: Sequence[int] = REPORT_YEARS, within_days: float = 7.0,
                      accuracy: int = 1000) -> DataFrame:
    """Per agency and creation year: requests, mean and approximate median days to close,
    and the share closed within ``within_days``.

    The median is a ``percentile_approx`` sketch (rank error at most rows / accuracy),
    because an agency-year can hold a large share of all requests.
    """
    rows = cleaned.where(F.col("year").isin(list(years)) & F.col("job_time").isNotNull())
    return rows.groupBy("agency", "year").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("job_time").alias("avg_job_time"),
        F.percentile_approx("job_time", 0.5, accuracy).alias("median_job_time"),
        (F.count_if(F.col("job_time") <= within_days) / F.count(F.lit(1))).alias("share_within_week"))


def repeat_locations(cleaned: DataFrame, within_days: int = 30, scale: int = 4,
                     years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Per zip and creation year: requests with a location, and how many repeat an earlier
    request of the same complaint type at the same location within ``within_days``.

    A location is the pair of coordinates rounded to ``scale`` decimals.  A request is a
    repeat when the previous request with the same zip, location and type was created
    at most ``within_days`` earlier.

    The work is aggregate-first so that a busy location cannot overload one task: per
    (key, UTC day) every request after the day's first is a repeat; only the first one
    needs the key's latest request of the preceding days, which a window over the
    per-day aggregates (at most one row per key and day) supplies.
    """
    key = ["incident_zip", "_lat", "_lon", "complaint_type"]
    secs = F.unix_seconds(F.col("created_date"))
    located = (cleaned.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                             & F.col("created_date").isNotNull())
               .select("unique_key", F.struct(
                   secs.alias("_t"), "incident_zip", "complaint_type", F.round("latitude", scale).alias("_lat"),
                   F.round("longitude", scale).alias("_lon")).alias("r")))
    # copies of a request are no repeats of it
    located = located.groupBy("unique_key").agg(F.min("r").alias("r")).select(
        "r.*", F.floor(F.col("r._t") / F.lit(86400)).alias("_day"))
    days = located.groupBy(*key, "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    w = (Window.partitionBy(*[F.col(k) for k in key]).orderBy("_day")
         .rangeBetween(-(int(within_days) + 1), -1))
    prev_last = F.max("_last").over(w)
    first_repeats = F.when(F.col("_first") - prev_last <= F.lit(int(within_days) * 86400), 1).otherwise(0)
    per_day = days.select("incident_zip", "_day", "_n", (F.col("_n") - 1 + first_repeats).alias("_repeats"))
    year = F.year(F.date_from_unix_date(F.col("_day").cast("int")))
    return (per_day.withColumn("year", year).where(F.col("year").isin(list(years)))
            .groupBy("incident_zip", "year")
            .agg(F.sum("_n").alias("requests"), F.sum("_repeats").alias("repeats"))
            .withColumn("repeat_share", F.col("repeats") / F.col("requests")))

# ---------------------------------------------------------------- table-level queries

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "service_requests")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(_raw(spark, tables_dir), load_table(spark, tables_dir, "zip_areas"))


def requests_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def requests_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(_raw(spark, tables_dir), load_table(spark, tables_dir, "zip_areas"))


def requests_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of every request with their periods."""
    return version_history(_raw(spark, tables_dir))


def requests_zip_recovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cleaning drops for their zip, with the zip found otherwise."""
    return recovered_zips(_raw(spark, tables_dir), load_table(spark, tables_dir, "zip_areas"),
                          load_table(spark, tables_dir, "zip_boundaries"))


def requests_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_counts(_clean(spark, tables_dir))


def requests_top_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_complaints(_clean(spark, tables_dir))


def requests_completion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_time(_clean(spark, tables_dir))


def requests_slowest_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slowest_complaints(_clean(spark, tables_dir))


def requests_wide_complaint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_complaint_counts(top_complaints(_clean(spark, tables_dir)))


def requests_wide_completion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_completion_time(completion_time(_clean(spark, tables_dir)))


def requests_wide_slowest_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_slowest_complaints(slowest_complaints(_clean(spark, tables_dir)))


def requests_completion_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_tiers(completion_time(_clean(spark, tables_dir)))


def requests_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_counts(_clean(spark, tables_dir))


def requests_complaint_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaint_type_variants(_raw(spark, tables_dir))


def requests_date_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_anomalies(_raw(spark, tables_dir))


def requests_profile_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ranges(_clean(spark, tables_dir))


def requests_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_state(_raw(spark, tables_dir))


def requests_daily_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_surges(_clean(spark, tables_dir))


def requests_daily_open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_open_backlog(_raw(spark, tables_dir), load_table(spark, tables_dir, "zip_areas"))


def zip_centroid_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refit_centroids(_clean(spark, tables_dir))


def requests_late_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_closures(_clean(spark, tables_dir))


def requests_repeat_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_locations(_clean(spark, tables_dir))


def requests_agency_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agency_completion(_clean(spark, tables_dir))


def requests_approx_job_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_job_time_quantiles(_clean(spark, tables_dir))


def requests_approx_top_complaint_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_complaint_types(_clean(spark, tables_dir))


# ---------------------------------------------------------------- jobs that write

def run_clean(spark: SparkSession, requests_path: str, zip_areas_path: str, output_path: str,
              rejects_path: str | None = None, fmt: str | None = None) -> None:
    """Clean a raw request export into Parquet partitioned by year, plus its quarantine.

    Raw columns are read by name against the declared schema.  The clean output
    must not exist yet: an earlier result is never replaced silently.  Rejected rows
    go to ``rejects_path`` (default: ``<output_path>_rejects``).
    """
    raw = read_raw(spark, requests_path, SERVICE_REQUESTS_SCHEMA, fmt)
    zips = read_raw(spark, zip_areas_path, ZIP_AREAS_SCHEMA, None)
    with staged(spark, rejects_path or f"{output_path.rstrip('/')}_rejects", output_path) as (dropped, kept):
        write_parquet(rejects(raw, zips), dropped)
        write_parquet(clean(raw, zips), kept, partition_by=["year"])


def group_stats(cleaned: DataFrame) -> DataFrame:
    """Per (year, zip, type): non-NULL type count, rows, and the sum and count of job times.

    Every per-zip request metric can be derived from this one small aggregate.
    """
    return cleaned.groupBy("year", "incident_zip", "complaint_type").agg(
        F.count("complaint_type").alias("incident_count"), F.count(F.lit(1)).alias("requests"),
        F.sum("job_time").alias("job_time_sum"), F.count("job_time").alias("job_time_n"))


def metrics_from_stats(stats: DataFrame, n: int = 5) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Top complaints, completion time and slowest complaints from :func:`group_stats`."""
    top = top_n(stats, ["incident_zip"], [F.col("incident_count").desc(), F.col("year").asc_nulls_last(),
                                          F.col("complaint_type").asc_nulls_last()], n).select(
        "year", "incident_zip", "complaint_type", "incident_count")
    completion = stats.groupBy("year", "incident_zip").agg(
        (F.sum("job_time_sum") / F.sum("job_time_n")).alias("avg_job_time"))
    means = stats.select("year", "incident_zip", "complaint_type",
                         (F.col("job_time_sum") / F.col("job_time_n")).alias("avg_job_time"))
    slowest = top_n(means, ["incident_zip"], [F.col("avg_job_time").desc_nulls_last(),
                                              F.col("year").asc_nulls_last(),
                                              F.col("complaint_type").asc_nulls_last()], n).select(
        "year", "incident_zip", "complaint_type", "avg_job_time")
    return top, completion, slowest


def run_metrics(spark: SparkSession, clean_path: str, output_dir: str, mode: str = "errorifexists") -> None:
    """From a cleaned request table, write the three per-zip metric tables as Parquet.

    The cleaned table is read once: its per-(year, zip, type) aggregate is
    checkpointed to the shared folder and the three tables are derived from it.
    """
    from areametrics.session import shared_dir
    shared_dir(spark)
    stats = group_stats(spark.read.parquet(clean_path)).checkpoint()
    top, completion, slowest = metrics_from_stats(stats)
    out = output_dir.rstrip("/")
    write_parquet(top, f"{out}/top_complaints", mode)
    write_parquet(completion, f"{out}/completion_time", mode)
    write_parquet(slowest, f"{out}/slowest_complaints", mode)


def run_wide_reports(spark: SparkSession, metrics_dir: str, output_dir: str, mode: str = "overwrite") -> None:
    """Turn the metric tables into year-per-column CSV reports with a header row."""
    src, out = metrics_dir.rstrip("/"), output_dir.rstrip("/")
    write_csv(wide_complaint_counts(spark.read.parquet(f"{src}/top_complaints")),
              f"{out}/complaint_counts", mode=mode)
    write_csv(wide_completion_time(spark.read.parquet(f"{src}/completion_time")),
              f"{out}/completion_time", mode=mode)
    write_csv(wide_slowest_complaints(spark.read.parquet(f"{src}/slowest_complaints")),
              f"{out}/slowest_complaints", mode=mode)



def run_latest_state(spark: SparkSession, requests_path: str, state_table: str, fmt: str | None = None) -> DataFrame:
    """Upsert a batch of raw request versions into the current-state table at ``state_table``.

    A stored row is replaced only by a version with a greater ``loaded_at``.  The merge is idempotent, so a
    rerun after a stop leaves no duplicates and re-applying the same input changes nothing.
    """
    raw = read_raw(spark, requests_path, SERVICE_REQUESTS_SCHEMA, fmt).select(*RAW_COLUMNS)
    return merge_into(spark, state_table, raw, ["unique_key"], [F.col("loaded_at")], pick="max")


def merge_history(history: DataFrame | None, versions: DataFrame) -> DataFrame:
    """``history`` (see :func:`version_history`) with further raw ``versions`` in their places.

    Only requests with new versions are put in order again; the others pass through.
    """
    if history is None:
        return version_history(versions)
    changed = versions.select("unique_key").distinct()
    known = history.join(changed, "unique_key", "left_semi").withColumnRenamed("valid_from", "loaded_at")
    again = version_history(known.select(*RAW_COLUMNS).union(versions.select(*RAW_COLUMNS)))
    return again.unionByName(history.join(changed, "unique_key", "left_anti"))


def run_version_history(spark: SparkSession, requests_path: str, table: str, fmt: str | None = None) -> DataFrame:
    """Merge an export of request versions into the history table at ``table``; returns the whole history.

    Exports may come in any order, overlap or be merged again.
    """
    raw = read_raw(spark, requests_path, SERVICE_REQUESTS_SCHEMA, fmt)
    return write_state(spark, table, merge_history(read_state(spark, table), raw))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what one query returns, in DuckDB SQL over the raw tables
# registered as views under their own names.  Tests compare the Spark result with it.

_CLEAN_CTES = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
         THEN try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') END AS c_ts,
    CASE WHEN regexp_full_match(closed_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
         THEN try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') END AS d_ts,
    CASE WHEN regexp_full_match(regexp_replace(incident_zip, '\.\d+$', ''), '\d+')
         THEN TRY_CAST(regexp_replace(incident_zip, '\.\d+$', '') AS INTEGER) END AS zip_int
  FROM service_requests),
served AS (
  SELECT DISTINCT TRY_CAST(zip AS INTEGER) AS z FROM zip_areas
  WHERE serves_requests AND TRY_CAST(zip AS INTEGER) IS NOT NULL),
classified AS (
  SELECT p.*, CASE WHEN p.zip_int IS NULL THEN 'zip_invalid'
                   WHEN s.z IS NULL THEN 'zip_not_served'
                   WHEN p.d_ts IS NULL THEN 'closed_missing'
                   WHEN year(p.d_ts) < 2010 THEN 'closed_before_2010' END AS reason
  FROM parsed p LEFT JOIN served s ON p.zip_int = s.z),
clean AS (
  SELECT unique_key, c_ts AS created_date, d_ts AS closed_date, agency, complaint_type, descriptor,
         zip_int AS incident_zip, lower(regexp_replace(city, '\s', '', 'g')) AS city, borough,
         latitude, longitude, status, resolution_description, loaded_at,
         abs(epoch(d_ts) - epoch(c_ts)) / 86400.0 AS job_time,
         CAST(year(c_ts) AS INTEGER) AS year, CAST(year(d_ts) AS INTEGER) AS closed_year
  FROM classified WHERE reason IS NULL)"""

REQUESTS_CLEAN_SQL = "WITH" + _CLEAN_CTES + "\nSELECT * FROM clean"

REQUESTS_REJECTS_SQL = "WITH" + _CLEAN_CTES + r"""
SELECT unique_key, created_date, closed_date, incident_zip, reason FROM classified WHERE reason IS NOT NULL"""

REQUESTS_TYPE_COUNTS_SQL = "WITH" + _CLEAN_CTES + r"""
SELECT year, incident_zip, complaint_type, count(complaint_type) AS incident_count, count(*) AS requests,
       avg(job_time) AS avg_job_time
FROM clean GROUP BY ALL"""

_TOP = r""",
counts AS (SELECT year, incident_zip, complaint_type, count(complaint_type) AS incident_count
           FROM clean GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY incident_zip ORDER BY incident_count DESC,
                  year ASC NULLS LAST, complaint_type ASC NULLS LAST) AS rn FROM counts),
top AS (SELECT year, incident_zip, complaint_type, incident_count FROM ranked WHERE rn <= 5)"""

REQUESTS_TOP_COMPLAINTS_SQL = "WITH" + _CLEAN_CTES + _TOP + "\nSELECT * FROM top"

_SLOW = r""",
means AS (SELECT year, incident_zip, complaint_type, avg(job_time) AS avg_job_time FROM clean GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY incident_zip ORDER BY avg_job_time DESC NULLS LAST,
                  year ASC NULLS LAST, complaint_type ASC NULLS LAST) AS rn FROM means),
slow AS (SELECT year, incident_zip, complaint_type, avg_job_time FROM ranked WHERE rn <= 5)"""

REQUESTS_SLOWEST_COMPLAINTS_SQL = "WITH" + _CLEAN_CTES + _SLOW + "\nSELECT * FROM slow"

_COMPLETION = r""",
completion AS (SELECT year, incident_zip, avg(job_time) AS avg_job_time FROM clean GROUP BY ALL)"""

REQUESTS_COMPLETION_TIME_SQL = "WITH" + _CLEAN_CTES + _COMPLETION + "\nSELECT * FROM completion"


def _year_cells(value: str, suffix: str, fill: str) -> str:
    return ",\n       ".join(
        f"coalesce(max(CASE WHEN year = {y} THEN {value} END), {fill}) AS \"{y}_{suffix}\"" for y in REPORT_YEARS)


REQUESTS_WIDE_COMPLAINT_COUNTS_SQL = "WITH" + _CLEAN_CTES + _TOP + f"""
SELECT incident_zip, complaint_type,
       {_year_cells("incident_count", "incident_count", "0")}
FROM top GROUP BY incident_zip, complaint_type"""

REQUESTS_WIDE_COMPLETION_TIME_SQL = "WITH" + _CLEAN_CTES + _COMPLETION + f"""
SELECT incident_zip,
       {_year_cells("avg_job_time", "job_time", "0.0")}
FROM completion GROUP BY incident_zip"""

REQUESTS_WIDE_SLOWEST_COMPLAINTS_SQL = "WITH" + _CLEAN_CTES + _SLOW + f"""
SELECT incident_zip, complaint_type,
       {_year_cells("avg_job_time", "job_time", "0.0")}
FROM slow GROUP BY incident_zip, complaint_type"""

REQUESTS_COMPLETION_TIERS_SQL = "WITH" + _CLEAN_CTES + _COMPLETION + r""",
rows AS (SELECT * FROM completion WHERE year BETWEEN 2010 AND 2019 AND avg_job_time IS NOT NULL),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY year ORDER BY avg_job_time DESC)
             + (count(*) OVER (PARTITION BY year, avg_job_time) - 1) / 2.0)
            / count(*) OVER (PARTITION BY year) AS pct FROM rows)
SELECT year, incident_zip, avg_job_time,
       CASE WHEN pct <= 0.25 THEN 'poor' WHEN pct <= 0.5 THEN 'fair' WHEN pct <= 0.75 THEN 'good'
            ELSE 'excellent' END AS tier
FROM ranked"""

REQUESTS_CITY_COUNTS_SQL = "WITH" + _CLEAN_CTES + "\nSELECT city, count(*) AS rows FROM clean GROUP BY city"

REQUESTS_COMPLAINT_TYPE_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(regexp_replace(complaint_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS canonical,
       complaint_type AS variant, count(*) AS rows
FROM service_requests WHERE complaint_type IS NOT NULL GROUP BY ALL"""

REQUESTS_DATE_ANOMALIES_SQL = "WITH" + _CLEAN_CTES + r"""
SELECT CAST(year(c_ts) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE d_ts IS NULL) AS closed_missing,
       count(*) FILTER (WHERE year(d_ts) < 1990) AS closed_before_1990,
       count(*) FILTER (WHERE d_ts < c_ts) AS closed_before_created
FROM parsed GROUP BY 1"""

REQUESTS_PROFILE_RANGES_SQL = "WITH" + _CLEAN_CTES + r"""
SELECT count(*) AS rows, count(DISTINCT unique_key) AS distinct_keys,
       min(created_date) AS min_created, max(created_date) AS max_created,
       min(closed_date) AS min_closed, max(closed_date) AS max_closed,
       min(job_time) AS min_job_time, max(job_time) AS max_job_time,
       count(*) FILTER (WHERE closed_date < created_date) AS swapped
FROM clean"""

REQUESTS_DAILY_SURGES_SQL = "WITH" + _CLEAN_CTES + r""",
days AS (SELECT incident_zip, CAST(created_date AS DATE) AS day, count(*) AS requests
         FROM clean WHERE created_date IS NOT NULL GROUP BY ALL),
based AS (
  SELECT d.incident_zip, d.day, d.requests,
         coalesce((SELECT sum(p.requests) FROM days p WHERE p.incident_zip = d.incident_zip
                   AND p.day >= d.day - 7 AND p.day < d.day), 0) / 7.0 AS baseline
  FROM days d)
SELECT * FROM based WHERE requests >= 20 AND requests >= 3 * baseline"""

REQUESTS_ZIP_CENTROID_REFIT_SQL = "WITH" + _CLEAN_CTES + r"""
SELECT lpad(CAST(incident_zip AS VARCHAR), 5, '0') AS zip, avg(latitude) AS latitude,
       avg(longitude) AS longitude, count(*) AS requests
FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY incident_zip"""

# Newest version per key; equal load times are broken by the other columns, the
# way the Spark aggregate compares its row structs (NULL lowest).
_LATEST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in
                          ["loaded_at"] + [c for c in RAW_COLUMNS if c not in ("unique_key", "loaded_at")])

REQUESTS_LATEST_STATE_SQL = f"""
SELECT * FROM service_requests
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY {_LATEST_ORDER}) = 1"""

REQUESTS_DAILY_OPEN_BACKLOG_SQL = r"""
WITH latest AS (
  SELECT * FROM service_requests QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY
    loaded_at DESC NULLS LAST, created_date DESC NULLS LAST, closed_date DESC NULLS LAST,
    incident_zip DESC NULLS LAST) = 1),
parsed AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(incident_zip, '\.\d+$', ''), '\d+')
              THEN TRY_CAST(regexp_replace(incident_zip, '\.\d+$', '') AS INTEGER) END AS zip_int,
         CASE WHEN regexp_full_match(created_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
              THEN try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') END AS c_ts,
         CASE WHEN regexp_full_match(closed_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
              THEN try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') END AS d_ts
  FROM latest),
served AS (SELECT DISTINCT TRY_CAST(zip AS INTEGER) AS z FROM zip_areas WHERE serves_requests),
kept AS (SELECT p.* FROM parsed p JOIN served s ON p.zip_int = s.z WHERE c_ts IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2010-01-01', DATE '2019-12-31', INTERVAL 1 DAY) t(d)),
spans AS (
  SELECT zip_int, CAST(c_ts AS DATE) AS first_day,
         CASE WHEN d_ts IS NULL THEN DATE '2019-12-31' ELSE CAST(d_ts AS DATE) - 1 END AS last_day
  FROM kept)
SELECT s.zip_int AS incident_zip, d.day, count(*) AS open
FROM spans s JOIN days d ON d.day BETWEEN s.first_day AND s.last_day
GROUP BY ALL"""

REQUESTS_LATE_CLOSURES_SQL = "WITH" + _CLEAN_CTES + f""",
hours AS (SELECT *, date_trunc('hour', closed_date) AS window_start FROM clean)
SELECT unique_key, incident_zip, complaint_type, closed_date, loaded_at, window_start,
       (epoch(loaded_at) - epoch(window_start + INTERVAL 1 HOUR + INTERVAL {LATE_AFTER_DAYS} DAY)) / 3600.0
         AS hours_late
FROM hours
WHERE epoch(loaded_at) > epoch(window_start + INTERVAL 1 HOUR + INTERVAL {LATE_AFTER_DAYS} DAY)"""

REQUESTS_REPEAT_LOCATIONS_SQL = "WITH" + _CLEAN_CTES + r""",
located AS (
  SELECT incident_zip, complaint_type,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(24,12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(24,12)), 4) AS DOUBLE) AS lon,
         epoch(created_date) AS t FROM clean
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND created_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY epoch(created_date), incident_zip,
                             complaint_type NULLS FIRST, 3, 4) = 1),
flagged AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY incident_zip, lat, lon, complaint_type ORDER BY t)
                      <= 30 * 86400 THEN 1 ELSE 0 END AS repeat
  FROM located)
SELECT incident_zip, CAST(year(to_timestamp(t)) AS INTEGER) AS year, count(*) AS requests,
       sum(repeat) AS repeats, sum(repeat) / count(*) AS repeat_share
FROM flagged WHERE year(to_timestamp(t)) BETWEEN 2010 AND 2019 GROUP BY 1, 2"""

REQUESTS_VERSION_HISTORY_SQL = f"""
WITH versions AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key, loaded_at ORDER BY {_LATEST_ORDER}) = 1)
SELECT * EXCLUDE (loaded_at), row_number() OVER w AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY unique_key ORDER BY loaded_at NULLS FIRST)"""
