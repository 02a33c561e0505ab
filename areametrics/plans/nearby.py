"""What happens close by: requests that report the same incident, and complaints around building permits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areametrics.functions.text import canonical_text
from areametrics.functions.times import parse_us_timestamp
from areametrics.operators.aggregates import best_per_key
from areametrics.operators.proximity import chained, is_located, join_in_reach, patch
from areametrics.plans import permits, requests
from areametrics.session import shared_dir
from areametrics.sources.tables import load_table

NEAR_MILES = 0.1
NEAR_HOURS = 6
AROUND_DAYS = 180


def incidents(raw: DataFrame, miles: float = NEAR_MILES, hours: int = NEAR_HOURS) -> DataFrame:
    """The incident of each current request, and how many requests report it.

    Two requests report the same incident if they have the same complaint type, were created at most ``hours`` apart and
    lie at most ``miles`` apart, or if a chain of such requests connects them.  Requests of one type, patch and period
    are linked anyway, so they are one group from the start, and chains only lead from group to group.  Within a group,
    those of one place and hour are compared as one spot: a busy building has at most one for each hour.
    """
    shared_dir(raw.sparkSession)
    decisive = [c for c in requests.RAW_COLUMNS if c not in ("status", "resolution_description")]
    current = best_per_key(raw.select(*decisive), ["unique_key"], [F.col("loaded_at")], pick="max")
    placed = current.select("unique_key", canonical_text("complaint_type").alias("type"), "latitude", "longitude",
                            F.unix_seconds(parse_us_timestamp("created_date")).alias("time"))
    placed = placed.where(F.col("type").isNotNull() & F.col("time").isNotNull() & is_located())
    period = hours * 3600
    linked = ["type", "patch", "period"]
    placed = placed.withColumns({"patch": patch(miles), "period": F.floor(F.col("time") / period), "hour": F.floor(F.col("time") / 3600)})
    group, spot = Window.partitionBy(*linked), Window.partitionBy(*linked, "latitude", "longitude", "hour")
    placed = placed.select(
        "unique_key", "type", "latitude", "longitude", F.min("unique_key").over(group).alias("group"),
        F.count("*").over(group).alias("reports"), F.min("unique_key").over(spot).alias("spot"),
        F.min("time").over(spot).alias("first"), F.max("time").over(spot).alias("last")).checkpoint()

    spots = placed.where("unique_key = spot")
    earlier = spots.select(F.col("group").alias("a"), "type", "latitude", "longitude", F.col("first").alias("since"),
                           (F.col("last") + period).alias("until"))
    later = spots.select(F.col("group").alias("b"), "type", "latitude", "longitude", F.col("first").alias("at"))
    roots = chained(join_in_reach(earlier, later, miles, 2 * period, ["type"]).select("a", "b"))
    groups = placed.where("unique_key = group").select(F.col("group").alias("id"), "reports")
    totals = roots.join(groups, "id").groupBy("root").agg(F.sum("reports").alias("total"))
    joined = roots.join(totals, "root").withColumnRenamed("id", "group")
    return placed.select("unique_key", "group", "reports").join(joined, "group", "left").select(
        "unique_key", F.coalesce("root", "group").alias("incident_id"), F.coalesce("total", "reports").alias("reports"))


def complaints_around_permits(filings: DataFrame, raw: DataFrame, miles: float = NEAR_MILES,
                              days: int = AROUND_DAYS) -> DataFrame:
    """Complaints within ``miles`` of each job, in the ``days`` before its first permit and from that day on.

    Requests are first counted by place and day, so a busy building is as cheap as any other.  The few whose versions differ
    in place or day are told apart by their keys, because several of their versions can lie near one job.
    """
    permitted = permits.clean(permits.load(filings)).where(is_located())
    job = F.min(F.struct("permitted_date", "doc_num", "job_type", "latitude", "longitude")).alias("job")
    jobs = permitted.groupBy("job_num").agg(job).select("job_num", "job.*")
    day = F.unix_date("permitted_date")
    sites = jobs.select("latitude", "longitude", day.alias("permitted")).distinct().select(
        "*", F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"),
        (F.col("permitted") - days).alias("since"), (F.col("permitted") + days - 1).alias("until"))

    created = F.floor(F.unix_seconds(parse_us_timestamp("created_date")) / 86400)
    seen = raw.where(is_located()).select("unique_key", F.struct("latitude", "longitude", created.alias("at")).alias("seen"))
    seen = seen.where("seen.at is not null").distinct()
    ends = seen.groupBy("unique_key").agg(F.min("seen").alias("seen"), F.max("seen").alias("other"))
    steady = ends.where("seen = other").groupBy("seen").agg(F.count("*").alias("complaints")).select("seen.*", "complaints")
    moved = seen.join(ends.where("seen != other").select("unique_key"), "unique_key", "left_semi").select("unique_key", "seen.*")

    site = ["site_latitude", "site_longitude", "permitted"]
    is_before = (F.col("at") < F.col("permitted")).alias("is_before")
    found = join_in_reach(sites, steady, miles, days).select(*site, is_before, "complaints").union(
        join_in_reach(sites, moved, miles, days).select(*site, is_before, "unique_key").distinct().select(
            *site, "is_before", F.lit(1).cast("long")))
    counted = found.groupBy(*site).agg(F.sum(F.when(F.col("is_before"), F.col("complaints"))).alias("before"),
                                       F.sum(F.when(~F.col("is_before"), F.col("complaints"))).alias("after"))
    at_site = [jobs["latitude"] == F.col("site_latitude"), jobs["longitude"] == F.col("site_longitude"), day == F.col("permitted")]
    return jobs.join(counted, at_site, "left").select(
        "job_num", "job_type", "permitted_date", F.coalesce("before", F.lit(0)).alias("complaints_before"),
        F.coalesce("after", F.lit(0)).alias("complaints_after"))


def requests_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents(load_table(spark, tables_dir, "service_requests"))


def permits_nearby_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaints_around_permits(load_table(spark, tables_dir, "permit_filings"),
                                     load_table(spark, tables_dir, "service_requests"))
