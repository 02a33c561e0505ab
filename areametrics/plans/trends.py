"""Requests over time: how long they take while some are still open, lasting shifts in their number, and bursts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from areametrics.functions.text import canonical_text, lenient_int
from areametrics.functions.times import elapsed_days, parse_us_timestamp, us_timestamp_date, us_timestamp_year
from areametrics.operators.aggregates import best_per_key
from areametrics.operators.lookups import broadcast_if_small
from areametrics.plans.requests import _CLEAN_CTES, MIN_CLOSED_YEAR, REPORT_YEARS, served_zips
from areametrics.sources.tables import load_table

#: A share of open requests this little above a half counts as a half.
HALF = 0.5 + 1e-9

LEAST_DAYS = 90
CUT_COST = 25.0

BURST_GAP_SECONDS = 2 * 3600
BURST_REQUESTS = 10
LOADED_WITHIN_DAYS = 30


def median_closing_time(raw: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Median days to close per agency and creation year by the Kaplan-Meier estimate.

    A request that is open at the end of the last year has taken its days so far, and counts among the unclosed until
    then.  Daily counts show which days can hold a median or change one; only the times of those days are walked through,
    day by day, so no task holds all of an agency.
    """
    end = F.timestamp_seconds(F.unix_date(F.make_date(F.lit(max(years) + 1), F.lit(1), F.lit(1))).cast("long") * 86400)
    newest = [F.col("loaded_at"), F.col("closed_date"), F.col("created_date"), F.col("agency")]
    current = best_per_key(raw.select("unique_key", "loaded_at", "closed_date", "created_date", "agency"), ["unique_key"], newest)
    closed_year = us_timestamp_year("closed_date")
    is_open = closed_year.isNull() | (closed_year > max(years))
    created = parse_us_timestamp("created_date")
    spans = current.where(is_open | (closed_year >= MIN_CLOSED_YEAR)).select(
        "agency", us_timestamp_year("created_date").alias("year"), is_open.alias("is_open"),
        elapsed_days(created, F.when(is_open, end).otherwise(parse_us_timestamp("closed_date"))).alias("days"))
    spans = spans.where(F.col("year").isin(list(years)))
    group, day = ["agency", "year"], ["agency", "year", "day"]
    counts = [F.sum("requests").alias("requests"), F.sum("still_open").alias("still_open")]
    times = spans.groupBy(*group, "days").agg(F.count("*").alias("requests"), F.count_if("is_open").alias("still_open"))
    times = times.withColumn("day", F.floor("days"))
    daily = times.groupBy(*day).agg(*counts)

    def same(other: Sequence[str]):
        return [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in other]

    def before(value: str, window: WindowSpec):
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # the unclosed share lies between the share of requests that last longer and that of requests not closed so far
    rising = Window.partitionBy(*group).orderBy("day")
    bounds = daily.withColumn("closed", F.col("requests") - F.col("still_open")).select(
        *[F.col(c).alias(f"_{c}") for c in day], "still_open", F.sum("requests").over(Window.partitionBy(*group)).alias("all"),
        before("requests", Window.partitionBy(*group).orderBy(F.desc("day"))).alias("later"), before("closed", rising).alias("closed"))
    decisive = bounds.where((F.col("all") - F.col("closed") > HALF * F.col("all"))
                            & ((F.col("later") <= HALF * F.col("all")) | (F.col("still_open") > 0))).select(
        *[f"_{c}" for c in day], "all", "later")

    # what is broadcast has at most a row for each agency, year and day, however many requests there are
    near = times.join(F.broadcast(decisive), same(day)).select(
        *day, "days", "requests", "still_open", "all",
        (F.col("later") + before("requests", Window.partitionBy(*day).orderBy(F.desc("days")))).alias("longer"))
    # the unclosed share is that of requests lasting longer, divided by the share not lost from view while open
    unclosed = F.col("longer") + F.col("still_open")
    near = near.select("*", unclosed.alias("unclosed"), F.log1p(-F.try_divide("still_open", unclosed)).alias("in_view"))
    near = near.withColumn("earlier", before("in_view", Window.partitionBy(*day).orderBy("days")))
    # with the same columns on both sides of the join, the times are shuffled once
    views = near.groupBy(*day, "all").agg(F.sum("in_view").alias("in_view"))
    views = views.select(*[F.col(c).alias(f"_{c}") for c in [*day, "all"]], before("in_view", rising).alias("earlier_days"))
    in_view = F.exp(F.col("earlier_days") + F.col("earlier"))
    medians = (near.join(F.broadcast(views), same([*day, "all"])).withColumn("share", F.col("unclosed") / F.col("all") / in_view)
               .where((F.col("share") <= HALF) & (F.col("requests") > F.col("still_open")))
               .groupBy(*group).agg(F.min("days").alias("median_days")).withColumnsRenamed({c: f"_{c}" for c in group}))
    return daily.groupBy(*group).agg(*counts).join(medians, same(group), "left").select(*group, "requests", "still_open", "median_days")


def shifts(counts: np.ndarray, least: int = LEAST_DAYS, cut_cost: float = CUT_COST) -> list[int]:
    """Where to cut a series of daily counts into periods of steady level, at the least total cost.

    A period of ``m`` days with ``s`` events costs ``2 s ln(m / s)``, and every cut ``cut_cost``.  The best cuts before each day
    follow from those before all earlier days.
    """
    n = len(counts)
    sums = np.concatenate(([0.0], np.cumsum(counts)))
    best, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = -cut_cost
    for end in range(least, n + 1):
        starts = np.arange(0, end - least + 1)
        events = sums[end] - sums[starts]
        cost = 2 * events * np.log((end - starts) / np.maximum(events, 1)) + best[starts] + cut_cost
        last[end] = np.argmin(cost)
        best[end] = cost[last[end]]
    cuts, end = [], n
    while last[end]:
        end = last[end]
        cuts.append(int(end))
    return cuts[::-1]


def lasting_shifts(raw: DataFrame, zip_areas: DataFrame, first: date = date(2010, 1, 1), last: date = date(2019, 12, 31),
                   least: int = LEAST_DAYS, cut_cost: float = CUT_COST) -> DataFrame:
    """Days from which a served zip's daily number of new requests stayed at another level for ``least`` days or more.

    Only daily counts reach the search, at most one row for each zip and day.
    """
    days = (last - first).days + 1
    rows = raw.select(lenient_int("incident_zip").alias("incident_zip"), us_timestamp_date("created_date").alias("day"), "unique_key")
    rows = rows.where(F.col("day").between(F.lit(first), F.lit(last))).join(
        broadcast_if_small(served_zips(zip_areas)), F.col("incident_zip") == F.col("_served_zip"), "left_semi")
    daily = rows.distinct().groupBy("incident_zip", F.date_diff("day", F.lit(first)).alias("at")).agg(F.count("*").alias("requests"))

    def search(zip_days: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days)
        counts[zip_days["at"]] = zip_days["requests"]
        ends = [0, *(cuts := shifts(counts, least, cut_cost)), days]
        means = [float(counts[a:b].mean()) for a, b in zip(ends, ends[1:])]
        on = pd.Series([first + timedelta(days=c) for c in cuts], dtype=object)
        return pd.DataFrame({"incident_zip": zip_days["incident_zip"].iloc[0], "day": on,
                             "mean_before": means[:-1], "mean_after": means[1:]})

    # a zip has few rows but takes its time, so small partitions stay apart
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.repartition(tasks, "incident_zip").groupBy("incident_zip").applyInPandas(
        search, "incident_zip int, day date, mean_before double, mean_after double")


def reports(raw: DataFrame, zip_areas: DataFrame, within_days: int = LOADED_WITHIN_DAYS) -> DataFrame:
    """Open and closed requests of served zips that have a type and a creation time.

    ``late`` marks those loaded before that time or more than ``within_days`` after it.
    """
    rows = raw.select(lenient_int("incident_zip").alias("incident_zip"), canonical_text("complaint_type").alias("complaint_type"),
                      parse_us_timestamp("created_date").alias("created_date"), "unique_key", "loaded_at")
    rows = rows.where(F.col("complaint_type").isNotNull() & F.col("created_date").isNotNull()).join(
        broadcast_if_small(served_zips(zip_areas)), F.col("incident_zip") == F.col("_served_zip"), "left_semi")
    waited = F.unix_micros("loaded_at") - F.unix_micros("created_date")
    return rows.withColumn("late", ~F.coalesce(waited.between(0, within_days * 86400 * 10**6), F.lit(False)))


def bursts(on_time: DataFrame, gap_seconds: int = BURST_GAP_SECONDS, least: int = BURST_REQUESTS) -> DataFrame:
    """Chains of requests of one zip and complaint type, each created at most ``gap_seconds`` after the one before.

    Chains with fewer than ``least`` distinct requests are left out.  Requests of one time slot as long as the gap are
    linked anyway, so chains are found over slots: a busy zip has at most one row for each.
    """
    group = ["incident_zip", "complaint_type"]
    seconds = F.unix_seconds("created_date")
    placed = on_time.select(*group, "unique_key", "created_date", F.floor(seconds / gap_seconds).alias("slot"))
    slots = placed.groupBy(*group, "slot").agg(
        F.min("created_date").alias("first"), F.max("created_date").alias("last"), F.count("*").alias("rows"))
    in_order = Window.partitionBy(*group).orderBy("slot")
    pause = F.unix_seconds("first") - F.lag(F.unix_seconds("last")).over(in_order)
    slots = slots.withColumn("begins", F.when(F.coalesce(pause > gap_seconds, F.lit(True)), F.col("first")))
    slots = slots.withColumn("started_at", F.max("begins").over(in_order))
    # fewer rows than requests wanted can't be a burst, and most slots are gone before the join
    slots = slots.withColumn("rows", F.sum("rows").over(Window.partitionBy(*group, "started_at"))).where(F.col("rows") >= least)
    chained = placed.join(slots.select(*group, "slot", "started_at"), [*group, "slot"])
    return chained.groupBy(*group, "started_at").agg(
        F.max("created_date").alias("ended_at"), F.count_distinct("unique_key").alias("requests")).where(F.col("requests") >= least)


def requests_median_closing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_closing_time(load_table(spark, tables_dir, "service_requests"))


def requests_lasting_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lasting_shifts(load_table(spark, tables_dir, "service_requests"), load_table(spark, tables_dir, "zip_areas"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REQUEST_BURSTS_SQL = "WITH" + _CLEAN_CTES + rf""",
reports AS (
  SELECT DISTINCT zip_int AS incident_zip, c_ts, unique_key,
         lower(regexp_replace(regexp_replace(complaint_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS complaint_type
  FROM parsed JOIN served ON zip_int = z
  WHERE complaint_type IS NOT NULL
    AND timezone('UTC', loaded_at) BETWEEN c_ts AND c_ts + INTERVAL {LOADED_WITHIN_DAYS} DAY),
pauses AS (
  SELECT *, coalesce(epoch(c_ts) - epoch(lag(c_ts) OVER w) > {BURST_GAP_SECONDS}, true) AS begins FROM reports
  WINDOW w AS (PARTITION BY incident_zip, complaint_type ORDER BY c_ts, unique_key)),
chains AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER w AS chain FROM pauses
  WINDOW w AS (PARTITION BY incident_zip, complaint_type ORDER BY c_ts, unique_key ROWS UNBOUNDED PRECEDING))
SELECT incident_zip, complaint_type, min(c_ts) AS started_at, max(c_ts) AS ended_at, count(DISTINCT unique_key) AS requests
FROM chains GROUP BY incident_zip, complaint_type, chain HAVING count(DISTINCT unique_key) >= {BURST_REQUESTS}"""
