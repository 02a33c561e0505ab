"""Reports that put the three tracks side by side, per zip or borough and year.

Each track is first reduced to a small table keyed by (zip, year) with its own
aggregate (partial aggregation, one shuffle of partial results).  Only these
small tables are joined, to a key grid built from the zip lookup, so the large
event tables are never joined to each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areametrics.functions.labels import BOROUGH_NAMES
from areametrics.functions.text import zip_text
from areametrics.operators.lookups import broadcast_if_small
from areametrics.plans import permits, requests, valuation
from areametrics.sources.tables import load_table

REPORT_YEARS: tuple[int, ...] = tuple(range(2010, 2020))


def _years_col(years: Sequence[int]):
    return F.explode(F.array(*[F.lit(y) for y in years]))


def request_activity(cleaned_requests: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Requests and mean days to close per (5-digit zip, year)."""
    return (cleaned_requests.where(F.col("year").isin(list(years)))
            .groupBy(zip_text("incident_zip").alias("zip"), "year")
            .agg(F.count(F.lit(1)).alias("requests"), F.avg("job_time").alias("avg_job_time")))


def permit_activity(geocoded: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Distinct jobs and total cost per (zip1, permit year)."""
    return (geocoded.withColumn("year", F.year("permitted_date")).where(F.col("year").isin(list(years)))
            .groupBy(F.col("zip1").alias("zip"), "year")
            .agg(F.count_distinct("job_num").alias("permit_jobs"),
                 permits.total_money(F.col("initial_cost")).alias("permit_cost")))


def value_activity(measures: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Mean parcel growth per (latest postcode, year of the later value)."""
    located = valuation.parcel_growth(measures, keep=["postcode"])
    return (located.where(F.col("year").isin(list(years)))
            .groupBy(F.col("postcode").alias("zip"), "year").agg(F.avg("growth").alias("value_growth")))


def zip_year_activity(zip_areas: DataFrame, cleaned_requests: DataFrame, geocoded: DataFrame,
                      measures: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Full (zip, year) grid with request, permit and value activity; counts 0 when absent."""
    grid = zip_areas.select("zip", _years_col(years).alias("year"))
    out = (grid.join(request_activity(cleaned_requests, years), ["zip", "year"], "left")
               .join(permit_activity(geocoded, years), ["zip", "year"], "left")
               .join(value_activity(measures, years), ["zip", "year"], "left"))
    return out.select("zip", "year", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                      "avg_job_time", F.coalesce("permit_jobs", F.lit(0)).cast("long").alias("permit_jobs"),
                      "permit_cost", "value_growth")


def borough_year_summary(zip_areas: DataFrame, cleaned_requests: DataFrame, geocoded: DataFrame,
                         merged_values: DataFrame, years: Sequence[int] = REPORT_YEARS,
                         boroughs: Sequence[int] = tuple(BOROUGH_NAMES)) -> DataFrame:
    """Requests, permit jobs and cost, parcels and market value per (borough, year)."""
    zip_boro = broadcast_if_small(zip_areas.select("zip", "boro"))
    req = (request_activity(cleaned_requests, years).join(zip_boro, "zip")
           .groupBy("boro", "year").agg(F.sum("requests").alias("requests")))
    jobs = (geocoded.withColumn("year", F.year("permitted_date")).where(F.col("year").isin(list(years)))
            .groupBy(F.col("zip1").alias("zip"), "year", "job_num")
            .agg(permits.total_money(F.col("initial_cost")).alias("cost"))
            .join(zip_boro, "zip")
            .groupBy("boro", "year").agg(F.count_distinct("job_num").alias("permit_jobs"),
                                         permits.total_money(F.col("cost")).alias("permit_cost")))
    vals = (merged_values.where(F.col("fiscal_year").isin(list(years)))
            .groupBy("boro", F.col("fiscal_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("parcels"), F.sum("fullval").alias("market_value")))
    grid = (zip_areas.sparkSession.range(1)
            .select(F.explode(F.array(*[F.lit(b) for b in boroughs])).alias("boro"))
            .select("boro", _years_col(years).alias("year")))
    out = grid.join(req, ["boro", "year"], "left").join(jobs, ["boro", "year"], "left").join(vals, ["boro", "year"], "left")
    return out.select("boro", "year",
                      F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                      F.coalesce("permit_jobs", F.lit(0)).cast("long").alias("permit_jobs"),
                      "permit_cost",
                      F.coalesce("parcels", F.lit(0)).cast("long").alias("parcels"),
                      F.col("market_value").cast("long").alias("market_value"))


def pearson_by_metric(pairs: DataFrame, x: str, metrics: Sequence[str], min_n: int = 3) -> DataFrame:
    """Pearson r of ``x`` with each metric over rows where both are non-NULL.

    NULL when fewer than ``min_n`` pairs remain or either side has no variance.
    """
    long = pairs.select(F.col(x).alias("_x"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("_y")) for m in metrics])).alias("_m")
    ).select("_x", "_m.*").where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    stats = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"), F.corr("_x", "_y").alias("_r"),
        F.var_pop("_x").alias("_vx"), F.var_pop("_y").alias("_vy"))
    return stats.select("metric", "n", F.when((F.col("n") >= min_n) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                                              F.col("_r")).alias("r"))


def zip_metric_correlations(by_zip: DataFrame, cost_tiers: DataFrame, cleaned_requests: DataFrame,
                            years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Correlation across zips of value growth with permit cost, request volume and speed."""
    year_cols = [F.col(f"`{y}`") for y in years]
    present = F.filter(F.array(*year_cols), lambda v: v.isNotNull())
    cost = cost_tiers.select(F.col("zip1").alias("postcode"), F.when(
        F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda a, v: a + v)).alias("total_permit_cost"))
    req = (cleaned_requests.where(F.col("year").isin(list(years)))
           .groupBy(zip_text("incident_zip").alias("postcode"))
           .agg(F.count(F.lit(1)).alias("request_count"), F.avg("job_time").alias("avg_job_time")))
    pairs = (by_zip.select("postcode", "avg_growth")
             .join(cost, "postcode", "left").join(req, "postcode", "left")
             .withColumn("request_count", F.coalesce("request_count", F.lit(0))))
    metrics = ["total_permit_cost", "request_count", "avg_job_time"]
    stats = pearson_by_metric(pairs, "avg_growth", metrics)
    names = by_zip.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
    return (names.join(stats, "metric", "left")
            .select("metric", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r"))


def fitted_terms(products: np.ndarray, sizes: np.ndarray, n: int, groups: int) -> list[tuple[float | None, float | None]]:
    """Least-squares coefficient and standard error of the first ``len(sizes)`` columns, from sums of products.

    ``products`` holds the sums for the fitted value and then every column, all centred within their group; ``sizes`` are
    the sums of squares before that.  A column that the others explain gets None.
    """
    products = products.copy()
    for j, size in enumerate(sizes, 1):
        if products[j, j] <= 1e-24 * size:  # constant within every group, up to rounding
            products[j], products[:, j] = 0, 0
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1))
    alike = products / np.outer(scale, scale)

    def unexplained(a: int, b: int, others: list[int]) -> float:
        inverse = np.linalg.pinv(alike[np.ix_(others, others)], rcond=1e-10, hermitian=True)
        return alike[a, b] - alike[a, others] @ inverse @ alike[others, b]

    columns = list(range(1, len(alike)))
    free = n - groups - int(np.linalg.matrix_rank(alike[1:, 1:], tol=1e-10, hermitian=True))
    error = max(unexplained(0, 0, columns), 0.0)
    out = []
    for j in range(1, len(sizes) + 1):
        others = [c for c in columns if c != j]
        own = unexplained(j, j, others)
        if own <= 1e-9:
            out.append((None, None))
            continue
        unit = scale[0] / scale[j]
        out.append((float(unexplained(0, j, others) / own * unit), float(np.sqrt(error / free / own) * unit) if free > 0 else None))
    return out


def growth_drivers(activity: DataFrame, terms: Sequence[str] = ("requests", "permit_jobs"),
                   years: Sequence[int] = tuple(range(2011, 2019))) -> DataFrame:
    """How value growth goes with the logarithm of last year's counts, beside a constant for each zip and each year.

    One row per term: ``coefficient``, ``std_error`` and ``rows_fitted``.  Centring within each zip takes the place of
    the constants of zips.  What is left are a few sums of products, however many zips there are.
    """
    year_before = Window.partitionBy("zip").orderBy("year").rangeBetween(-1, -1)
    rows = activity.select("zip", "year", "value_growth", *[F.max(F.log1p(t)).over(year_before).alias(t) for t in terms])
    rows = rows.where(F.col("year").isin(list(years))).dropna(subset=["value_growth", *terms])
    columns = [F.col("value_growth"), *[F.col(t) for t in terms], *[(F.col("year") == y).cast("double") for y in years]]
    names = [f"x{i}" for i in range(len(columns))]
    centred = rows.select("zip", *terms, *[(c - F.avg(c).over(Window.partitionBy("zip"))).alias(x) for c, x in zip(columns, names)])
    total = [F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in names for b in names]
    sums = centred.agg(F.count("*").alias("n"), F.count_distinct("zip").alias("zips"), F.array(*total).alias("products"),
                       F.array(*[F.coalesce(F.sum(F.col(t) * F.col(t)), F.lit(0.0)) for t in terms]).alias("sizes"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, zips, products, sizes in batch.itertuples(index=False):
                found = fitted_terms(np.array(products).reshape(len(names), len(names)), np.array(sizes), n, zips)
                out = pd.DataFrame(found, columns=["coefficient", "std_error"], dtype=float)
                yield out.assign(term=list(terms), rows_fitted=n)[["term", "coefficient", "std_error", "rows_fitted"]]

    return sums.mapInPandas(fit, "term string, coefficient double, std_error double, rows_fitted long")


# ---------------------------------------------------------------- table-level queries

def _inputs(spark: SparkSession, tables_dir: str):
    zip_areas = load_table(spark, tables_dir, "zip_areas")
    cleaned = requests.clean(load_table(spark, tables_dir, "service_requests"), zip_areas)
    geocoded = permits.geocode(permits.clean(permits.load(load_table(spark, tables_dir, "permit_filings"))),
                               zip_areas)
    return zip_areas, cleaned, geocoded


def zip_year_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    zip_areas, cleaned, geocoded = _inputs(spark, tables_dir)
    values = valuation.clean(load_table(spark, tables_dir, "property_values"))
    measures = valuation.parcel_measures(valuation.panel(values))
    return zip_year_activity(zip_areas, cleaned, geocoded, measures)


def valuation_growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth_drivers(zip_year_activity_report(spark, tables_dir))


def borough_year_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    zip_areas, cleaned, geocoded = _inputs(spark, tables_dir)
    merged = valuation.parcel_year_merge(valuation.clean(load_table(spark, tables_dir, "property_values")))
    return borough_year_summary(zip_areas, cleaned, geocoded, merged)


def zip_metric_correlations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    zip_areas, cleaned, geocoded = _inputs(spark, tables_dir)
    values = valuation.clean(load_table(spark, tables_dir, "property_values"))
    by_zip = valuation.growth_by_zip(valuation.parcel_measures(valuation.panel(values)))
    return zip_metric_correlations(by_zip, permits.cost_tiers(geocoded), cleaned)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what one report returns, in DuckDB SQL over the raw tables
# registered as views under their own names.  Tests compare the Spark result with it.

_ALL_CTES = ("WITH" + requests._CLEAN_CTES + "," + permits._GEO_CTES + "," + valuation._VAL_CTES)

ZIP_YEAR_ACTIVITY_SQL = _ALL_CTES + """,
grid AS (SELECT zip, CAST(y AS INTEGER) AS year FROM zip_areas CROSS JOIN generate_series(2010, 2019) t(y)),
ra AS (SELECT lpad(CAST(incident_zip AS VARCHAR), 5, '0') AS zip, year, count(*) AS requests,
              avg(job_time) AS avg_job_time FROM clean WHERE year BETWEEN 2010 AND 2019 GROUP BY ALL),
pa AS (SELECT zip1 AS zip, year, count(DISTINCT job_num) AS permit_jobs,
              CAST(sum(CAST(initial_cost AS DECIMAL(38,6))) AS DOUBLE) AS permit_cost
       FROM g WHERE year BETWEEN 2010 AND 2019 GROUP BY ALL),
va AS (SELECT l.postcode AS zip, gr.year, avg(gr.growth) AS value_growth
       FROM growth gr JOIN latest l ON gr.bble = l.bble WHERE gr.year BETWEEN 2010 AND 2019 GROUP BY ALL)
SELECT grid.zip, grid.year, coalesce(ra.requests, 0) AS requests, ra.avg_job_time,
       coalesce(pa.permit_jobs, 0) AS permit_jobs, pa.permit_cost, va.value_growth
FROM grid LEFT JOIN ra ON grid.zip = ra.zip AND grid.year = ra.year
LEFT JOIN pa ON grid.zip = pa.zip AND grid.year = pa.year
LEFT JOIN va ON grid.zip = va.zip AND grid.year = va.year"""

BOROUGH_YEAR_SUMMARY_SQL = _ALL_CTES + """,
grid AS (SELECT CAST(b AS INTEGER) AS boro, CAST(y AS INTEGER) AS year
         FROM generate_series(1, 5) t1(b) CROSS JOIN generate_series(2010, 2019) t2(y)),
rq AS (SELECT z.boro, c.year, count(*) AS requests FROM clean c
       JOIN zip_areas z ON lpad(CAST(c.incident_zip AS VARCHAR), 5, '0') = z.zip
       WHERE c.year BETWEEN 2010 AND 2019 GROUP BY ALL),
pj AS (SELECT z.boro, g.year, count(DISTINCT g.job_num) AS permit_jobs,
              CAST(sum(CAST(g.initial_cost AS DECIMAL(38,6))) AS DOUBLE) AS permit_cost
       FROM g JOIN zip_areas z ON g.zip1 = z.zip WHERE g.year BETWEEN 2010 AND 2019 GROUP BY ALL),
pv AS (SELECT boro, fiscal_year AS year, count(*) AS parcels, sum(fullval) AS market_value FROM merged GROUP BY ALL)
SELECT grid.boro, grid.year, coalesce(rq.requests, 0) AS requests, coalesce(pj.permit_jobs, 0) AS permit_jobs,
       pj.permit_cost, coalesce(pv.parcels, 0) AS parcels, pv.market_value
FROM grid LEFT JOIN rq ON grid.boro = rq.boro AND grid.year = rq.year
LEFT JOIN pj ON grid.boro = pj.boro AND grid.year = pj.year
LEFT JOIN pv ON grid.boro = pv.boro AND grid.year = pv.year"""

ZIP_METRIC_CORRELATIONS_SQL = ("WITH" + requests._CLEAN_CTES + "," + permits._GEO_CTES + ","
                               + valuation._BY_ZIP_CTES + """,
year_cost AS (SELECT zip1, year, CAST(sum(CAST(initial_cost AS DECIMAL(38,6))) AS DOUBLE) AS cost
              FROM g GROUP BY ALL),
cost AS (SELECT zip1, sum(cost) FILTER (WHERE year BETWEEN 2010 AND 2019) AS total_permit_cost
         FROM year_cost GROUP BY zip1),
req AS (SELECT lpad(CAST(incident_zip AS VARCHAR), 5, '0') AS postcode, count(*) AS request_count,
               avg(job_time) AS avg_job_time FROM clean WHERE year BETWEEN 2010 AND 2019 GROUP BY 1),
zip_pairs AS (SELECT b.avg_growth, c.total_permit_cost, coalesce(r.request_count, 0) AS request_count, r.avg_job_time
          FROM by_zip b LEFT JOIN cost c ON c.zip1 = b.postcode LEFT JOIN req r ON r.postcode = b.postcode),
long AS (SELECT 'total_permit_cost' AS metric, avg_growth AS x, total_permit_cost AS y FROM zip_pairs
         UNION ALL SELECT 'request_count', avg_growth, CAST(request_count AS DOUBLE) FROM zip_pairs
         UNION ALL SELECT 'avg_job_time', avg_growth, avg_job_time FROM zip_pairs),
names AS (SELECT unnest(['total_permit_cost', 'request_count', 'avg_job_time']) AS metric),
stats AS (SELECT metric, count(*) AS n, corr(y, x) AS r, var_pop(x) AS vx, var_pop(y) AS vy
          FROM long WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY metric)
SELECT names.metric, coalesce(stats.n, 0) AS n,
       CASE WHEN stats.n >= 3 AND stats.vx > 0 AND stats.vy > 0 THEN stats.r END AS r
FROM names LEFT JOIN stats ON names.metric = stats.metric""")
