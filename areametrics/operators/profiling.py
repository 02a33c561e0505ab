"""Profiling operators: counts, ranges, frequencies, bands, summaries and ordered slices.

Every profile is one aggregate pass (or one aggregate per column family); values
never travel to the driver except the final, small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def min_max(df: DataFrame, columns: Sequence[str] = (), length_columns: Sequence[str] = ()) -> DataFrame:
    """One row with ``min_<c>``/``max_<c>`` per column and per text length, plus the row count."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    for c in length_columns:
        aggs += [F.min(F.length(c)).alias(f"min_{c}_len"), F.max(F.length(c)).alias(f"max_{c}_len")]
    return df.agg(*aggs)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value; NULL is a group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def length_counts(df: DataFrame, column: str, by_value: bool = False) -> DataFrame:
    """Rows per character length of ``column`` (or per value together with its length)."""
    length = F.length(column).alias("length")
    keys = [F.col(column), length] if by_value else [length]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def range_counts(df: DataFrame, column: str, bands: Sequence[tuple[str, float, float | None]]) -> DataFrame:
    """Rows per labelled band in one pass; bounds are inclusive, so a shared bound counts in
    both bands; an open upper bound (None) means strictly above the lower bound."""
    v = F.col(column)
    aggs = [F.count_if((v > F.lit(lo)) if hi is None else v.between(lo, hi)).alias(label)
            for label, lo, hi in bands]
    return df.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("band"), F.col(f"`{label}`").alias("rows")) for label, _, _ in bands
    ])).alias("_b")).select("_b.*")


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows where it is NULL and rows where it holds a non-empty value."""
    aggs = []
    for c in columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}_missing"),
                 F.count_if(F.col(c).cast("string") != "").alias(f"{c}_present")]
    return df.agg(*aggs)


def summarize(df: DataFrame, columns: Sequence[str], exact: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of each column, one row per column.

    Types are kept numeric (``DataFrame.summary`` returns text).  The columns are
    stacked into (measure, value) and summarised by one grouped aggregate.  Quartiles
    are ``percentile_approx`` sketches (rank error at most n / accuracy) unless
    ``exact``: exact discrete quartiles hold a column's distinct values in one task,
    so use them only on bounded tables such as per-zip reports.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_m")).select("_m.*").where(F.col("value").isNotNull())
    quart = [(F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY value)") if exact
              else F.percentile_approx("value", q, accuracy)).alias(f"p{int(q * 100)}") for q in QUARTILES]
    return long.groupBy("measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("stddev"),
        F.min("value").alias("min"), *quart, F.max("value").alias("max"))


def quantiles(df: DataFrame, column: str, probs: Sequence[float] = QUARTILES, by: Sequence[str] = (),
              method: str = "approx", accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ``column``: ``approx`` (bounded sketch, the default), or exact ``disc``
    (actual values) and ``cont`` (interpolated), which hold a group's values in one task."""
    def one(q: float) -> Column:
        if method == "disc":
            return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{column}`)")
        if method == "cont":
            return F.expr(f"percentile_cont({q}) WITHIN GROUP (ORDER BY `{column}`)")
        return F.percentile_approx(column, q, accuracy)
    aggs = [one(q).alias(f"p{round(q * 100)}") for q in probs]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def sort_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """Global sort; ascending puts NULL first, as in SQL."""
    return df.orderBy(*order)


def first_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """First ``n`` rows in a stated order (a top-k: each task keeps its own best ``n``)."""
    return df.orderBy(*order).limit(n)


def extremes(df: DataFrame, column: str, n: int = 20, descending: bool = False) -> DataFrame:
    """The ``n`` lowest (or highest) distinct non-NULL values with their 1-based position."""
    c = F.col(column)
    order = c.desc() if descending else c.asc()
    top = df.where(c.isNotNull()).select(column).distinct().orderBy(order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(order)).alias("position"), column)
