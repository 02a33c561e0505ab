"""Grouping operators: per-group top-n, pivots over a fixed period list, period deltas,
and picking one winning row per key.

All of them aggregate *before* any data is moved where they can: ``groupBy`` runs a
partial aggregate in every task before the shuffle, so a key holding a large share
of the rows is reduced to one row per task before it reaches its reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows of each partition in ``order_by`` order (ties broken by the order list).

    ``row_number() <= n`` is planned as a ``WindowGroupLimit``: every task keeps only its
    local top ``n`` per partition before the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def pivot_periods(df: DataFrame, keys: Sequence[str], period: str, value: Column | str,
                  periods: Sequence, name: str = "{p}", fill=None,
                  agg: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Long to wide: one row per key, one column per listed period.

    Each cell is ``agg(value)`` over the key's rows of that period, computed as one
    conditional aggregate per period in a single grouped aggregate (partial in every
    task, one shuffle by key).  Periods are passed in, so no job is spent discovering
    them.  Keys whose rows all lie outside ``periods`` still get a row.  Absent cells
    are NULL, or ``fill`` when given.
    """
    v = F.col(value) if isinstance(value, str) else value
    cells = []
    for p in periods:
        cell = agg(F.when(F.col(period) == F.lit(p), v))
        if fill is not None:
            cell = F.coalesce(cell, F.lit(fill))
        cells.append(cell.alias(name.format(p=p)))
    return df.groupBy(*keys).agg(*cells)


def period_deltas(df: DataFrame, periods: Sequence[int], name: str = "{p}",
                  delta_name: str = "delta_{p}") -> DataFrame:
    """Append ``value(p) - value(p - 1)`` for each consecutive pair of period columns.

    NULL when either side is NULL, so a missing year never bridges two others.
    """
    periods = list(periods)
    extra = [(F.col(f"`{name.format(p=cur)}`") - F.col(f"`{name.format(p=prev)}`")).alias(delta_name.format(p=cur))
             for prev, cur in zip(periods, periods[1:])]
    return df.select("*", *extra)


def best_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column],
                 pick: str = "max", columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``rank`` tuple is greatest (``pick='max'``) or least.

    Remaining ties are broken by the other columns, so the result is deterministic,
    independent of input order and batching, and exact copies collapse to one row.
    Runs as a partial-then-final aggregate, never gathering a key's rows in one task.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys]
    fields = [r.alias(f"_r{i}") for i, r in enumerate(rank)] + [F.col(c).alias(c) for c in rest]
    agg = F.max if pick == "max" else F.min
    best = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"_best.{k}").alias(k) for k in columns])


def counts_per_column(df: DataFrame, columns: Sequence[str], value_name: str = "value",
                      count_name: str = "rows") -> DataFrame:
    """Row counts per (column, value) for several columns in one pass; NULL is a value.

    Values are compared as text.  The columns are stacked with one ``explode`` so the
    table is scanned once and aggregated once.
    """
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias(value_name)) for c in columns]))
    return (df.select(stacked.alias("_kv")).select("_kv.*")
              .groupBy("column", value_name).agg(F.count(F.lit(1)).alias(count_name)))


def group_count(df: DataFrame, keys: Sequence[str], column: str, name: str = "count") -> DataFrame:
    """Non-NULL values of ``column`` per group (a NULL-valued group counts 0)."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def group_avg(df: DataFrame, keys: Sequence[str], columns: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """Mean of each column per group, each over its own non-NULL rows."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"{prefix}{c}") for c in columns])


def group_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str = "distinct") -> DataFrame:
    """Exact distinct values of ``column`` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


def align_periods(df: DataFrame, entity: str, period: str, value: str, periods: Sequence,
                  name: str = "{v}_{p}") -> DataFrame:
    """One row per entity with its value side by side for each listed period (NULL if absent).

    One pivot aggregate replaces a chain of full outer joins of per-period slices.
    """
    return pivot_periods(df, [entity], period, value, periods, name.replace("{v}", value), agg=F.max)


def _adjacent(keys: Sequence[str], period: str, value: str):
    w = Window.partitionBy(*keys).orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.lag(value).over(w)
    adjacent = prev_period == F.col(period) - 1
    return adjacent, prev_value


def period_delta(df: DataFrame, keys: Sequence[str], period: str, value: str, name: str = "delta") -> DataFrame:
    """This period's value minus the previous period's, on a long table; NULL when the
    previous period is missing (a gap is never bridged) or either value is NULL."""
    adjacent, prev = _adjacent(keys, period, value)
    return df.withColumn(name, F.when(adjacent, F.col(value) - prev))


def period_growth(df: DataFrame, keys: Sequence[str], period: str, value: str, name: str = "growth") -> DataFrame:
    """``(current - previous) / previous`` for adjacent periods, with a 0/1 ``valid`` flag."""
    adjacent, prev = _adjacent(keys, period, value)
    growth = F.when(adjacent, F.try_divide(F.col(value) - prev, prev))
    return df.withColumn(name, growth).withColumn("valid", F.when(F.col(name).isNotNull(), 1).otherwise(0))


def mean_growth(df: DataFrame, keys: Sequence[str], period: str, value: str, name: str = "growth_avg") -> DataFrame:
    """Arithmetic mean of each entity's valid period growth; NULL if it has none."""
    return period_growth(df, keys, period, value).groupBy(*keys).agg(F.avg("growth").alias(name))
