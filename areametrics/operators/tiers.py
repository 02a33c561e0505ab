"""Grading values into four tiers.

Three rules are offered, because they disagree on ties, boundaries and NULL:

* ``tier_by_rank``     - average percent rank: tied values share the mean of their
  1-based positions, divided by the number of non-NULL values; a value on a cut
  goes *down* a tier.
* ``tier_by_quartile`` - exact discrete quartiles (``percentile_disc``: the smallest
  value with at least that fraction at or below it); a value on a cut goes *up*.
* ``tier_by_sigma``    - distance from the mean in population standard deviations.

``tier_by_approx_quartile`` swaps the exact quartiles for ``percentile_approx`` with
a stated rank error, for entity-level tables too large for an exact sort.

Cut points are computed by one aggregate and attached to rows as scalar subqueries
(one value each) or, per group, through a broadcast join of the small cut table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


TIER_LABELS: tuple[str, str, str, str] = ("poor", "fair", "good", "excellent")
QUARTILES = (0.25, 0.5, 0.75)


def _label(cond_lt_cuts: Sequence[Column], labels: Sequence[str], null_label, value: Column) -> Column:
    expr = F.when(value.isNull(), F.lit(null_label).cast("string"))
    for cond, label in zip(cond_lt_cuts, labels):
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def average_percent_rank(df: DataFrame, value: str, by: Sequence[str] = (), descending: bool = False,
                         name: str = "pct") -> DataFrame:
    """Append ``pct`` = average 1-based rank of ``value`` within ``by`` / non-NULL count.

    Tied values share the mean of their positions; NULL values get NULL and do not
    count.  ``descending`` ranks the largest value first.
    """
    v = F.col(value)
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    part = list(by)
    w_rank = Window.partitionBy(*part).orderBy(order)
    w_ties = Window.partitionBy(*part, value)
    w_all = Window.partitionBy(*part)
    avg_rank = F.rank().over(w_rank) + (F.count(F.lit(1)).over(w_ties) - 1) / F.lit(2.0)
    return df.withColumn(name, F.when(v.isNotNull(), avg_rank / F.count(v).over(w_all)))


def tier_by_rank(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "tier",
                 labels: Sequence[str] = TIER_LABELS, null_label: str | None = None,
                 descending: bool = False) -> DataFrame:
    """Tier from the average percent rank: <= 0.25, <= 0.5, <= 0.75, above."""
    ranked = average_percent_rank(df, value, by, descending, name="_pct")
    pct = F.col("_pct")
    conds = [pct <= F.lit(q) for q in QUARTILES]
    return ranked.withColumn(name, _label(conds, labels, null_label, F.col(value))).drop("_pct")


def _disc(value: str, q: float) -> Column:
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{value}`)")


def quartile_cuts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact discrete quartile cut points ``c25, c50, c75`` of non-NULL ``value`` (per group)."""
    aggs = [_disc(value, q).alias(f"c{int(q * 100)}") for q in QUARTILES]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _tier_with_cuts(df: DataFrame, value: str, cuts: DataFrame, by: Sequence[str], name: str,
                    labels: Sequence[str], null_label) -> DataFrame:
    v = F.col(value)
    if by:
        joined = df.join(cuts, list(by), "left")
        conds = [v < F.col(f"c{int(q * 100)}") for q in QUARTILES]
        return joined.withColumn(name, _label(conds, labels, null_label, v)).drop("c25", "c50", "c75")
    # One scalar subquery returning all cuts as a struct: it is planned once and
    # reused for every comparison, instead of one pass over the input per cut.
    cut = cuts.select(F.struct(*[f"c{int(q * 100)}" for q in QUARTILES])).scalar()
    conds = [v < cut.getField(f"c{int(q * 100)}") for q in QUARTILES]
    return df.withColumn(name, _label(conds, labels, null_label, v))


def tier_by_quartile(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "tier",
                     labels: Sequence[str] = TIER_LABELS, null_label: str | None = None) -> DataFrame:
    """Below c25, below c50, below c75, else the top tier; exact discrete quartiles.

    Exact quartiles keep each group's values in one task, so this is meant for
    bounded tables such as one row per zip; grade entity-level tables with
    :func:`tier_by_approx_quartile`.
    """
    return _tier_with_cuts(df, value, quartile_cuts(df, value, by), by, name, labels, null_label)


def approx_quartile_cuts(df: DataFrame, value: str, accuracy: int = 10_000) -> DataFrame:
    """Quartile cut points from ``percentile_approx``; rank error at most n / accuracy."""
    return df.agg(*[F.percentile_approx(F.col(value), q, accuracy).alias(f"c{int(q * 100)}")
                    for q in QUARTILES])


def tier_by_approx_quartile(df: DataFrame, value: str, name: str = "tier",
                            labels: Sequence[str] = TIER_LABELS, null_label: str | None = None,
                            accuracy: int = 10_000) -> DataFrame:
    """Quartile tiers with approximate cuts: one streaming sketch pass instead of a sort."""
    return _tier_with_cuts(df, value, approx_quartile_cuts(df, value, accuracy), (), name, labels, null_label)


def tier_by_sigma(df: DataFrame, value: str, k: float = 2.0, name: str = "tier",
                  labels: Sequence[str] = TIER_LABELS, null_label: str | None = None,
                  mean_name: str = "mean_growth", sd_name: str = "sd_growth") -> DataFrame:
    """Below mean - k*sd, below mean, above mean + k*sd (top), else the third tier.

    Also appends the mean and the population standard deviation as columns.
    """
    stats = df.agg(F.struct(F.avg(value).alias("m"), F.stddev_pop(value).alias("s"))).scalar()
    m = stats.getField("m")
    s = stats.getField("s")
    v = F.col(value)
    tier = (F.when(v.isNull(), F.lit(null_label).cast("string"))
              .when(v < m - F.lit(k) * s, F.lit(labels[0]))
              .when(v < m, F.lit(labels[1]))
              .when(v > m + F.lit(k) * s, F.lit(labels[3]))
              .otherwise(F.lit(labels[2])))
    return df.select("*", m.alias(mean_name), s.alias(sd_name), tier.alias(name))
