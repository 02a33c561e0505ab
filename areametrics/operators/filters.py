"""Row filters, including ordered rule sets that say *why* a row is dropped.

A cleaning step is a list of ``(reason, keep_condition)`` rules.  ``first_failure``
turns the list into one ``CASE`` expression naming the first rule a row fails (or
NULL when it passes), so the kept rows and the quarantined rows come from the same
expression and always add up to the input.  A NULL condition counts as failing,
like a SQL ``WHERE``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areametrics.functions.columns import as_col


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose keep-condition is not true; NULL when all hold."""
    expr = None
    for reason, keep in reversed(rules):
        failed = ~F.coalesce(keep, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")


def all_pass(rules: Sequence[tuple[str, Column]]) -> Column:
    """The conjunction of every keep-condition, for use in ``where`` (a NULL drops the row).

    Left as a plain ``AND`` of the rules so that conditions on stored columns (ranges,
    NULL checks, lists) are pushed down to the Parquet scan.
    """
    cond = None
    for _, keep in rules:
        cond = keep if cond is None else cond & keep
    return cond if cond is not None else F.lit(True)


def keep_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose value is in ``values``; NULL is dropped."""
    return df.where(F.col(column).isin(list(values)))


def drop_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose value is not in ``values``; NULL is dropped too (three-valued logic)."""
    return df.where(~F.col(column).isin(list(values)))


def keep_range(df: DataFrame, column: str, lo=None, hi=None, closed: bool = True) -> DataFrame:
    """Rows with ``lo <= value <= hi`` (``closed``) or ``lo < value < hi``; open ends allowed."""
    c = F.col(column)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & ((c >= F.lit(lo)) if closed else (c > F.lit(lo)))
    if hi is not None:
        cond = cond & ((c <= F.lit(hi)) if closed else (c < F.lit(hi)))
    return df.where(cond)


def keep_length(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows whose text has exactly ``n`` characters."""
    return df.where(F.length(F.col(column)) == n)


def keep_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    return df.where(F.col(column).startswith(prefix))


def keep_containing(df: DataFrame, column: str, word: str) -> DataFrame:
    return df.where(as_col(column).contains(word))
