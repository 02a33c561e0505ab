"""Joins against lookup tables, broadcasting only sides of a checked size.

The size check is a bounded row count (it reads at most ``max_rows + 1`` rows).
Its answer is remembered per Spark application and lookup plan (the plan's
semantic hash), so a lookup used by several joins of a session is counted once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at or below this many rows are shipped to every task instead of shuffling
# the large side.  Zip areas, tier cut points and centroid cells are all far below it.
BROADCAST_MAX_ROWS = 200_000

_REMEMBERED: dict[tuple, Any] = {}


def remembered(df: DataFrame, label: str, compute: Callable[[], Any]) -> Any:
    """``compute()`` once per Spark application, lookup plan and ``label``."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), label)
    if key not in _REMEMBERED:
        _REMEMBERED[key] = compute()
    return _REMEMBERED[key]


def bounded_rows(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None.  Reads at most limit + 1 rows."""
    def count() -> int | None:
        n = df.limit(limit + 1).count()
        return n if n <= limit else None
    return remembered(df, f"rows<={limit}", count)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; otherwise leave the
    choice to the planner, which falls back to a shuffled (sort-merge) join."""
    return F.broadcast(df) if bounded_rows(df, max_rows) is not None else df
