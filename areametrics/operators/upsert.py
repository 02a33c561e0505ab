"""Tables that are kept current by whole snapshots, without a table format.

Each merge reads the newest complete snapshot, adds the incoming rows and writes the next one beside it.
A snapshot counts once Spark has completed it with its ``_SUCCESS`` marker, so a job that stops halfway changes
nothing, and readers of an older snapshot are not disturbed.  One job at a time may merge into a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from areametrics.operators.aggregates import best_per_key
from areametrics.session import fresh_path, list_folders, path_exists

PREFIX = "snapshot-"


def snapshots(spark: SparkSession, table: str) -> list[str]:
    """Paths of the complete snapshots of ``table``, the newest last.  All others can be removed once nobody reads them."""
    table = table.rstrip("/")
    folders = sorted(f for f in list_folders(spark, table) if f.startswith(PREFIX))
    return [f"{table}/{f}" for f in folders if path_exists(spark, f"{table}/{f}/_SUCCESS")]


def read_state(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete snapshot, or None when there is none yet."""
    complete = snapshots(spark, table)
    return spark.read.parquet(complete[-1]) if complete else None


def write_state(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the next snapshot, and return it."""
    table = table.rstrip("/")
    taken = [int(f.split("-")[1]) for f in list_folders(spark, table) if f.startswith(PREFIX)]
    unique = fresh_path(spark, "merge").rpartition("-")[2]
    path = f"{table}/{PREFIX}{max(taken, default=0) + 1:08d}-{unique}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def merge_into(spark: SparkSession, table: str, updates: DataFrame, keys: Sequence[str], rank: Sequence[Column],
               pick: str = "max") -> DataFrame:
    """Upsert ``updates`` into the table; returns the whole table.

    For each key the row with the greatest (``pick='max'``) or least ``rank`` tuple wins, ties broken by the remaining
    columns, so neither order nor repetition of the merges matters.  Every merge into a table must use the same rule.
    """
    stored = read_state(spark, table)
    rows = updates if stored is None else stored.select(*updates.columns).union(updates)
    return write_state(spark, table, best_per_key(rows, keys, rank, pick=pick, columns=updates.columns).select(*updates.columns))
