"""Parquet and CSV sinks and sources.

* Parquet between stages: columnar, so later scans prune columns and push filters.
* ``partition_by`` writes a directory per value (for example per year) so later
  jobs prune whole partitions; a ``rebalance`` hint first spreads rows of a hot
  partition value over several tasks instead of sending them all to one.
* CSV for hand-off: written with a header and doubled-quote escaping; leading and
  trailing spaces inside values are kept, so text survives a round trip unchanged.
  ``single_file=True`` is for small reports only: it funnels the final, already
  aggregated rows through one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, infer: bool = False) -> DataFrame:
    """Read CSV: all-text (default), inferred, or against a declared positional schema."""
    reader = spark.read.option("header", header).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


@contextmanager
def staged(spark: SparkSession, *paths: str) -> Iterator[list[str]]:
    """Folders to write to, renamed to ``paths`` when all are complete.

    None of ``paths`` may exist.  If the block fails, its folders are removed, so the next attempt can start afresh.
    """
    jvm = spark.sparkContext._jvm
    names = [f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}" for path in paths]
    targets, folders = ([jvm.org.apache.hadoop.fs.Path(p) for p in group] for group in (paths, names))
    files = [t.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) for t in targets]
    for path, target, fs in zip(paths, targets, files):
        if fs.exists(target):
            raise FileExistsError(f"output {path} already exists")
    try:
        yield names
        for path, target, folder, fs in zip(paths, targets, folders, files):
            if fs.exists(target) or not fs.rename(folder, target):
                raise FileExistsError(f"output {path} appeared while writing")
    except BaseException:
        for folder, fs in zip(folders, files):
            if fs.exists(folder):
                fs.delete(folder, True)
        raise


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] | None = None) -> None:
    """Write Parquet.

    ``mode='errorifexists'`` refuses to replace an earlier output.  In that mode the
    data is written to a staging folder beside ``path`` and renamed into place only
    when complete, so a failed or interrupted run never leaves a partial output that
    would block the next attempt (a staging folder of a failed run is removed).
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if mode != "errorifexists":
        writer = df.write.mode(mode)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        return
    with staged(df.sparkSession, path) as (staging,):
        (df.write.partitionBy(*partition_by) if partition_by else df.write).parquet(staging)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
              single_file: bool = False, order_by: Sequence[str] | None = None) -> None:
    """Write CSV with doubled-quote escaping.

    ``single_file`` produces one part file; use it only for aggregated reports.
    ``order_by`` sorts rows inside the file(s) for stable, readable output.
    """
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    (df.write.mode(mode).option("header", header).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Name DataFrames as temporary views so they can be queried with ``spark.sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
