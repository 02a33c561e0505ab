"""Loading the publishers' three raw exports, with every record accounted for."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areametrics.plans import permits, requests, valuation
from areametrics.session import fresh_path
from areametrics.sources.files import staged, write_parquet
from areametrics.sources.tables import (PERMIT_FILINGS_SCHEMA, PROPERTY_VALUES_SCHEMA, SERVICE_REQUESTS_SCHEMA,
                                        ZIP_AREAS_SCHEMA, read_raw)


class Export(NamedTuple):
    """How the records of one export are split; ``text`` is its longest column."""

    schema: T.StructType
    text: str
    kept: Callable[[DataFrame, DataFrame], DataFrame]
    dropped: Callable[[DataFrame, DataFrame], DataFrame]
    partition_by: list[str] | None = None


EXPORTS = {
    "service_requests": Export(SERVICE_REQUESTS_SCHEMA, "resolution_description", requests.clean, requests.rejects, ["year"]),
    "permit_filings": Export(
        PERMIT_FILINGS_SCHEMA, "job_description", lambda raw, _: permits.clean(permits.load(raw)),
        # permits without cost or location stay in the clean table
        lambda raw, _: permits.rejects(permits.load(raw)).where(F.col("reason").startswith("date"))),
    "property_values": Export(PROPERTY_VALUES_SCHEMA, "staddr", lambda raw, _: valuation.clean(raw),
                              lambda raw, _: valuation.rejects(raw)),
}

REPORT = "dataset string, rows_read long, rows_kept long, rows_dropped long, text_characters long"


def load_exports(spark: SparkSession, paths: dict[str, str], zip_areas_path: str, output_dir: str,
                 fmt: str | None = None) -> DataFrame:
    """Load the exports named in ``paths`` into clean tables, each with a quarantine ``<dataset>_rejects``.

    Columns are found by their headings.  Each file is read once, into Parquet, and its records are counted on the way;
    kept and dropped ones are counted as they are written, and must add up.  ``output_dir`` must not exist and appears when all
    tables are complete.  Returns one row for each export with these counts and the characters of its longest column.
    """
    zips = read_raw(spark, zip_areas_path, ZIP_AREAS_SCHEMA)
    report = []
    with staged(spark, output_dir) as (folder,):
        for name, path in paths.items():
            export = EXPORTS[name]
            seen, kept, dropped = (Observation(f"{name} {what}") for what in ("read", "kept", "dropped"))
            records = fresh_path(spark, f"{name}-records")
            characters = F.coalesce(F.sum(F.length(export.text)), F.lit(0)).alias("characters")
            read_raw(spark, path, export.schema, fmt).observe(seen, F.count(F.lit(1)).alias("rows"), characters).write.parquet(records)
            raw = spark.read.schema(export.schema).parquet(records)
            write_parquet(export.kept(raw, zips).observe(kept, F.count(F.lit(1)).alias("rows")), f"{folder}/{name}",
                          partition_by=export.partition_by)
            write_parquet(export.dropped(raw, zips).observe(dropped, F.count(F.lit(1)).alias("rows")), f"{folder}/{name}_rejects")
            counts = [part.get["rows"] for part in (seen, kept, dropped)]
            if counts[0] != counts[1] + counts[2]:
                raise ValueError(f"{name}: {counts[0]} records read, but {counts[1]} kept and {counts[2]} dropped")
            report.append((name, *counts, seen.get["characters"]))
    return spark.createDataFrame(report, REPORT)
