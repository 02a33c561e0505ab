"""Declared schemas of the raw civic tables and readers that bind columns by name.

Raw exports arrive either as Parquet or as CSV with a header.  CSV is read with
every column as text (no inference pass over the data) and both formats are then
projected *by name* onto the declared schema, converting with ``try_cast`` so a
malformed value becomes NULL instead of failing the job.  Selecting by name keeps
extra export columns out of the plan, so Parquet scans read only what is used.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERVICE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("unique_key", T.LongType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("closed_date", T.StringType()),
    T.StructField("agency", T.StringType()),
    T.StructField("complaint_type", T.StringType()),
    T.StructField("descriptor", T.StringType()),
    T.StructField("incident_zip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("resolution_description", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PERMIT_FILINGS_SCHEMA = T.StructType([
    T.StructField("job_num", T.StringType()),
    T.StructField("doc_num", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("initial_cost", T.StringType()),
    T.StructField("fully_permitted", T.StringType()),
    T.StructField("gis_latitude", T.DoubleType()),
    T.StructField("gis_longitude", T.DoubleType()),
    T.StructField("total_construction_floor_area", T.DoubleType()),
    T.StructField("proposed_occupancy", T.StringType()),
    T.StructField("gis_nta_name", T.StringType()),
    T.StructField("latest_action_date", T.TimestampType()),
])

PROPERTY_VALUES_SCHEMA = T.StructType([
    T.StructField("bble", T.StringType()),
    T.StructField("boro", T.IntegerType()),
    T.StructField("block", T.IntegerType()),
    T.StructField("lot", T.IntegerType()),
    T.StructField("easement", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("taxclass", T.StringType()),
    T.StructField("ltfront", T.DoubleType()),
    T.StructField("ltdepth", T.DoubleType()),
    T.StructField("stories", T.DoubleType()),
    T.StructField("fullval", T.LongType()),
    T.StructField("staddr", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("bldfront", T.DoubleType()),
    T.StructField("blddepth", T.DoubleType()),
    T.StructField("year", T.StringType()),
])

ZIP_AREAS_SCHEMA = T.StructType([
    T.StructField("zip", T.StringType()),
    T.StructField("boro", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("serves_requests", T.BooleanType()),
])

SCHEMAS = {
    "service_requests": SERVICE_REQUESTS_SCHEMA,
    "permit_filings": PERMIT_FILINGS_SCHEMA,
    "property_values": PROPERTY_VALUES_SCHEMA,
    "zip_areas": ZIP_AREAS_SCHEMA,
}


#: Publishers' headings whose words differ from the column names.
HEADINGS = {"job": "job_num", "doc": "doc_num"}


def column_name(heading: str) -> str:
    """The column that a heading stands for: ``Created Date`` -> ``created_date``, ``Job #`` -> ``job_num``."""
    name = re.sub(r"[^a-z0-9]+", "_", heading.lower()).strip("_")
    return HEADINGS.get(name, name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name or heading (see :func:`column_name`), converting types.

    Columns already of the declared type pass untouched; text columns are converted
    with ``try_cast`` so junk becomes NULL.  A declared column that is missing raises.
    """
    by_name = {column_name(name): name for name in df.columns}
    current = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        source = by_name.get(field.name)
        if source is None:
            raise ValueError(f"input has no column {field.name!r}; found {df.columns}")
        column = F.col(f"`{source}`")
        if current[source] != field.dataType.simpleString():
            column = column.try_cast(field.dataType)
        cols.append(column.alias(field.name))
    return df.select(*cols)


def detect_format(spark: SparkSession, path: str) -> str:
    """``csv`` or ``parquet`` from the path's suffix, or from the data files in a folder."""
    name = path.rstrip("/").lower()
    if name.endswith((".csv", ".csv.gz")):
        return "csv"
    if name.endswith(".parquet"):
        return "parquet"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(folder) and fs.getFileStatus(folder).isDirectory():
        names = [status.getPath().getName().lower() for status in fs.listStatus(folder)]
        if any(n.endswith((".csv", ".csv.gz")) for n in names):
            return "csv"
    return "parquet"


def read_raw(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read a raw export at ``path`` and bind it by name to ``schema``.

    ``fmt`` is ``"parquet"``, ``"csv"`` or ``"csv-lines"``; when omitted it is detected from the path.
    Records of ``csv`` may hold line breaks within quotes, so each file is read by one task; use
    ``csv-lines`` for large files that have one record on each line, which are split over tasks.
    CSV is read with a header, every column as text, and doubled quotes as the
    escape so quoted commas never shift fields.
    """
    fmt = fmt or detect_format(spark, path)
    if fmt in ("csv", "csv-lines"):
        raw = spark.read.option("header", True).option("escape", '"').option("multiLine", fmt == "csv").csv(path)
    else:
        raw = spark.read.parquet(path)
    return conform(raw, schema)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from a folder holding ``<name>.parquet`` files."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return read_raw(spark, path, SCHEMAS[name], "parquet")
    return spark.read.parquet(path)
