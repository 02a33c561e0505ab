"""Readers and writers: raw tables by name against declared schemas, Parquet and CSV sinks."""

from areametrics.sources.tables import (
    PERMIT_FILINGS_SCHEMA,
    PROPERTY_VALUES_SCHEMA,
    SERVICE_REQUESTS_SCHEMA,
    ZIP_AREAS_SCHEMA,
    load_table,
    read_raw,
)
from areametrics.sources.files import (
    read_csv,
    read_parquet,
    write_csv,
    write_parquet,
)
