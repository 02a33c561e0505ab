"""Small hand-built raw tables for rule tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from areametrics.sources.tables import (PERMIT_FILINGS_SCHEMA, PROPERTY_VALUES_SCHEMA, SERVICE_REQUESTS_SCHEMA,
                                        ZIP_AREAS_SCHEMA)

LOADED = dt.datetime(2020, 1, 1)


def _rows(schema, rows: list[dict], defaults: dict) -> list[tuple]:
    out = []
    for r in rows:
        merged = {**defaults, **r}
        out.append(tuple(merged.get(f.name) for f in schema.fields))
    return out


def requests_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {"unique_key": 1, "complaint_type": "Noise", "agency": "A", "city": "Town",
                "loaded_at": LOADED, "incident_zip": "10001"}
    return spark.createDataFrame(_rows(SERVICE_REQUESTS_SCHEMA, rows, defaults), SERVICE_REQUESTS_SCHEMA)


def zip_areas_df(spark: SparkSession, rows: list[dict] | None = None) -> DataFrame:
    rows = rows or [{"zip": "10001", "boro": 1, "latitude": 40.70, "longitude": -74.00, "serves_requests": True},
                    {"zip": "10002", "boro": 1, "latitude": 40.72, "longitude": -74.00, "serves_requests": True},
                    {"zip": "10065", "boro": 1, "latitude": 40.90, "longitude": -73.90, "serves_requests": False}]
    return spark.createDataFrame(_rows(ZIP_AREAS_SCHEMA, rows, {}), ZIP_AREAS_SCHEMA)


def permits_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {"job_num": "100000001", "doc_num": 1, "borough": "MANHATTAN", "job_type": "A2",
                "job_description": "INSTALL NEW BOILER", "initial_cost": "$100.00",
                "fully_permitted": "05/06/2015", "gis_latitude": 40.70, "gis_longitude": -74.00,
                "latest_action_date": LOADED}
    return spark.createDataFrame(_rows(PERMIT_FILINGS_SCHEMA, rows, defaults), PERMIT_FILINGS_SCHEMA)


def values_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {"bble": "1000010001", "boro": 1, "block": 1, "lot": 1, "taxclass": "1", "fullval": 100_000,
                "postcode": "10001", "year": "2010/11"}
    return spark.createDataFrame(_rows(PROPERTY_VALUES_SCHEMA, rows, defaults), PROPERTY_VALUES_SCHEMA)
