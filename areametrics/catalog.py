"""Named queries of the library: every function of ``(spark, tables_dir)`` in the modules of plans and streams.

``tables_dir`` is a folder holding ``<table>.parquet`` for the raw tables it reads.
The command line (``python -m areametrics query NAME``) looks names up here.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from areametrics.plans import combined, merge, models, names, nearby, permits, requests, trends, valuation
from areametrics.streaming import permits as permit_streams
from areametrics.streaming import requests as request_streams

MODULES = (requests, nearby, trends, names, models, request_streams, permits, permit_streams, valuation, combined, merge)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name.removesuffix("_report"): function
    for module in MODULES for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]}
