"""areametrics: per-zip, per-year civic metrics on Apache Spark.

The package turns raw city records (service requests, building permit filings and
the property value roll) into comparable metrics per postal area and year.

Layout:

* ``sources``   - reading raw tables by name against declared schemas, writing
  Parquet and CSV outputs.
* ``functions`` - Column-to-Column helpers (text clean-up, date parsing, money,
  keyword tags, label decoding).  All are built-in Spark expressions.
* ``operators`` - reusable DataFrame operators (filters with reasons, pivots,
  top-n per group, tiering, period growth, nearest-centroid geocoding, keyed
  upserts, profiling, statistics).
* ``plans``     - the end-to-end jobs of each data track, as functions of
  DataFrames and as functions of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
