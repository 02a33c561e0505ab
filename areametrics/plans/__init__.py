"""End-to-end jobs of each data track.

Every module offers the work three ways:

* transforms of DataFrames (for composing jobs and for tests),
* functions of ``(spark, tables_dir)`` that read the raw tables from a folder of
  ``<table>.parquet`` files and return the result DataFrame, and
* ``run_*`` entry points that read raw inputs by path and write the outputs.
"""
