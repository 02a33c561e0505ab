"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and works on any table that has the columns it names;
the query functions beside them take ``(spark, tables_dir)`` and read
``<tables_dir>/<table>.parquet``.
"""
