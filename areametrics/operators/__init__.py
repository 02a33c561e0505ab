"""Reusable DataFrame operators.  Each takes and returns DataFrames (or Columns) and is
built from Spark's own relational operators: filters, aggregates, windows and joins."""
