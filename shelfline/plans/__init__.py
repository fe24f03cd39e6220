"""Whole jobs over a folder of raw tables or over staged files.

Each job takes a ``SparkSession`` and paths as arguments and returns a
DataFrame. Reference SQL (DuckDB dialect, tables registered under their names)
sits beside the job it describes, for tests.
"""
