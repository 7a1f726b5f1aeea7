"""Predefined jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write files also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each subpackage defines its jobs in ``jobs.py``. An adjacent ``<job>.sql``
holds the equivalent DuckDB query, which the tests use as the reference for the job's output.
"""
