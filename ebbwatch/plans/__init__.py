"""Predefined queries that take a SparkSession and a warehouse folder and return a DataFrame.

A plan binds operators and jobs to the warehouse tables and the dates of the 1998 year-end review.
Plans that write output use a new folder under spark.checkpoint.dir and return the data read back
from it. Each `*_sql` module is a simple, unoptimized DuckDB SQL reference implementation of the
corresponding plan module, which the tests use for expected results.
"""
