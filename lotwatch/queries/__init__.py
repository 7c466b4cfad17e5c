"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

The data directory contains the crawler's tables as ``<name>.parquet`` and is never modified.
Queries that run a job use a new store in the session's shared directory and return the job's
output, so they act as dry runs of the jobs in ``lotwatch.plans`` and ``lotwatch.streaming``.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used by the tests.
"""
