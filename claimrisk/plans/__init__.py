"""Runnable batch jobs.

Each job takes a SparkSession and the folder of input tables, and returns a DataFrame. Jobs that
write also take an ``output`` folder, which defaults to scratch space kept for the lifetime of the
application. Each ``*_sql`` module holds equivalent DuckDB queries for the matching job module.
"""
