"""Batch jobs.

Each job takes a Spark session and the input table directory, and returns a DataFrame. Jobs that write
also take a ``location``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module contains the DuckDB reference queries used to test the corresponding job module.
"""
