"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that persist tables write them under ``output``, defaulting to a new directory under
``spark.checkpoint.dir``. Queries that score with the deployed model take ``deployed``, the output directory of the
scheduled jobs, and fall back to the input model and history without it. The modules ending in ``_sql`` contain
equivalent DuckDB reference queries for the tests.
"""
