"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that run a write job use a new directory under ``spark.checkpoint.dir`` and return the
output read back from it. The ``*_sql`` modules provide equivalent DuckDB SQL for the tests.
"""
