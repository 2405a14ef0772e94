"""Queries that run each job and operator against a directory of source tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the tables described in
:mod:`graphkiln.queries.tables`. Queries that write output use their own temporary workspace and return the data
read back from it; the workspace is kept until the Python process exits.

Each module has a companion ``_sql`` module that defines the expected results independently in DuckDB SQL. The
tests compare the two.
"""
