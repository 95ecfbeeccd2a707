"""Predefined queries over a directory of raw tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``; call the function in :mod:`sparkrefine.plans` to choose the output path.
Where a query can be expressed in DuckDB, the equivalent SQL is defined next to it as ``<NAME>_SQL``.
"""
