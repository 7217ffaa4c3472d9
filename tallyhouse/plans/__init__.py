"""Runnable jobs and reports.

Each takes ``(spark, input_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``, which defaults to a new directory in the shared scratch space.

The ``*_sql`` modules provide DuckDB SQL reference queries that the tests compare results against.
"""
