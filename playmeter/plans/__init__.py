"""Batch jobs and reports, one package per area of the platform.

In each package, transformations take and return DataFrames, and jobs take a ``Lake`` and return
an ``Outcome``. The ``queries`` module exposes both as functions of ``(spark, data_dir)`` and runs
jobs on a scratch branch, so the data directory is never modified. Each ``.sql`` file is an
independent DuckDB reference implementation that gives the tests a query's expected result.
"""
