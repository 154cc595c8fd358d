"""Runnable jobs: each reads the tables of one folder and returns a result frame.

Every job has the signature ``job(spark, folder) -> DataFrame`` and runs with the
default run parameters of :mod:`syncweave.settings`.  Where a job's result can
be stated in SQL, a constant ending in ``_SQL`` beside it gives that statement
for DuckDB over the same tables registered as views under their names.
"""
