"""Expose every job and report as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a :class:`crewlens.sources.tables.Store` and is treated as read-only: a job that exports files, saves a
model or modifies a table writes to a new directory under ``spark.checkpoint.dir`` and logs the path. To choose the
output locations, call the jobs in :mod:`crewlens.plans` and :mod:`crewlens.streaming`.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding module. The tests compare the two.
"""
