"""Batch jobs.

Each job takes ``(spark, input_dir, mart_dir)`` and returns a DataFrame. It reads tables from the mart, falling back to
the input directory, and publishes any tables it writes to the mart. If ``mart_dir`` is omitted, it creates a new mart
in the cluster's shared directory.

Each ``*_sql`` module holds reference DuckDB SQL for the corresponding jobs, which the tests use to verify their results.
"""
