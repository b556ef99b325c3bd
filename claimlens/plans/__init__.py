"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job use a new output directory under the shared directory, so they never
modify the outputs of a scheduled job. Each ``*_sql`` module holds the equivalent DuckDB SQL for
its query module, which the tests use to compute expected results.
"""
