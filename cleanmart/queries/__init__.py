"""Built-in jobs and reports over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the tables defined in ``sources.datasets`` and is treated as read-only.
Queries that write files use a new directory on the session's shared storage. A query module's
``_sql`` counterpart computes the same results in DuckDB SQL as an independent check.
"""
