"""Ready-to-run queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that reads ``<data_dir>/<table>.parquet`` and applies one
operator. Additional parameters are also exposed as CLI options. Where the result can be expressed in plain SQL,
a ``*_SQL`` constant next to the function provides a DuckDB reference query. It uses the default parameters and is
not designed to scale; the tests validate each query against it.
"""
