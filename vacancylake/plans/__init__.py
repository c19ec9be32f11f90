"""Predefined queries: each takes ``(spark, data_dir)`` and returns one flat DataFrame.

``data_dir`` is a directory of tables, each at ``<name>.parquet``. A query that modifies a store
uses its own scratch store and leaves ``data_dir`` unchanged. Queries that can be expressed in SQL
have a DuckDB reference statement of the same name alongside them, and the tests compare the two.
"""
