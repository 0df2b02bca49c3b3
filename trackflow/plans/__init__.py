"""Telemetry jobs, organized by pipeline stage and subject.

Each module defines functions on DataFrames and tables, followed by queries that take
``(spark, data_dir)`` and run them on a dataset directory. A ``.sql`` file next to a module holds
the DuckDB reference implementation of the query with the same name; the tests compare the two.
"""
