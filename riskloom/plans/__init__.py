"""Predefined queries over a folder of lender tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that also write tables take an
``output`` folder, which defaults to a new folder in the shared scratch space. The ``*_sql``
modules provide DuckDB reference queries for validating the results independently.
"""
