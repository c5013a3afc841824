"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

``data_dir`` contains one ``<name>.parquet`` file or directory per table in ``matchlytics.schemas``.
Queries that run a job give it a new directory in the shared scratch space and return its
output. Each query module has a matching ``*_sql`` module with the equivalent DuckDB SQL.
"""
