"""Predefined queries over a directory of product tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; see ``dataset`` for the directory's
contents. Queries that write data use their own scratch workspace.

Each ``*_sql`` module defines the expected results of the corresponding queries in DuckDB SQL. The
tests compare the two implementations.
"""
