"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write data use a new
workspace directory and read their result back from it. The ``*_sql`` modules express the same queries in plain
DuckDB SQL, as a readable reference implementation that the tests compare against.
"""
