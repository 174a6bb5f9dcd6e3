"""Named queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job write to a new temporary warehouse and read the output back. Each module has a companion
``*_sql`` module with the equivalent DuckDB SQL, where one exists; the tests compare the two results.
"""
