"""Predefined queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that write data use a scratch warehouse in the shared folder, so the input is never modified. The ``.sql``
files next to the queries are independent DuckDB reference implementations; the tests compare the two results.
"""
