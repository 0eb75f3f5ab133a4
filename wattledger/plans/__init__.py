"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries never modify the data directory. A query that runs a job does so on its own tables in the
cluster's shared directory, then reads the result back from them.

Where the result can be expressed in SQL, a `<NAME>_SQL` constant next to the query holds a DuckDB
reference implementation. It favours simplicity over scale, and tests validate the query against it.
"""
