"""Built-in queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that can be expressed in SQL are followed by the equivalent DuckDB statement. The library never runs this SQL;
it is an independent reference implementation that the tests compare the query against.
"""
