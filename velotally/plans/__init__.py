"""Predefined queries grouped by topic. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write tables use a new warehouse in the cluster's shared directory. To choose the
output location, call the corresponding job in ``velotally.jobs`` or ``velotally.streaming``.

Queries that can be expressed in SQL have an accompanying ``.sql`` file that independently defines
the expected result. The tests run that file in DuckDB and compare the results.
"""
