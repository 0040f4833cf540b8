"""Predefined queries: functions that take a SparkSession and an input directory and return a DataFrame.

Each query runs operators or jobs with the standard parameters. Jobs write to the session's shared directory,
and the query returns their output. Queries that can be expressed in SQL are followed by an equivalent DuckDB
statement, and the tests compare the two results.
"""
