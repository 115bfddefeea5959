"""Predefined queries over a folder of tables. Each takes a SparkSession and the folder path, and returns a DataFrame.

Queries run the library's operators and jobs with default settings. Job outputs are written to a workspace under
`spark.checkpoint.dir`. Queries that can be expressed in plain SQL have a reference DuckDB statement in a constant
ending in `_SQL`, which the tests compare their results against.
"""
