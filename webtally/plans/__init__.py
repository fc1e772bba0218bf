"""Report plans: each function takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

The ``*_SQL`` constants beside them state the same results in DuckDB SQL over
views named after the tables; the test suite compares the two.
"""
