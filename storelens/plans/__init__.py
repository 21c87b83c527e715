"""Analytics pipelines: functions from input DataFrames to result DataFrames.

SQL constants named ``*_SQL`` state the same results in DuckDB SQL over tables registered
under their own names; the test suite runs both and compares them.
"""
