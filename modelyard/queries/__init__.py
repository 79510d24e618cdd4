"""Predefined reports and job runs over a directory of the flower project's tables.

Every public function takes ``(spark, tables_dir)`` and returns a DataFrame. Queries that write
output use a new scratch workspace and never modify ``tables_dir``. Where a result can be expressed
in DuckDB SQL, a ``*_SQL`` constant next to the function holds the reference query, and the tests
compare the two.
"""
