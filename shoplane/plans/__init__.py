"""Runnable queries and jobs over the shop's tables.

Each query function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns a lazy DataFrame.  Where plain SQL can state
the result, the SQL sits beside the function as a constant (``*_SQL``), written
for DuckDB over the same tables; the test-suite compares the two.
"""
