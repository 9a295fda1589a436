"""End-to-end jobs over the landed tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and returns
a DataFrame.  Where a job's result is fully defined, reference SQL (DuckDB dialect, tables
registered as views under their names) sits beside it as a module constant ending in
``_SQL``; the test suite runs both and compares them.
"""
