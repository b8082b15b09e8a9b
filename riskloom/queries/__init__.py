"""Predefined queries over a folder of tables, each a function taking ``(spark, folder)``.

Queries that write output use a new folder under ``spark.checkpoint.dir``. A constant ending in
``_SQL`` is the DuckDB reference query for the adjacent function; the tests compare their results.
"""
