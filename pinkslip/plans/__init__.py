"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They bind the operators, jobs and streams to the input tables in :mod:`pinkslip.sources.tables` and to the
report's default parameters. Queries that write output use a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds DuckDB reference SQL for queries with exact results.
"""
