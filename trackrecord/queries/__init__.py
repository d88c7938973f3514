"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The queries apply the library to the tables in ``trackrecord.sources.tables``. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and never modify the data directory. Where a query can be expressed in SQL,
the accompanying ``<NAME>_SQL`` is an independent DuckDB reference implementation, and the tests compare the two.
"""
