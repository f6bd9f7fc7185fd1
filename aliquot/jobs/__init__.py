"""Built-in jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Streaming and merge jobs resume when rerun with the same ``output``.
Other jobs write a new run of their tables, readable with ``aliquot.workspace.read_last_run``.

Some modules have a companion ``*_sql`` module with equivalent DuckDB queries, in constants named
after the jobs. The tests compare the Spark results against these queries.
"""
