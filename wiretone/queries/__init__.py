"""Named jobs that run against a directory of newsroom tables.

Each job takes `(spark, data_dir)` and returns its result. Intermediate output is written to a new
directory under `spark.checkpoint.dir`. Where the result can be expressed in SQL, a constant next to
the function holds a DuckDB reference query that the tests compare the function against.
"""
