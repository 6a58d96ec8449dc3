"""Named queries over a data directory. Each is a function of `(spark, data_dir)`.

Queries that write tables or models use a new directory under `spark.checkpoint.dir`; call the jobs
directly to choose the output path. A `*_SQL` constant next to a query is its reference
implementation in DuckDB SQL, kept as simple as possible; the tests check that the results match.
"""
