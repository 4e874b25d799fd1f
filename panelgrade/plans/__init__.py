"""Predefined queries over a directory of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Those
that run a job write to a new subdirectory of the session's shared directory; call the job directly
to choose the output path. The ``*_sql`` modules define equivalent DuckDB reference queries, which
the tests use to compute the expected results.
"""
