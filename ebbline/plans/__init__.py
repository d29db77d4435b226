"""Runnable jobs built from the library's operators.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write tables or models also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL reference queries to validate
many of the results independently.
"""
