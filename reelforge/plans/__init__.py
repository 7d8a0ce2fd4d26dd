"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns its result as a DataFrame.

Jobs that write take an ``output_dir`` and overwrite only their own fixed paths inside it. Without
one, they write to a new directory under ``spark.checkpoint.dir``.

Where a job's result can be expressed in SQL, ``sql/`` contains a reference query for DuckDB.
"""
