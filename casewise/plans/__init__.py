"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in SQL, the matching ``*_sql`` module provides
a DuckDB reference query, and the tests compare the two results.
"""
