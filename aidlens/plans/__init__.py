"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs that
write tables or reports also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `*_sql` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
