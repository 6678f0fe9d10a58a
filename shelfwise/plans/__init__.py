"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write tables also take ``output_dir``: pass the same directory to resume an interrupted run, or omit
it to get a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules hold the DuckDB SQL reference implementations that the jobs are tested against.
"""
