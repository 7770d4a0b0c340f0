"""Batch jobs. Each takes a SparkSession and its inputs, and returns a DataFrame.

`data` is a directory of Parquet tables or an `Inputs` instance. Jobs that write results also take an `output`
directory, which defaults to a new subdirectory of `spark.checkpoint.dir`.
"""
