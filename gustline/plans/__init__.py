"""Predefined jobs that run on a directory of input tables.

A plan takes a SparkSession and `data_dir` and returns a DataFrame. Plans that write tables also
take `out_dir`, by default a new directory under `spark.checkpoint.dir`, and return the data they
read back. Rerunning a plan with the same `out_dir` and options resumes or refreshes its tables.

Many plans operate on points: `weather_history` rows with a region, a valid timestamp and a
temperature from -90 to 60 degrees, deduplicated to the last stored row per region and timestamp.
"""
