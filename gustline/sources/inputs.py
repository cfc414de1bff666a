"""Readers for the input tables, each a `<table>.parquet` file or folder in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from gustline.schemas import INPUT_TABLES
from gustline.session import file_stream


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, starting from its oldest file."""
    # The file stream source rejects a single file's path, but accepts a glob that matches it.
    return file_stream(spark, INPUT_TABLES[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
