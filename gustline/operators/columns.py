"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add `value` as the column `name` and drop rows where it is null.

    With a plain projection, predicate pushdown would inline the expression into the filter and
    parse every row twice. Spark does not push down filters on generator output.
    """
    return df.withColumn(name, F.explode(F.array(value))).filter(
        F.col(name).isNotNull()
    )
