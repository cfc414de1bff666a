"""Interval operations on document spans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) intervals within each document.

    Returns one row per `key_cols` group, with the sorted `spans` and their total `length`.
    """
    window = Window.partitionBy(*key_cols).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    labeled_df = df.withColumn("opens", span_start).withColumn(
        "start", F.max("opens").over(window)
    )
    merged_df = labeled_df.groupBy(*key_cols, "start").agg(F.max("end").alias("end"))
    return merged_df.groupBy(*key_cols).agg(
        F.sum(F.col("end") - F.col("start")).alias("length"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
