"""Upsert rules for merging new predictions into the stored ones.

The result is equivalent to applying predictions sequentially by `rank`, an array of bigints.
For a matched key, the temperature is updated on all its rows, even to null, and other fields are
preserved. An unmatched key is inserted with all its fields. Nothing is deleted.

Changes track their first and last rank, which makes the upsert idempotent and independent of
arrival order and batching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators.replies import ITEM_ORDER, unpack_predictions
from gustline.operators.skew import lookup_join

UPSERT_KEY = ["region", "timestamp"]

# For each key, take the temperature from the last change and the other fields from the first.
MERGE_AGGREGATES = {
    "temperature": "max_by(temperature, last_rank)",
    "model": "min_by(model, first_rank)",
    "other_fields": "min_by(other_fields, first_rank)",
    "first_rank": "min(first_rank)",
    "last_rank": "max(last_rank)",
}


def rank_by(timestamp_col: str, *tie_breakers: str) -> Column:
    """Build a sortable rank array from a timestamp column and integer tie-breaker columns."""
    return F.array(F.unix_micros(timestamp_col), *tie_breakers)


def ranked_reply_items(replies: DataFrame) -> DataFrame:
    """Return the predictions in logged replies, ranked by request time, reply id and position."""
    items = unpack_predictions(replies, with_other_fields=True)
    return items.withColumn("rank", rank_by(*ITEM_ORDER))


def merge_predictions_by_key(predictions: DataFrame) -> DataFrame:
    """Keep each key's latest temperature and earliest other fields, dropping null timestamps."""
    valid = predictions.filter(F.col("timestamp").isNotNull())
    ranked = valid.withColumns(
        {"first_rank": F.col("rank"), "last_rank": F.col("rank")}
    )
    aggregates = (F.expr(sql).alias(name) for name, sql in MERGE_AGGREGATES.items())
    return ranked.groupBy(*UPSERT_KEY).agg(*aggregates, F.count("*").alias("n_items"))


def update_matched(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all `target` rows, with newer `changes` (one row per key) applied to matching keys."""
    update_cols = "temperature", "last_rank"
    joined = lookup_join(
        target,
        changes.select(*UPSERT_KEY, F.struct(*update_cols).alias("new")),
        UPSERT_KEY,
    )
    incoming = F.col("new")
    is_newer = incoming["last_rank"] > F.col("last_rank")
    updates = {
        name: F.when(is_newer, incoming[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return joined.withColumns(updates).drop("new")


def insert_unmatched(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the `changes` (one row per key) whose key is not in `target`."""
    return changes.join(target.select(*UPSERT_KEY).distinct(), UPSERT_KEY, "left_anti")


def apply_predictions(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the result of upserting `changes` (one row per key) into `target`."""
    inserts = insert_unmatched(target, changes).drop("n_items")
    return update_matched(target, changes).unionByName(
        inserts, allowMissingColumns=True
    )


def preview_upsert(target: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each incoming key's stored state and `action`: `insert`, `update` or `unchanged`."""
    existing = target.groupBy(*UPSERT_KEY).agg(
        F.count("*").alias("n_stored"),
        F.count("temperature").alias("n_known"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
        F.min_by("temperature", "prediction_id").alias("old_temperature"),
    )
    new_temperature = F.col("temperature")
    is_unchanged = (
        new_temperature.eqNullSafe(F.col("lowest"))
        & new_temperature.eqNullSafe(F.col("highest"))
        & (new_temperature.isNull() | (F.col("n_known") == F.col("n_stored")))
    )
    action = (
        F.when(F.col("n_stored").isNull(), "insert")
        .when(is_unchanged, "unchanged")
        .otherwise("update")
    )
    joined = merge_predictions_by_key(predictions).join(existing, UPSERT_KEY, "left")
    return joined.select(
        *UPSERT_KEY,
        "n_items",
        new_temperature.alias("new_temperature"),
        F.coalesce("n_stored", F.lit(0)).alias("n_stored"),
        "old_temperature",
        action.alias("action"),
    )
