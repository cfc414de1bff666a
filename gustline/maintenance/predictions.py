"""Retention and rebuild jobs for the prediction store, which consumers only append to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numeric import finite_or_null
from gustline.functions.times import (
    HOUR_S,
    parse_epoch,
    parse_iso_timestamp,
    to_utc_date,
)
from gustline.operators.observations import filter_valid_keys
from gustline.operators.replies import ITEM_ORDER, unpack_predictions
from gustline.operators.skew import lookup_join
from gustline.operators.upsert import UPSERT_KEY, rank_by
from gustline.schemas import INPUT_TABLES
from gustline.session import checkpoint_to_shared_folder
from gustline.sources.stores import PredictionStore
from gustline.sources.tables import AppendLog, Batch

RETENTION_S = 3 * HOUR_S


def with_retention_status(
    predictions: DataFrame, history: DataFrame, retention_s: int = RETENTION_S
) -> DataFrame:
    """Add `fate`: the first matching status of `invalid`, `duplicate` or `expired`, else `kept`.

    Age is relative to each region's latest observation, so a region that stops reporting keeps its
    forecasts.
    """
    key_stats = predictions.groupBy(*UPSERT_KEY).agg(
        F.max("prediction_id").alias("newest_id"), F.count("*").alias("n")
    )
    latest_observations = (
        filter_valid_keys(history)
        .groupBy("region")
        .agg(F.max("dt").alias("observed_dt"))
    )
    dt = parse_epoch("timestamp")
    status = (
        F.when(dt.isNull(), "invalid")
        .when(F.col("prediction_id") < F.col("newest_id"), "duplicate")
        .when(F.col("observed_dt") - dt > retention_s, "expired")
        .otherwise("kept")
    )
    joined = lookup_join(predictions, key_stats.filter(F.col("n") > 1), UPSERT_KEY)
    return lookup_join(joined, latest_observations, ["region"]).select(
        *predictions.columns, status.alias("fate")
    )


def expire(
    store: PredictionStore,
    history: DataFrame,
    removed_path: str,
    retention_s: int = RETENTION_S,
) -> DataFrame:
    """Move rows not marked `kept` from `store` to the log at `removed_path`, and return that log.

    Rows are logged first, keyed by store version, so retrying an interrupted run logs no duplicates.
    """
    schema = f"{INPUT_TABLES['stored_predictions']}, other_fields string, fate string"
    removal_log = AppendLog(history.sparkSession, removed_path, schema)
    classified = checkpoint_to_shared_folder(
        with_retention_status(store.read(), history, retention_s)
    )
    is_retained = F.col("fate") == "kept"
    removal_log.append(
        classified.filter(~is_retained), Batch("expiry", store.log.version())
    )
    store.log.replace(classified.filter(is_retained))
    return removal_log.read()


def union_forecasts(stored: DataFrame, replies: DataFrame) -> DataFrame:
    """Union stored and reply forecasts, adding `rank` (stored first) and a parsed `forecast_at`."""
    existing = stored.withColumn("rank", F.array(F.lit(0), "prediction_id"))
    incoming = unpack_predictions(replies).withColumn(
        "rank", F.array_prepend(rank_by(*ITEM_ORDER), 1)
    )
    forecasts = existing.unionByName(incoming, allowMissingColumns=True)
    return checkpoint_to_shared_folder(
        forecasts.withColumn("forecast_at", parse_iso_timestamp("timestamp"))
    )


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate `union_forecasts` output by region and instant, ignoring timestamp format."""
    forecast_date = to_utc_date("forecast_at").alias("forecast_date")
    grouped = forecasts.dropna(subset="forecast_at").groupBy(
        "region", "forecast_at", forecast_date
    )
    return grouped.agg(
        F.max_by(finite_or_null("temperature"), "rank").alias("temperature"),
        F.min_by("model", "rank").alias("model"),
        F.count("*").alias("n_forecasts"),
        F.count_distinct("timestamp").alias("n_spellings"),
    )
