"""Cleaned views of the weather store, which retains duplicate, malformed and out-of-range rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.geo import is_valid_position
from gustline.functions.numeric import floor_div
from gustline.functions.times import HOUR_S, parse_epoch
from gustline.operators.columns import with_parsed
from gustline.operators.skew import last_per_key
from gustline.session import checkpoint_to_shared_folder

# Physically plausible range of each measurement (inclusive), in the store's metric units.
PLAUSIBLE_RANGES = {
    "temp": (-90, 60),
    "humidity": (0, 100),
    "pressure": (850, 1100),
    "uvi": (0, 25),
    "visibility": (0, 100_000),
    "wind_deg": (0, 360),
    "wind_speed": (0, 120),
    "wind_gust": (0, 120),
}


def is_plausible(measurement: str) -> Column:
    """Check whether the named column is within its plausible range; never true for null or NaN."""
    return F.col(measurement).between(*PLAUSIBLE_RANGES[measurement])


def filter_valid_keys(history: DataFrame) -> DataFrame:
    """Keep rows with a region and a valid timestamp, and add its epoch seconds as `dt`."""
    return with_parsed(
        history.filter(F.col("region").isNotNull()), "dt", parse_epoch("timestamp")
    )


def deduplicate_observations(history: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the last inserted row for each `region` and `dt`.

    The result has at most one row per region per second, however many feeds report that region.
    """
    required_columns = dict.fromkeys(["region", "dt", "doc_id", *columns])
    latest = last_per_key(
        filter_valid_keys(history).select(*required_columns),
        ["region", "dt"],
        ["doc_id"],
    )
    return latest.select("region", "dt", *columns)


def temperature_points(history: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated observations with a plausible `temp`, as used by reports and models."""
    return deduplicate_observations(
        history.filter(is_plausible("temp")), "temp", *columns
    )


def hourly_means(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `mean_temp` and `extra_aggs` per region and `hour` (hours since the epoch)."""
    grouped = points.groupBy("region", floor_div("dt", HOUR_S).alias("hour"))
    return grouped.agg(F.avg("temp").alias("mean_temp"), *extra_aggs)


def hourly_means_with_position(history: DataFrame) -> DataFrame:
    """Return hourly means with each region's first valid position, dropping regions with none."""
    position_doc_id = F.when(is_valid_position("lat", "lon"), F.col("doc_id"))
    hourly = checkpoint_to_shared_folder(
        hourly_means(
            temperature_points(history, "doc_id", "lat", "lon"),
            F.min(position_doc_id).alias("placed_by"),
            *(F.min_by(name, position_doc_id).alias(name) for name in ("lat", "lon")),
        )
    )
    positions = (
        hourly.filter(F.col("placed_by").isNotNull())
        .groupBy("region")
        .agg(*(F.min_by(name, "placed_by").alias(name) for name in ("lat", "lon")))
    )
    return hourly.select("region", "hour", "mean_temp").join(positions, "region")
