"""Detect periods of hazardous weather, for dashboard warnings and later analysis."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.numeric import floor_div
from gustline.functions.times import HOUR_S
from gustline.operators.observations import is_plausible, filter_valid_keys


class Hazard(NamedTuple):
    """A rule that matches when a plausible `measurement` is at or beyond `limit` in `direction`."""

    name: str
    measurement: str
    limit: float
    direction: int = 1


# Standard thresholds: Beaufort force 8 for a gale, and "very high" on the UV index.
HAZARDS = (
    Hazard("frost", "temp", 0, direction=-1),
    Hazard("heat", "temp", 35),
    Hazard("gale", "wind_gust", 17.2),
    Hazard("fog", "visibility", 1_000, direction=-1),
    Hazard("strong_uv", "uvi", 8),
)


def find_hazard_episodes(
    history: DataFrame,
    hazards: Sequence[Hazard] = HAZARDS,
    max_gap_s: int = HOUR_S,
    min_length_s: int = 1_800,
) -> DataFrame:
    """Return the episodes per region and hazard, with the `worst` value measured in each.

    An episode spans gaps of up to `max_gap_s`, so a value fluctuating around its threshold produces
    one warning. Episodes shorter than `min_length_s` are dropped. Readings are pre-aggregated into
    `max_gap_s` periods, so a region's session windows are built from a few rows per day.
    """
    detections = history.select(
        "region",
        "timestamp",
        F.inline(F.array_compact(F.array(*map(_detect_hazard, hazards)))),
    )
    keys = ["region", "hazard", "direction"]
    aggregations = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("severity").alias("severity"),
    )
    with_bounds = filter_valid_keys(detections).withColumns(
        {"first": F.col("dt"), "last": F.col("dt")}
    )
    periods = with_bounds.groupBy(*keys, floor_div("dt", max_gap_s)).agg(*aggregations)
    length_s = F.col("last") - F.col("first")
    gap_duration = F.make_interval(secs=length_s + max_gap_s)
    episodes = periods.groupBy(
        *keys, F.session_window(F.timestamp_seconds("first"), gap_duration)
    )
    return (
        episodes.agg(*aggregations)
        .filter(length_s >= min_length_s)
        .select(
            "region",
            "hazard",
            F.timestamp_seconds("first").alias("started_at"),
            F.timestamp_seconds("last").alias("ended_at"),
            (F.col("severity") * F.col("direction")).alias("worst"),
        )
    )


def _detect_hazard(hazard: Hazard) -> Column:
    """Return a struct if the hazard applies, else null. `severity` is signed so higher is worse."""
    severity = F.col(hazard.measurement).cast("double") * hazard.direction
    is_present = is_plausible(hazard.measurement) & (
        severity >= hazard.limit * hazard.direction
    )
    labels = F.lit(hazard.name).alias("hazard"), F.lit(hazard.direction).alias(
        "direction"
    )
    return F.when(is_present, F.struct(*labels, severity.alias("severity")))
