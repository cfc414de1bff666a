"""Registry of the optional live tables that a pipeline can maintain from its topics."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from gustline.streaming import readings
from gustline.streaming.hourly import HourlyExtremes
from gustline.streaming.job import StreamingJob


def _create_distinct_observations_job(spark: SparkSession, path: str) -> StreamingJob:
    return readings.DistinctObservations(spark, path, too_late_path=f"{path}_too_late")


LIVE_TABLES: dict[str, Callable[[SparkSession, str], StreamingJob]] = {
    "observations": _create_distinct_observations_job,
    "latest_conditions": readings.LatestConditions,
    "sliding_temperature": readings.SlidingTemperature,
    "hourly_extremes": HourlyExtremes,
    "live_forecasts": readings.StatefulForecaster,
}


def create_live_table_job(spark: SparkSession, root: str, name: str) -> StreamingJob:
    """Create the job that maintains the live table `name` at `{root}/{name}`."""
    if name not in LIVE_TABLES:
        raise ValueError(
            f"Unknown live table {name!r}; choose from {', '.join(LIVE_TABLES)}."
        )
    return LIVE_TABLES[name](spark, f"{root}/{name}")
