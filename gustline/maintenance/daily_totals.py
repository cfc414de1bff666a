"""Incrementally maintained daily temperature aggregates per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.times import epoch_to_date
from gustline.operators.decoding import READING_ORDER, decode_keyed_readings
from gustline.operators.observations import is_plausible, temperature_points
from gustline.operators.skew import first_per_key
from gustline.session import checkpoint_to_shared_folder
from gustline.sources.tables import VersionedTable

_POINTS_SCHEMA = "region string, dt bigint, temp double, is_new boolean, obs_date date"
_TOTALS_SCHEMA = """
    region string, obs_date date, n_points bigint, n_new bigint, min_temp double, max_temp double,
    mean_temp double"""


class DailyTotals:
    """Maintains the daily aggregate `table` and stores its input points to deduplicate readings."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _TOTALS_SCHEMA, "obs_date")
        self._points = VersionedTable(
            spark, f"{path}/_points", _POINTS_SCHEMA, "obs_date", ["region"]
        )

    def rebuild(self, history: DataFrame) -> None:
        """Run a full refresh from the weather store."""
        self._points.replace(
            _to_dated_points(temperature_points(history), is_new=False)
        )
        self.table.replace(_totals(self._points.read()))

    def merge(self, messages: DataFrame) -> None:
        """Merge readings with a new (region, dt) key, rewriting only the affected date partitions."""
        readings = decode_keyed_readings(messages, "temp").filter(is_plausible("temp"))
        deduplicated = first_per_key(readings, ["region", "dt"], READING_ORDER)
        incoming = checkpoint_to_shared_folder(
            _to_dated_points(deduplicated, is_new=True)
        )
        existing = self._points.read(self._points.dates_of(incoming))
        new_points = checkpoint_to_shared_folder(
            incoming.join(existing, ["region", "dt"], "left_anti")
        )
        dates = self._points.dates_of(new_points)
        if dates:
            # Append the points last so that a retry after an interruption still treats them as new.
            self.table.replace(
                _totals(self._points.read(dates).unionByName(new_points)), dates
            )
            self._points.append(new_points)


def _to_dated_points(points: DataFrame, is_new: bool) -> DataFrame:
    return points.select(
        "region",
        "dt",
        "temp",
        F.lit(is_new).alias("is_new"),
        epoch_to_date("dt").alias("obs_date"),
    )


def _totals(points: DataFrame) -> DataFrame:
    return points.groupBy("region", "obs_date").agg(
        F.count("*").alias("n_points"),
        F.count_if("is_new").alias("n_new"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("temp").alias("mean_temp"),
    )
