"""Streaming tables built from messages. Results are independent of batching and read order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.forecasting.models import OUTCOME_SCHEMA, ForecastModel, LinearTrend
from gustline.functions.times import HOUR_S, epoch_to_date, to_utc_date
from gustline.operators.decoding import READING_ORDER, decode_keyed_readings
from gustline.operators.observations import is_plausible
from gustline.operators.skew import lookup_join
from gustline.schemas import STORED_FIELDS
from gustline.session import cached
from gustline.sources.changes import ChangeTable, MergeSpec
from gustline.sources.tables import AppendLog, Batch
from gustline.streaming.job import MicroBatchJob


def _reading_schema(*columns: str) -> str:
    """Return the output schema of `decode_keyed_readings` for the given columns."""
    value_fields = ", ".join(f"{name} {STORED_FIELDS[name].type}" for name in columns)
    order_fields = "sent_at timestamp, feed_id bigint, msg_offset bigint, pos int"
    return f"region string, dt bigint, {value_fields}, {order_fields}"


class DistinctObservations(MicroBatchJob):
    """Deduplicates readings by region and event time, keeping the first one sent.

    Late readings are written to the `too_late` log instead.
    """

    COLUMNS = ("temp", "humidity", "main")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        too_late_path: str,
        max_age_s: int = HOUR_S,
    ) -> None:
        schema = _reading_schema(*self.COLUMNS)
        merge_spec = MergeSpec.first(
            ["obs_date", "region", "dt"], self.COLUMNS, READING_ORDER
        )
        self.table = ChangeTable(
            spark, path, f"{schema}, obs_date date", merge_spec, "obs_date"
        )
        self.too_late = AppendLog(spark, too_late_path, schema)
        self._max_age_s = max_age_s

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        is_late = F.unix_seconds("sent_at") - F.col("dt") > self._max_age_s
        with cached(decode_keyed_readings(batch_df, *self.COLUMNS)) as readings:
            self.too_late.append(readings.filter(is_late), batch)
            on_time = readings.filter(~is_late).withColumn(
                "obs_date", epoch_to_date("dt")
            )
            self.table.add(on_time, batch)


class LatestConditions(MicroBatchJob):
    """Upserts the latest reading per region. An older reading never overwrites a newer one."""

    COLUMNS = ("temp", "feels_like", "humidity", "wind_speed", "description", "icon")

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge_spec = MergeSpec.last(["region"], self.COLUMNS, ["dt", *READING_ORDER])
        self.table = ChangeTable(
            spark, path, _reading_schema(*self.COLUMNS), merge_spec
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.add(decode_keyed_readings(batch_df, *self.COLUMNS), batch)


class SlidingTemperature(MicroBatchJob):
    """Aggregates temperatures per region and sliding window over deduplicated readings."""

    _COUNTED = "region string, dt bigint, temp double, obs_date date"
    _WINDOWS = """
        region string, window_start timestamp, n_readings bigint, min_temp double,
        max_temp double, mean_temp double, window_date date"""
    _ADDED_UP = MergeSpec(
        ["window_date", "region", "window_start"],
        {
            "n_readings": "sum(n_readings)",
            "min_temp": "min(min_temp)",
            "max_temp": "max(max_temp)",
            "mean_temp": "sum(mean_temp * n_readings) / sum(n_readings)",
        },
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        self.table = ChangeTable(
            spark, path, self._WINDOWS, self._ADDED_UP, "window_date"
        )
        dedup_spec = MergeSpec.distinct("obs_date", "region", "dt", "temp")
        self._counted = ChangeTable(
            spark, f"{path}/_counted", self._COUNTED, dedup_spec, "obs_date"
        )
        self._length = length
        self._slide = slide

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        dedup_key = ["region", "dt", "temp"]
        plausible = decode_keyed_readings(batch_df, "temp").filter(is_plausible("temp"))
        readings = plausible.select(*dedup_key, epoch_to_date("dt").alias("obs_date"))
        with cached(readings.distinct()) as incoming:
            processed = self._counted.logged_around(incoming, "dt")
            new_readings = incoming.join(processed, dedup_key, "left_anti")
            # Update the deduplication state last, so a retried batch finds the same new readings.
            self.table.add_folded(self._windows_of(new_readings), batch)
            self._counted.add_folded(new_readings, batch)

    def _windows_of(self, readings: DataFrame) -> DataFrame:
        window = F.window(F.timestamp_seconds("dt"), self._length, self._slide)
        window_stats = readings.groupBy(
            "region", window["start"].alias("window_start")
        ).agg(
            F.count("*").alias("n_readings"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.avg("temp").alias("mean_temp"),
        )
        return window_stats.withColumn("window_date", to_utc_date("window_start"))


class StatefulForecaster(MicroBatchJob):
    """Keeps each region's recent readings as state and recomputes its forecast when they change.

    The state covers the `memory_s` seconds up to the region's latest reading, with at most one
    reading per second (the last one sent). `table` holds the latest model result per region, along
    with a `revision` that increases with the batch that produced it.
    """

    _COLUMNS = ("temp", "lat", "lon")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: ForecastModel = LinearTrend(),
        memory_s: int = 3 * HOUR_S,
    ) -> None:
        merge_spec = MergeSpec.last(
            ["region"], ["n_points", "predictions", "error"], ["revision"]
        )
        self.table = ChangeTable(
            spark, path, f"region string, {OUTCOME_SCHEMA}, revision bigint", merge_spec
        )
        self._memory = ChangeTable(
            spark,
            f"{path}/_memory",
            f"{_reading_schema(*self._COLUMNS)}, revision bigint",
            MergeSpec.last(
                ["region", "dt"], [*self._COLUMNS, "revision"], READING_ORDER
            ),
            sort_by=["region"],
            prune=self._recent,
        )
        self._model = model
        self._memory_s = memory_s

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.table.log.has(batch):
            return
        revision = F.lit(self.table.log.version())
        readings = decode_keyed_readings(batch_df, *self._COLUMNS).filter(
            is_plausible("temp")
        )
        self._memory.add(readings.withColumn("revision", revision), batch)

        def filter_changed_regions(points: DataFrame) -> DataFrame:
            changed_regions = (
                points.filter(F.col("revision") == revision).select("region").distinct()
            )
            return lookup_join(points, changed_regions, ["region"], "left_semi")

        with cached(
            self._memory.fold(filter_changed_regions(self._memory.log.read()))
        ) as points:
            forecasts = self._model(
                filter_changed_regions(self._recent(points)), ["region"]
            )
            self.table.add_folded(forecasts.withColumn("revision", revision), batch)

    def _recent(self, points: DataFrame) -> DataFrame:
        latest_times = points.groupBy("region").agg(F.max("dt").alias("newest"))
        is_recent = F.col("newest") - F.col("dt") <= self._memory_s
        return (
            lookup_join(points, latest_times, ["region"])
            .filter(is_recent)
            .drop("newest")
        )
