"""Incrementally join the forecast stream with the observation stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.numeric import floor_div
from gustline.functions.times import QUARTER_HOUR_S, epoch_to_date
from gustline.operators.observations import is_plausible, filter_valid_keys
from gustline.operators.replies import usable_forecasts
from gustline.operators.skew import lookup_join
from gustline.session import cached
from gustline.sources.changes import ChangeTable, MergeSpec
from gustline.sources.tables import Batch
from gustline.streaming.job import MicroBatchJob

_OBSERVATIONS_SCHEMA = (
    "region string, slot bigint, dt bigint, temp double, obs_date date"
)
_FORECASTS_SCHEMA = """
    reply_id bigint, pos int, region string, forecast_at timestamp, temperature double,
    slot bigint, n_observations bigint, observed_temp double, revision bigint, forecast_date date"""
_FORECAST_COLUMNS = [
    "forecast_date",
    "region",
    "slot",
    "forecast_at",
    "reply_id",
    "pos",
    "temperature",
]
_SLOT_KEY = ["region", "slot"]


def union_replies_and_observations(replies: DataFrame, history: DataFrame) -> DataFrame:
    """Union both streams into the input of `ForecastVerification`, so they share a checkpoint."""
    observations = filter_valid_keys(history.filter(is_plausible("temp")))
    observation = F.struct(
        "region", "dt", "temp", epoch_to_date("dt").alias("obs_date")
    )
    return replies.select(F.struct("*").alias("reply")).unionByName(
        observations.select(observation.alias("observation")), allowMissingColumns=True
    )


class ForecastVerification(MicroBatchJob):
    """Stores each forecast with the mean of the distinct observations in its region and time slot.

    Unmatched forecasts have zero observations. Either side may arrive first, with unbounded delay.
    Each batch verifies only its new forecasts and those whose slots received observations.
    """

    def __init__(
        self, spark: SparkSession, path: str, slot_s: int = QUARTER_HOUR_S
    ) -> None:
        merge_spec = MergeSpec.last(
            _FORECAST_COLUMNS, ["n_observations", "observed_temp"], ["revision"]
        )
        self.table = ChangeTable(
            spark, path, _FORECASTS_SCHEMA, merge_spec, "forecast_date", ["region"]
        )
        dedup_spec = MergeSpec.distinct("obs_date", "region", "slot", "dt", "temp")
        self._observed = ChangeTable(
            spark,
            f"{path}/_observed",
            _OBSERVATIONS_SCHEMA,
            dedup_spec,
            "obs_date",
            sort_by=["slot"],
        )
        self._slot_s = slot_s

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        slot = floor_div("dt", self._slot_s).alias("slot")
        observations = batch_df.filter(F.col("observation").isNotNull()).select(
            "observation.*"
        )
        observations = observations.select("*", slot)
        self._observed.add(observations, batch)

        incoming = usable_forecasts(batch_df.select("reply.*")).withColumns(
            {
                "forecast_at": F.timestamp_seconds("dt"),
                "forecast_date": epoch_to_date("dt"),
            }
        )
        existing = self.table.logged_around(
            observations.withColumnRenamed("obs_date", "forecast_date"), "slot"
        )
        affected = lookup_join(
            existing, observations.select(*_SLOT_KEY).distinct(), _SLOT_KEY, "left_semi"
        )
        to_verify = (
            incoming.select("*", slot)
            .select(*_FORECAST_COLUMNS)
            .union(affected.select(*_FORECAST_COLUMNS))
        )
        with cached(to_verify.distinct()) as forecasts:
            revision = F.lit(self.table.log.version())
            self.table.add_folded(
                self._verified(forecasts).withColumn("revision", revision), batch
            )

    def read(self) -> DataFrame:
        """Return all forecasts with their current observation count and mean temperature."""
        return self.table.read().drop("slot", "revision", "forecast_date")

    def _verified(self, forecasts: DataFrame) -> DataFrame:
        lookup_keys = forecasts.withColumnRenamed("forecast_date", "obs_date")
        by_slot = (
            self._observed.logged_around(lookup_keys, "slot")
            .distinct()
            .groupBy(*_SLOT_KEY)
        )
        slot_stats = by_slot.agg(
            F.count("*").alias("n_observations"), F.avg("temp").alias("observed_temp")
        )
        return lookup_join(forecasts, slot_stats, _SLOT_KEY).fillna(
            {"n_observations": 0}
        )
