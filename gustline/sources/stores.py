"""The observation and prediction stores shared by multiple jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline import schemas
from gustline.functions.times import parse_iso_timestamp, parse_timestamp, to_utc_date
from gustline.operators.skew import lookup_join
from gustline.operators.upsert import (
    MERGE_AGGREGATES,
    UPSERT_KEY,
    apply_predictions,
    merge_predictions_by_key,
)
from gustline.sources.changes import ChangeTable, MergeSpec
from gustline.sources.mirrors import Mirror
from gustline.sources.tables import AppendLog, Batch

_IMPORT_BATCH = Batch("import", 0)
_POSITIONS_PER_MILLISECOND = 2**20


class WeatherStore(AppendLog):
    """Stores all received observations, including duplicates, partitioned by UTC date.

    Consumed rows record their source message and position in it; imported rows keep their `doc_id`.
    """

    def __init__(
        self, spark: SparkSession, path: str, mirror: Mirror | None = None
    ) -> None:
        lineage_ddl = "doc_id bigint, feed_id bigint, msg_offset bigint, sent_at timestamp, pos int"
        super().__init__(
            spark,
            path,
            f"{lineage_ddl}, {schemas.OBSERVATION}, obs_date date",
            "obs_date",
        )
        self._mirror = mirror

    def import_history(self, history: DataFrame) -> None:
        """Seed the store with existing observations. Subsequent imports are no-ops."""
        self.append_observations(history, _IMPORT_BATCH)

    def append_observations(self, observations: DataFrame, batch: Batch) -> None:
        """Idempotently append a batch of rows in the storage schema and send it to the mirror."""
        obs_date = to_utc_date(parse_timestamp("timestamp"))
        self.append(observations.withColumn("obs_date", obs_date), batch)
        if self._mirror:
            key_columns = ["doc_id", "feed_id", "msg_offset", "pos"]
            self._mirror.send(self.read(batch).drop("obs_date"), key_columns)

    def history(self) -> DataFrame:
        """Return the rows in the `weather_history` schema, for reports and models.

        Those deduplicate by keeping the highest `doc_id`, so each consumed row is assigned one that
        increases with its message's send time and its position in the message.
        """
        synthetic_id = F.unix_millis("sent_at") * _POSITIONS_PER_MILLISECOND + F.col(
            "pos"
        )
        doc_id = F.coalesce("doc_id", synthetic_id).alias("doc_id")
        return self.read().select(doc_id, *schemas.OBSERVATION_COLUMNS)


class PredictionStore(ChangeTable):
    """Stores the latest forecast for each region and timestamp, partitioned by forecast date.

    Imported rows have a `prediction_id` and are never rewritten by an upsert. Upserts only log
    their merged changes, without ids, and the changes are applied on read.
    """

    COLUMNS = ("prediction_id", "region", "timestamp", "temperature", "model")

    def __init__(
        self, spark: SparkSession, path: str, mirror: Mirror | None = None
    ) -> None:
        metadata_ddl = (
            "first_rank array<bigint>, last_rank array<bigint>, forecast_date date"
        )
        schema = f"{schemas.INPUT_TABLES['stored_predictions']}, other_fields string, {metadata_ddl}"
        merge_spec = MergeSpec(
            ["forecast_date", *UPSERT_KEY, "prediction_id"], MERGE_AGGREGATES
        )
        super().__init__(
            spark, path, schema, merge_spec, "forecast_date", sort_by=UPSERT_KEY
        )
        self._mirror = mirror

    def import_predictions(self, predictions: DataFrame) -> None:
        """Seed the store with existing predictions. Subsequent imports are no-ops."""
        min_rank = F.array().cast("array<bigint>")
        ranked = predictions.withColumns(
            {"first_rank": min_rank, "last_rank": min_rank}
        )
        self.log.append(_with_forecast_date(ranked), _IMPORT_BATCH)

    def upsert_predictions(
        self, predictions: DataFrame, batch: Batch | None = None
    ) -> None:
        """Upsert ranked predictions using the rules in `gustline.operators.upsert`.

        The mirror receives the merged rows for the affected keys, so a late-arriving prediction
        can't overwrite newer data.
        """
        changes = _with_forecast_date(merge_predictions_by_key(predictions))
        self.add_folded(changes, batch)
        if self._mirror and (dates := self.log.dates_of(changes)):
            snapshot = self.read(dates).select(*self.COLUMNS, "other_fields")
            affected = lookup_join(
                snapshot, changes.select(*UPSERT_KEY), UPSERT_KEY, "left_semi"
            )
            self._mirror.send(affected, ["prediction_id", *UPSERT_KEY])

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        if not self.log.has(_IMPORT_BATCH):
            return super().read(dates)
        log_rows = self.log.read(dates)
        is_change = F.isnull("prediction_id")
        return apply_predictions(
            log_rows.filter(~is_change), self.fold(log_rows.filter(is_change))
        )

    def predictions(self) -> DataFrame:
        """Return the rows in the `stored_predictions` schema. Use `read` to get `other_fields`."""
        return self.read().select(*self.COLUMNS)


def _with_forecast_date(df: DataFrame) -> DataFrame:
    return df.withColumn("forecast_date", to_utc_date(parse_iso_timestamp("timestamp")))
