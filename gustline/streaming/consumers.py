"""Consumers that write observations, forecasts and the raw archive to their stores."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gustline.forecasting.models import (
    OUTCOME_SCHEMA,
    ForecastModel,
    LinearTrend,
    get_failed_forecasts,
)
from gustline.functions.times import to_utc_date
from gustline.functions.wire import decode_message
from gustline.operators.decoding import MESSAGE_ORDER, decode_readings, to_stored_form
from gustline.operators.observations import filter_valid_keys
from gustline.operators.replies import (
    ITEM_ORDER,
    explode_items,
    failure_reason,
    parse_replies,
)
from gustline.operators.skew import last_per_key, lookup_join, rebalance_small_scan
from gustline.operators.upsert import rank_by
from gustline.schemas import INPUT_TABLES
from gustline.session import cached, file_stream
from gustline.sources.changes import ChangeTable, MergeSpec
from gustline.sources.files import Folder
from gustline.sources.mirrors import Mirror
from gustline.sources.stores import PredictionStore, WeatherStore
from gustline.sources.tables import AppendLog, Batch, VersionedTable
from gustline.streaming.job import BacklogJob, MicroBatchJob, StreamingJob

_MESSAGE_ID_SCHEMA = "feed_id bigint, msg_offset bigint, sent_at timestamp"
_POINTS_SCHEMA = f"{_MESSAGE_ID_SCHEMA}, region string, dt bigint, temp double, lat double, lon double"


class WeatherConsumer(MicroBatchJob):
    """Appends every reading in a message stream to the weather store, even if invalid or late."""

    def __init__(self, weather: WeatherStore) -> None:
        self.weather = weather

    def process(self, df: DataFrame, batch: Batch) -> None:
        readings = decode_readings(rebalance_small_scan(df))
        self.weather.append_observations(to_stored_form(readings), batch)


class ForecastConsumer(BacklogJob):
    """Stores the readings, then forecasts each region from them and upserts the predictions.

    A series is a region's readings in one message. With `per_batch`, it covers the region's
    readings in a feed's entire backlog, even across micro-batches, which reduces calls to an
    expensive model. Every model result is written to the log at `log_path` before it is applied, so
    failures are recorded there and a restart does not rerun the model.
    """

    def __init__(
        self,
        spark: SparkSession,
        weather: WeatherStore,
        predictions: PredictionStore,
        log_path: str,
        model: ForecastModel = LinearTrend(),
        per_batch: bool = False,
    ) -> None:
        self.weather = weather
        self.predictions = predictions
        self.outcomes = AppendLog(
            spark, log_path, f"{_MESSAGE_ID_SCHEMA}, region string, {OUTCOME_SCHEMA}"
        )
        self._waiting = VersionedTable(spark, f"{log_path}/_waiting", _POINTS_SCHEMA)
        self._name = f"backlog-{uuid.uuid5(uuid.NAMESPACE_URL, str(log_path)).hex}"
        self._model = model
        self._per_batch = per_batch

    def take(self, df: DataFrame, batch: Batch) -> None:
        WeatherConsumer(self.weather).process(df, batch)
        points = filter_valid_keys(
            self.weather.read(batch).filter(F.col("temp").isNotNull())
        )
        if self._per_batch:
            # If the job stopped after logging the model's results, don't resend those points.
            if self.outcomes.has(self._backlog()):
                self.conclude()
            self._waiting.append(points, batch)
        else:
            if not self.outcomes.has(batch):
                self.outcomes.append(
                    self._model(points, [*MESSAGE_ORDER, "region"]), batch
                )
            self.predictions.upsert_predictions(self._logged_predictions(batch), batch)

    def conclude(self) -> None:
        if not self._waiting.dates():
            return
        backlog_batch = self._backlog()
        points = self._waiting.read()
        if not self.outcomes.has(backlog_batch):
            last_messages = last_per_key(
                points.select(*MESSAGE_ORDER), ["feed_id"], MESSAGE_ORDER
            )
            outcomes = self._model(points, ["feed_id", "region"])
            self.outcomes.append(
                lookup_join(outcomes, last_messages, ["feed_id"]), backlog_batch
            )
        self.predictions.upsert_predictions(
            self._logged_predictions(backlog_batch), backlog_batch
        )
        self._waiting.clear()

    def failures(self) -> DataFrame:
        """Return the series on which the model failed, each with its `error`."""
        return get_failed_forecasts(self.outcomes.read())

    def _backlog(self) -> Batch:
        return Batch(self._name, self._waiting.version())

    def _logged_predictions(self, batch: Batch) -> DataFrame:
        outcomes = self.outcomes.read(batch)
        items = outcomes.select("*", F.posexplode("predictions").alias("pos", "item"))
        return items.select(
            "region", "item.*", rank_by(*MESSAGE_ORDER, "pos").alias("rank")
        )


class ReplyConsumer(MicroBatchJob):
    """Upserts predictions from a stream of logged replies, and records failures in `failed`."""

    def __init__(
        self, spark: SparkSession, predictions: PredictionStore, failed_path: str
    ) -> None:
        self.predictions = predictions
        schema = f"{INPUT_TABLES['forecast_replies']}, reason string, request_date date"
        dedup_spec = MergeSpec.distinct(*StructType.fromDDL(schema).names)
        self.failed = ChangeTable(
            spark, failed_path, schema, dedup_spec, "request_date"
        )

    def process(self, df: DataFrame, batch: Batch) -> None:
        failure_cols = {
            "reason": failure_reason(),
            "request_date": to_utc_date("requested_at"),
        }
        with cached(parse_replies(rebalance_small_scan(df))) as replies:
            self.failed.add(
                replies.filter(F.isnull("items")).withColumns(failure_cols), batch
            )
            items = explode_items(replies, "items").withColumn(
                "rank", rank_by(*ITEM_ORDER)
            )
            self.predictions.upsert_predictions(items, batch)


def to_archive_entries(messages: DataFrame) -> DataFrame:
    """Return each message as unparsed text, with its size in bytes and ingestion timestamp."""
    return messages.select(
        "feed_id",
        "msg_offset",
        "sent_at",
        F.length("msg_value").cast("bigint").alias("n_bytes"),
        decode_message("msg_value").alias("message"),
        F.current_timestamp().alias("arrived_at"),
    )


class ArchiveShipper(MicroBatchJob):
    """Sends every message, in the archive format, to a mirror such as a search index."""

    def __init__(self, mirror: Mirror) -> None:
        self._mirror = mirror

    def process(self, df: DataFrame, batch: Batch) -> None:
        self._mirror.send(to_archive_entries(df), ["feed_id", "msg_offset"])


class Archiver(StreamingJob):
    """Writes every message as unparsed text to Spark's file sink, partitioned by arrival date."""

    _SCHEMA = f"{_MESSAGE_ID_SCHEMA}, n_bytes bigint, message string, arrived_at timestamp, log_date date"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        entries = to_archive_entries(stream).withColumn(
            "log_date", to_utc_date("arrived_at")
        )
        writer = entries.writeStream.partitionBy("log_date")
        return writer.format("parquet").option("path", self._folder.path)

    def read(self) -> DataFrame:
        self._folder.create()
        return self._spark.read.schema(self._SCHEMA).parquet(self._folder.path)

    def stream_arrivals(self) -> DataFrame:
        """Stream the archive without message text, for the `gustline.streaming.arrivals` jobs."""
        self._folder.create()
        archive = file_stream(self._spark, self._SCHEMA).parquet(self._folder.path)
        return archive.drop("n_bytes", "message", "log_date")
