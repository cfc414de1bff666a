"""The end-to-end pipeline from station lists to the three stores, built from one configuration."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.forecasting.models import ForecastModel, LinearTrend
from gustline.functions.times import parse_timestamp
from gustline.functions.wire import parse_message
from gustline.operators.polling import Transport
from gustline.schemas import POLL_INTERVAL_S, READINGS_PER_MESSAGE, STORED_FIELDS
from gustline.sources.clock import cycles_between
from gustline.sources.mirrors import Mirrors
from gustline.sources.stores import PredictionStore, WeatherStore
from gustline.sources.tables import Batch
from gustline.sources.topics import FolderTopics, Topics
from gustline.streaming.consumers import Archiver, ArchiveShipper, ForecastConsumer
from gustline.streaming.live_tables import create_live_table_job
from gustline.streaming.poller import Poller


@dataclass(frozen=True)
class PipelineConfig:
    """Pipeline settings. Stores, logs, checkpoints and, by default, topics are kept under `root`.

    `live_tables` lists extra tables to build from the topics: see `gustline.streaming.live_tables`.
    With `per_batch`, the model receives a region's readings from a feed's entire backlog at once.
    """

    root: str
    endpoint: str
    transport: Transport
    model: ForecastModel = LinearTrend()
    topics: Topics | None = None
    readings_per_message: int = READINGS_PER_MESSAGE
    mirrors: Mirrors = Mirrors()
    live_tables: Sequence[str] = ()
    per_batch: bool = False


class Pipeline:
    """Runs the poller, consumer and archiver, which share only topics and restart independently."""

    def __init__(self, stations: DataFrame, config: PipelineConfig) -> None:
        spark, root = stations.sparkSession, config.root
        self._restart = f"{root}/restart"
        self.stations = stations
        self.topics = config.topics or FolderTopics(spark, f"{root}/topics")
        self.weather = WeatherStore(spark, f"{root}/weather", config.mirrors.weather)
        self.predictions = PredictionStore(
            spark, f"{root}/predictions", config.mirrors.predictions
        )
        self.poller = Poller(
            stations,
            config.endpoint,
            config.transport,
            self.topics,
            log_path=root,
            expected=config.readings_per_message,
        )
        stores = self.weather, self.predictions
        self.consumer = ForecastConsumer(
            spark, *stores, f"{root}/forecast_log", config.model, config.per_batch
        )
        self.archiver = Archiver(spark, f"{root}/archive")
        self._readers = {"consumer": self.consumer, "archiver": self.archiver}
        self._readers |= {
            name: create_live_table_job(spark, root, name)
            for name in config.live_tables
        }
        if config.mirrors.archive:
            self._readers["archive_shipper"] = ArchiveShipper(config.mirrors.archive)

    def start(
        self,
        cycles: DataFrame,
        poll_interval: str = "15 minutes",
        read_interval: str = "1 minute",
    ) -> list[StreamingQuery]:
        """Start all stages and return their queries, once the readers have drained any backlog."""
        poller_query = self.poller.start(
            cycles, f"{self._restart}/poller", poll_interval
        )
        try:
            self.drain_topics()
        except BaseException:
            poller_query.stop()
            raise
        return [poller_query, *self._start_readers(read_interval)]

    def catch_up(self, cycles: DataFrame) -> None:
        """Process the available poll cycles through all stages, blocking until done."""
        self.poller.catch_up(cycles, f"{self._restart}/poller")
        self.drain_topics()

    def backfill(
        self, start: datetime, end: datetime, interval_s: int = POLL_INTERVAL_S
    ) -> None:
        """Poll and publish the cycles of a past time range. Idempotent for the same range."""
        batch = Batch(f"backfill-{start.timestamp():.0f}-{end.timestamp():.0f}", 0)
        self.poller.process(
            cycles_between(self.stations, start, end, interval_s), batch
        )

    def drain_topics(self) -> None:
        """Run all topic readers concurrently until they have consumed every published message."""
        queries = self._start_readers(None)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            # If one reader fails, stop the others so they don't keep writing in the background.
            for query in queries:
                query.stop()
        for job in self._readers.values():
            job.conclude()

    def region_account(self) -> DataFrame:
        """Summarize the archive, the weather store and the prediction store by region."""
        field = STORED_FIELDS["region"]
        regions = F.array_distinct(parse_message("message", [field])[field.name])
        archived = self.archiver.read().select(
            F.explode(regions).alias("region"), "msg_offset"
        )
        observed_at = parse_timestamp("timestamp").alias("at")
        observed = self.weather.read().select("region", "pos", "temp", observed_at)
        predicted = self.predictions.read().select("region", "timestamp")
        return (
            archived.unionByName(observed, allowMissingColumns=True)
            .unionByName(predicted, allowMissingColumns=True)
            .groupBy("region")
            .agg(
                F.count("msg_offset").alias("n_messages"),
                F.count("pos").alias("n_observations"),
                F.min("at").alias("first_at"),
                F.max("at").alias("last_at"),
                F.avg("temp").alias("mean_temp"),
                F.count("timestamp").alias("n_predictions"),
            )
        )

    def _start_readers(self, interval: str | None) -> list[StreamingQuery]:
        return [
            job.start(
                self.topics.read_messages(not interval),
                f"{self._restart}/{name}",
                interval,
            )
            for name, job in self._readers.items()
        ]
