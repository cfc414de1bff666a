"""Build a live pipeline and its monitor from a single TOML config file.

`examples/pipeline.toml` shows every setting. The file names the environment variables that hold
the services' secrets, never the secrets themselves.
"""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gustline.forecasting.models import LinearTrend, RemoteModel
from gustline.operators.sessions import LATE_AFTER_S
from gustline.schemas import POLL_INTERVAL_S, READINGS_PER_MESSAGE
from gustline.sources.clock import live_cycles
from gustline.sources.http_client import HttpClient, Send, send_with_urllib
from gustline.sources.mirrors import Mirror, Mirrors
from gustline.sources.station_lists import snapshot_stations, stream_listed_feeds
from gustline.sources.topics import KafkaTopics
from gustline.sources.weather_service import LiveWeatherService
from gustline.streaming.monitor import Monitor
from gustline.streaming.pipeline import Pipeline, PipelineConfig


@dataclass(frozen=True)
class DeploymentConfig:
    """Settings loaded from the TOML file. Unknown keys and missing required keys raise an error."""

    root: str
    station_lists: str
    weather_service: Mapping[str, Any]
    forecast_service: Mapping[str, Any] | None = None
    kafka: Mapping[str, Any] | None = None
    mirrors: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    live_tables: Sequence[str] = ()
    per_batch: bool = False
    batch_every: str = "1 minute"
    poll_interval_s: int = POLL_INTERVAL_S
    readings_per_message: int = READINGS_PER_MESSAGE
    late_after_s: int = LATE_AFTER_S
    send: Send = send_with_urllib

    @classmethod
    def from_file(cls, path: str, **overrides: Any) -> Self:
        with open(path, "rb") as file:
            return cls(**(tomllib.load(file) | overrides))

    def pipeline(self, spark: SparkSession) -> Pipeline:
        endpoint, client = self._service(**self.weather_service)
        forecast_config = self.forecast_service
        publish_log_path = f"{self.root}/published_batches"
        config = PipelineConfig(
            self.root,
            endpoint,
            LiveWeatherService(client),
            model=(
                RemoteModel(*self._service(**forecast_config))
                if forecast_config
                else LinearTrend()
            ),
            topics=(
                KafkaTopics(spark, log_path=publish_log_path, **self.kafka)
                if self.kafka
                else None
            ),
            readings_per_message=self.readings_per_message,
            mirrors=Mirrors(
                **{
                    store: _mirror(**settings)
                    for store, settings in self.mirrors.items()
                }
            ),
            live_tables=self.live_tables,
            per_batch=self.per_batch,
        )
        return Pipeline(snapshot_stations(spark, self.station_lists, self.root), config)

    def monitor(self, pipeline: Pipeline) -> Monitor:
        listed_feeds = stream_listed_feeds(
            pipeline.stations.sparkSession, self.station_lists
        )
        return Monitor(pipeline, listed_feeds, self.root, self.late_after_s)

    def start(self, spark: SparkSession) -> list[StreamingQuery]:
        """Start the scheduled polling, consumer, archive and monitor queries without blocking."""
        pipeline = self.pipeline(spark)
        cycles = live_cycles(pipeline.stations, self.poll_interval_s)
        queries = pipeline.start(cycles, self.batch_every, self.batch_every)
        return queries + self.monitor(pipeline).start(self.batch_every)

    def _service(
        self, endpoint: str, secret_variable: str | None = None, **options: Any
    ) -> tuple[str, HttpClient]:
        secret = os.environ[secret_variable] if secret_variable else None
        return endpoint, HttpClient(secret, send=self.send, **options)


def _mirror(
    options: Mapping[str, str] | None = None,
    secret_variables: Mapping[str, str] | None = None,
    **settings: Any,
) -> Mirror:
    secrets = {
        option: os.environ[env_var]
        for option, env_var in (secret_variables or {}).items()
    }
    return Mirror(options={**(options or {}), **secrets}, **settings)
