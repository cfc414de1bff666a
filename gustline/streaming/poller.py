"""Producer that converts a stream of polling cycles into topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators import polling
from gustline.schemas import READINGS_PER_MESSAGE
from gustline.session import cached
from gustline.sources.tables import AppendLog, Batch
from gustline.sources.topics import Topics
from gustline.streaming.job import MicroBatchJob

_RESPONSES_SCHEMA = """
    feed_id bigint, cycle_id bigint, started_at timestamp, station_id bigint, name string,
    slot int, dt bigint, called_at timestamp, elapsed_ms int, status int, body string,
    failure string, outcome string"""
_DROPPED_CYCLES_SCHEMA = """
    cycle_id bigint, feed_id bigint, n_stations bigint, n_failed_calls bigint, n_readings bigint,
    verdict string, first_failed_station bigint"""


class Poller(MicroBatchJob):
    """Fetches readings for every station and publishes one message per complete cycle.

    The `answers` and `dropped_cycles` logs are stored under `log_path`. API responses are persisted
    first, so a restart reuses the same responses instead of paying for the calls again. Dropped
    cycles are written last and act as the batch's commit marker, which prevents republishing.
    """

    def __init__(
        self,
        stations: DataFrame,
        endpoint: str,
        transport: polling.Transport,
        topics: Topics,
        log_path: str,
        expected: int = READINGS_PER_MESSAGE,
    ) -> None:
        self._stations = stations
        self._endpoint = endpoint
        self._transport = transport
        self._topics = topics
        self._expected = expected
        spark = stations.sparkSession
        self.answers = AppendLog(spark, f"{log_path}/answers", _RESPONSES_SCHEMA)
        self.dropped_cycles = AppendLog(
            spark, f"{log_path}/dropped_cycles", _DROPPED_CYCLES_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.dropped_cycles.has(batch):
            return
        if not self.answers.has(batch):
            requests = polling.plan_requests(self._stations, batch_df, self._endpoint)
            self.answers.append(
                polling.fetch_readings(requests, self._transport), batch
            )
        responses = self.answers.read(batch)
        with cached(
            polling.validate_cycles(batch_df, responses, self._expected)
        ) as validation:
            complete = polling.keep_successful_pairs(
                polling.keep_complete_cycles(responses, validation)
            )
            messages = polling.build_cycle_messages(polling.tag_readings(complete))
            self._topics.publish_messages(messages, batch)
            self.dropped_cycles.append(
                validation.filter(F.col("verdict") != "published"), batch
            )
