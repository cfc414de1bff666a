"""Interchangeable transports that fetch weather service responses for planned requests.

A transport takes requests with `station_id`, `dt` and `url`, and returns every request with
`status` and `body` added, both null if there was no response. If it also adds `called_at`,
`elapsed_ms` or `failure`, the poller logs those too.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.strict_json import is_json_object
from gustline.operators.skew import first_per_key
from gustline.sources.http_client import HttpClient


@dataclass(frozen=True)
class LiveWeatherService:
    """Calls the service over HTTP from the executors."""

    client: HttpClient

    def __call__(self, requests: DataFrame) -> DataFrame:
        return self.client.call(requests, F.col("url"))


@dataclass(frozen=True)
class RecordedWeatherService:
    """Replays logged responses. If a request was logged more than once, uses the first response."""

    responses: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        join_keys = ["station_id", "dt"]
        # Scan the log only for the time range that the requests cover.
        min_dt, max_dt = requests.select(F.min("dt"), F.max("dt")).first()
        logged = self.responses.filter(F.col("dt").between(min_dt, max_dt))
        logged = logged.select(*join_keys, "response_id", "status", "body")
        first_responses = first_per_key(logged, join_keys, ["response_id"]).drop(
            "response_id"
        )
        return requests.join(first_responses, join_keys, "left")

    def without_content(self) -> Self:
        """Return a copy with the same outcomes but valid bodies emptied, to reduce shuffle size."""
        return type(self)(
            self.responses.withColumn("body", F.when(is_json_object("body"), "{}"))
        )
