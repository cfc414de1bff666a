"""An HTTP client that sends one request per row from the executors."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Takes a URL, a JSON payload or None, and a timeout in seconds; returns status and body.
Send = Callable[[str, str | None, float], tuple[int, str]]

_RESPONSE_TYPE = pa.struct(
    {
        "status": pa.int32(),
        "body": pa.string(),
        "failure": pa.string(),
        "called_at": pa.int64(),
        "elapsed_ms": pa.int32(),
    }
)


def send_with_urllib(
    url: str, payload: str | None, timeout_s: float
) -> tuple[int, str]:
    """Send a GET request and return its status and body. HTTP error statuses do not raise."""
    request = urllib.request.Request(url, method="GET")
    if payload is not None:
        request.data = payload.encode()
        request.add_header("Content-Type", "application/json")
    try:
        response = urllib.request.urlopen(request, timeout=timeout_s)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpClient:
    """Calls a service with at most `tasks * threads` concurrent requests.

    `secret` is appended to each URL as the `secret_parameter` query parameter at request time, so
    it never appears in query plans or tables. It is also redacted from responses that echo it.
    """

    secret: str | None = field(default=None, repr=False)
    secret_parameter: str = "appid"
    timeout_s: float = 10.0
    tasks: int | None = None
    threads: int = 8
    send: Send = send_with_urllib

    def call(
        self, df: DataFrame, url: Column, payload: Column | None = None
    ) -> DataFrame:
        """Send a request per row, adding `status`, `body`, `failure`, `called_at` and `elapsed_ms`.

        No request is sent for a null `url`. If a request raises, `status` is null and `failure` is
        the exception's class name. Spark resends the requests each time the result is evaluated,
        so write it to storage before reusing it.
        """

        @F.arrow_udf(from_arrow_type(_RESPONSE_TYPE))
        def call_service(urls: pa.Array, payloads: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(self.threads) as pool:
                responses = pool.map(
                    self._answer, urls.to_pylist(), payloads.to_pylist()
                )
                return pa.array(list(responses), _RESPONSE_TYPE)

        if payload is None:
            payload = F.lit(None).cast("string")
        response = call_service.asNondeterministic()(url, payload)
        n_partitions = self.tasks or df.sparkSession.sparkContext.defaultParallelism
        with_response = df.repartition(n_partitions).withColumn("_answer", response)
        flattened = with_response.select(*df.columns, "_answer.*")
        return flattened.withColumn("called_at", F.timestamp_micros("called_at"))

    def _answer(self, url: str | None, payload: str | None) -> tuple:
        if url is None:
            return None, None, "NotSent", None, None
        called_at_us = time.time_ns() // 1_000
        start_time = time.monotonic()
        try:
            status, body = self.send(self._signed(url), payload, self.timeout_s)
        except Exception as error:
            # The exception message may include the URL and its secret, so record only the type.
            return None, None, type(error).__name__, called_at_us, None
        elapsed_ms = round((time.monotonic() - start_time) * 1_000)
        return status, self._redacted(body), None, called_at_us, elapsed_ms

    def _signed(self, url: str) -> str:
        if not self.secret:
            return url
        parameter = urllib.parse.urlencode({self.secret_parameter: self.secret})
        return url + ("&" if "?" in url else "?") + parameter

    def _redacted(self, body: str | None) -> str | None:
        if not (self.secret and body):
            return body
        return body.replace(self.secret, "***").replace(
            urllib.parse.quote_plus(self.secret), "***"
        )
