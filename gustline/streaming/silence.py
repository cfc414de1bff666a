"""Processing-time inactivity alerts that fire even when all feeds stop and no rows arrive."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gustline.functions.times import HOUR_S, MICROS_PER_SECOND
from gustline.operators.sessions import LATE_AFTER_S
from gustline.sources.files import Folder
from gustline.streaming.job import StreamingJob

_EVENTS_SCHEMA = """
    feed_id bigint, event string, last_seen timestamp, deadline timestamp, raised_at timestamp"""
_STATE_SCHEMA = "last_seen bigint, deadline bigint, next_alert bigint"
_TIMESTAMP_COLUMNS = ("last_seen", "deadline", "raised_at")
_NEVER = -(2**63)


@dataclass(frozen=True)
class SilenceRule:
    """Inactivity threshold and reminder interval for silent-feed alerts.

    For a registered feed that has never sent a message, inactivity is measured from
    `expected_since`, which defaults to the time the job first sees the feed.
    """

    late_after_s: int = LATE_AFTER_S
    remind_every_s: int = 6 * HOUR_S
    expected_since: datetime | None = None

    def track(
        self, key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update one feed's state on new data or a timeout, and yield any resulting event.

        All times are epoch microseconds. Alerts fire only on timeout, so a feed whose backlog is
        still being read is not reported as silent.
        """
        now = state.getCurrentProcessingTimeMs() * 1_000
        grace_period = self.late_after_s * MICROS_PER_SECOND
        if state.exists:
            last_seen, deadline, next_alert = state.get
        else:
            since = (
                round(self.expected_since.timestamp() * MICROS_PER_SECOND)
                if self.expected_since
                else now
            )
            last_seen = _NEVER
            deadline = since + grace_period
            next_alert = since + grace_period

        event = None
        already_alerted = next_alert > deadline
        if state.hasTimedOut:
            event = "still_silent" if already_alerted else "silent"
            next_alert = max(now, deadline) + self.remind_every_s * MICROS_PER_SECOND
        else:
            latest_sent = max(int(pdf["sent"].max()) for pdf in pdf_iter)
            if latest_sent > last_seen:
                event = "resumed" if already_alerted else None
                # A send time in the future must not delay the next alert.
                last_seen = latest_sent
                deadline = min(latest_sent, now) + grace_period
                next_alert = deadline

        state.update((last_seen, deadline, next_alert))
        state.setTimeoutDuration(max(1, (next_alert - now) // 1_000))
        if event:
            row = (key[0], event, last_seen, deadline, now)
            yield pd.DataFrame([row], columns=["feed_id", "event", *_TIMESTAMP_COLUMNS])


class SilenceWatch(StreamingJob):
    """Logs `silent`, `still_silent` and `resumed` events as feeds stop, stay inactive and recover.

    Monitors the feeds in both the message stream and `station_stream`. Spark's state store holds
    three timestamps and one processing-time timeout per feed.
    """

    def __init__(
        self, station_stream: DataFrame, path: str, rule: SilenceRule = SilenceRule()
    ) -> None:
        self._spark = station_stream.sparkSession
        self._listed = station_stream.select("feed_id", F.lit(_NEVER).alias("sent"))
        self._folder = Folder(self._spark, path)
        self._rule = rule

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # After a restart, Spark runs no batch, so no timeout fires, until a source has new data.
        heartbeat = self._spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        empty_stream = heartbeat.load().where(F.lit(False)).select("value", "value")
        send_times = stream.select("feed_id", F.unix_micros("sent_at").alias("sent"))
        activity = send_times.union(self._listed)
        latest_activity = activity.mapInArrow(
            _latest_per_feed, "feed_id bigint, sent bigint"
        ).union(empty_stream)
        events = latest_activity.groupBy("feed_id").applyInPandasWithState(
            self._rule.track,
            _EVENTS_SCHEMA.replace("timestamp", "bigint"),
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
        timestamp_cols = {
            name: F.timestamp_micros(F.nullif(name, F.lit(_NEVER)))
            for name in _TIMESTAMP_COLUMNS
        }
        writer = events.withColumns(timestamp_cols).writeStream
        return writer.format("parquet").option("path", self._folder.path)

    def start(
        self,
        stream: DataFrame,
        checkpoint_path: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that runs until stopped. The trigger interval defaults to one minute."""
        return super().start(stream, checkpoint_path, trigger_interval or "1 minute")

    def catch_up(self, stream: DataFrame, checkpoint_path: str) -> None:
        """Process all available data, emit any alerts that are due, and stop."""
        writer = self.writer(stream).option("checkpointLocation", str(checkpoint_path))
        # `availableNow` never terminates while timeouts are pending, so trigger two batches: one to
        # read the data and one to fire the alerts.
        for _ in range(2):
            writer.trigger(once=True).start().awaitTermination()

    def read(self) -> DataFrame:
        self._folder.create()
        return self._spark.read.schema(_EVENTS_SCHEMA).parquet(self._folder.path)


def _latest_per_feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to the latest send time per feed before the shuffle.

    Spark does not allow a streaming aggregation before `applyInPandasWithState`.
    """
    for batch in batches:
        latest = (
            pa.table(batch)
            .group_by("feed_id", use_threads=False)
            .aggregate([("sent", "max")])
        )
        yield from latest.rename_columns({"sent_max": "sent"}).to_batches()
