"""Monitoring jobs for a running pipeline: message volume, late feeds and inactive feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gustline.operators.sessions import LATE_AFTER_S
from gustline.streaming.arrivals import ArrivalCounts, LateFeedAlerts
from gustline.streaming.job import StreamingJob
from gustline.streaming.pipeline import Pipeline
from gustline.streaming.silence import SilenceRule, SilenceWatch


class Monitor:
    """Maintains the monitoring tables under `root`, for dashboards and alerting."""

    def __init__(
        self,
        pipeline: Pipeline,
        expected_feeds: DataFrame,
        root: str,
        late_after_s: int = LATE_AFTER_S,
    ) -> None:
        """`expected_feeds` is a stream of the `feed_id`s that should be delivering messages."""
        self._pipeline = pipeline
        self._restart = f"{root}/restart"
        self.counts = ArrivalCounts(
            expected_feeds.sparkSession, f"{root}/arrival_counts"
        )
        self.delays = LateFeedAlerts(
            pipeline.stations, f"{root}/delay_alerts", late_after_s
        )
        self.silences = SilenceWatch(
            expected_feeds, f"{root}/silence_events", SilenceRule(late_after_s)
        )

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the three monitoring jobs and return their running queries."""
        return [
            job.start(stream, checkpoint, interval)
            for job, stream, checkpoint in self._jobs()
        ]

    def catch_up(self) -> None:
        """Update the tables with everything archived so far, blocking until done."""
        for job, stream, checkpoint in self._jobs():
            job.catch_up(stream, checkpoint)

    def _jobs(self) -> list[tuple[StreamingJob, DataFrame, str]]:
        archiver = self._pipeline.archiver
        topics = self._pipeline.topics
        return [
            (
                self.counts,
                archiver.stream_arrivals(),
                f"{self._restart}/arrival_counts",
            ),
            (self.delays, archiver.stream_arrivals(), f"{self._restart}/delay_alerts"),
            (self.silences, topics.read_messages(), f"{self._restart}/silence_events"),
        ]
