"""Live tables derived from a stream of archive arrivals, which may be out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.numeric import floor_to
from gustline.functions.times import QUARTER_HOUR_S, epoch_to_date, to_utc_date
from gustline.operators import sessions
from gustline.operators.sessions import LATE_AFTER_S
from gustline.session import cached
from gustline.sources.changes import ChangeTable, MergeSpec
from gustline.sources.tables import NULL_DATE_PARTITION, Batch, VersionedTable
from gustline.streaming.job import MicroBatchJob

_FEEDS_SEEN_SCHEMA = "start_s bigint, feed_id bigint, log_date date"
_COUNTS_SCHEMA = """
    window_start timestamp, window_end timestamp, n_arrivals bigint, n_feeds bigint,
    log_date date"""
_SESSIONS_SCHEMA = """
    feed_id bigint, started_at timestamp, ended_at timestamp, n_arrivals bigint,
    min_offset bigint, max_offset bigint, resumed_at timestamp, resumed_date date"""
_ALERTS_SCHEMA = """
    feed_id bigint, last_seen timestamp, deadline timestamp, resumed_at timestamp,
    resumed_date date"""


class ArrivalCounts(MicroBatchJob):
    """Maintains the arrival count and the exact distinct feed count per tumbling window."""

    def __init__(
        self, spark: SparkSession, path: str, window_s: int = QUARTER_HOUR_S
    ) -> None:
        sum_exprs = {name: f"sum({name})" for name in ("n_arrivals", "n_feeds")}
        sum_spec = MergeSpec(["log_date", "window_start", "window_end"], sum_exprs)
        self.table = ChangeTable(spark, path, _COUNTS_SCHEMA, sum_spec, "log_date")
        dedup_spec = MergeSpec.distinct("log_date", "start_s", "feed_id")
        self._seen = ChangeTable(
            spark, f"{path}/_feeds_seen", _FEEDS_SEEN_SCHEMA, dedup_spec, "log_date"
        )
        self._window_s = window_s

    def process(self, df: DataFrame, batch: Batch) -> None:
        window_start = floor_to(F.unix_seconds("arrived_at"), self._window_s).alias(
            "start_s"
        )
        counts = df.groupBy(window_start, "feed_id").agg(
            F.count("*").alias("n_arrivals")
        )
        with cached(
            counts.withColumn("log_date", epoch_to_date("start_s"))
        ) as per_feed:
            seen = self._seen.logged_around(per_feed, "start_s").withColumn(
                "n_feeds", F.lit(0)
            )
            flagged = per_feed.join(seen, list(self._seen.fold.key), "left").fillna(
                {"n_feeds": 1}
            )
            window_bounds = {
                "window_start": F.timestamp_seconds("start_s"),
                "window_end": F.timestamp_seconds(F.col("start_s") + self._window_s),
            }
            # Record the seen feeds last, so a replayed batch flags the same feeds as new.
            self.table.add(flagged.withColumns(window_bounds), batch)
            self._seen.add_folded(flagged.filter(F.col("n_feeds") == 1), batch)


class FeedSessions(MicroBatchJob):
    """Maintains each feed's sessions of on-time delivery. A late row can merge two sessions.

    Each session is partitioned by the next session's start date, which is null for a feed's latest
    session. An arrival cannot affect partitions before its own date, so those are not read.
    """

    def __init__(
        self, spark: SparkSession, path: str, late_after_s: int = LATE_AFTER_S
    ) -> None:
        self.table = VersionedTable(spark, path, _SESSIONS_SCHEMA, "resumed_date")
        self._late_after_s = late_after_s

    def process(self, df: DataFrame, batch: Batch) -> None:
        self.add(df, batch)

    def add(self, arrivals: DataFrame, batch: Batch) -> str:
        """Merge in `arrivals`, and return the earliest date partition that may have changed."""
        since = (
            arrivals.select(to_utc_date(F.min("arrived_at")).cast("string")).first()[0]
            or NULL_DATE_PARTITION
        )
        dates = self.table.dates(since)
        spans = sessions.arrival_spans(arrivals)
        existing = self.table.read(dates).select(*spans.columns)
        merged = sessions.merge_sessions(existing.union(spans), self._late_after_s)
        self.table.replace(_with_resumed_date(merged), dates, batch)
        return since


class LateFeedAlerts(MicroBatchJob):
    """Maintains one alert per missed deadline, and one per listed feed that has never delivered.

    Deadlines are checked against the latest arrival across all feeds, so an inactive feed is
    detected as soon as another one delivers. An alert's key (`feed_id`, `last_seen`) is stable, and
    the alert is retracted if a late row invalidates it. To detect an outage of all feeds, see
    `SilenceWatch`.
    """

    def __init__(
        self, stations: DataFrame, path: str, late_after_s: int = LATE_AFTER_S
    ) -> None:
        spark = stations.sparkSession
        self.table = VersionedTable(spark, path, _ALERTS_SCHEMA, "resumed_date")
        self._sessions = FeedSessions(spark, f"{path}/_sessions", late_after_s)
        self._listed_feeds = stations.select("feed_id").distinct()
        self._late_after_s = late_after_s

    def process(self, df: DataFrame, batch: Batch) -> None:
        since = self._sessions.add(df, batch)
        history = self._sessions.table
        changed = history.read(history.dates(since))
        latest = history.read({NULL_DATE_PARTITION})
        as_of = sessions.latest(latest, "ended_at")
        delay_alerts = sessions.delay_alerts(changed, as_of, self._late_after_s)
        missing_feeds = self._listed_feeds.join(latest, "feed_id", "left_anti")
        alerts = delay_alerts.unionByName(missing_feeds, allowMissingColumns=True)
        self.table.replace(_with_resumed_date(alerts), self.table.dates(since), batch)


def _with_resumed_date(df: DataFrame) -> DataFrame:
    return df.withColumn("resumed_date", to_utc_date("resumed_at"))
