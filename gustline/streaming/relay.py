"""Merge the per-feed topics into a single ordered topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline import schemas
from gustline.operators.ordered import Ordered, running_aggregate
from gustline.operators.skew import lookup_join
from gustline.sources.changes import ChangeTable, MergeSpec
from gustline.sources.tables import AppendLog, Batch, VersionedTable
from gustline.streaming.job import BacklogJob

_SOURCE_KEY = ["feed_id", "msg_offset"]
_OFFSETS_PER_BLOCK = 4_096
_PROGRESS_SCHEMA = "feed_id bigint, due_at timestamp, topic_offset bigint"
_RELAYED_SCHEMA = """
    topic string, topic_offset bigint, feed_id bigint, msg_offset bigint, due_at timestamp,
    msg_key binary, msg_value binary"""


class TopicRelay(BacklogJob):
    """Appends each message exactly once to the `topic` directory, with no key and the same payload.

    A message's `due_at` is the running maximum of its feed's send times, which preserves per-feed
    order even if the feed's clock moves backwards. Pending messages get contiguous offsets, ordered
    by `due_at`, feed and source offset. Once assigned, a `topic_offset` never changes.
    """

    def __init__(self, spark: SparkSession, root: str, topic: str) -> None:
        path = f"{root}/{topic}"
        self.log = AppendLog(spark, path, _RELAYED_SCHEMA)
        self._topic = topic
        self._waiting = VersionedTable(spark, f"{path}/_waiting", schemas.MESSAGE)
        merge_spec = MergeSpec(
            ["feed_id"], {name: f"max({name})" for name in ("due_at", "topic_offset")}
        )
        self._progress = ChangeTable(
            spark, f"{path}/_progress", _PROGRESS_SCHEMA, merge_spec
        )

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        # If the job stopped right after an append, finish that commit to avoid relaying duplicates.
        if self.log.has(self._backlog()):
            self.conclude()
        self._waiting.append(batch_df.drop("msg_key"), batch)

    def conclude(self) -> None:
        if not self._waiting.dates():
            return
        backlog = self._backlog()
        if not self.log.has(backlog):
            self.log.append(self._numbered(self._waiting.read()), backlog)
        self._progress.add(self.log.read(backlog), backlog)
        self._waiting.clear()

    def _backlog(self) -> Batch:
        return Batch("relay", self._waiting.version())

    def _numbered(self, messages: DataFrame) -> DataFrame:
        """Assign topic offsets by sorting only metadata. Payloads shuffle once, in the final join."""
        progress = self._progress.read()
        (next_offset,) = progress.select(
            F.coalesce(F.max("topic_offset") + 1, F.lit(0))
        ).first()
        metadata = messages.select(*_SOURCE_KEY, "sent_at")
        ordered_by_feed = Ordered.in_blocks(
            metadata, ["feed_id"], "msg_offset", _OFFSETS_PER_BLOCK
        )
        with_running_max = ordered_by_feed.running(
            reached=running_aggregate(F.max, "sent_at")
        )
        due_at = F.greatest("reached", "due_at").alias("due_at")
        sort_keys = lookup_join(with_running_max, progress, ["feed_id"]).select(
            *_SOURCE_KEY, due_at
        )
        ranked = Ordered.by_range(sort_keys, [], ["due_at", *_SOURCE_KEY]).numbered(
            "place"
        )
        topic_cols = {
            "topic": F.lit(self._topic),
            "topic_offset": next_offset + F.col("place") - 1,
        }
        return (
            messages.join(ranked, _SOURCE_KEY)
            .withColumns(topic_cols)
            .sortWithinPartitions("place")
        )
