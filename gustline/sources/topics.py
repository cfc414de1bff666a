"""Feed topics backed by Kafka or a folder. Both use the `schemas.MESSAGE` envelope."""

import re
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline import schemas
from gustline.sources.files import Folder
from gustline.sources.tables import AppendLog, Batch

_MESSAGES_PER_TASK = 10_000


class Topics(Protocol):
    def read_messages(self, bounded: bool = True) -> DataFrame:
        """Stream the messages of all feeds, starting from the earliest retained message.

        If `bounded` is False, micro-batches have no size limit and include all available messages.
        """

    def publish_messages(self, messages: DataFrame, batch: Batch) -> None:
        """Publish each message to its `feed_id` topic, unless `batch` was already published."""


class FolderTopics:
    """Topics backed by a Parquet folder, for running without a broker. Publishing is idempotent.

    With no broker to assign them, `msg_offset` and `sent_at` keep the values set by the publisher.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = AppendLog(spark, path, schemas.MESSAGE)

    def read_messages(self, bounded: bool = True) -> DataFrame:
        return self.log.read_stream(bounded)

    def publish_messages(self, messages: DataFrame, batch: Batch) -> None:
        self.log.append(messages, batch)


class KafkaTopics:
    """One single-partition Kafka topic per feed, named `prefix` followed by the feed ID.

    Feed 0 uses the topic named just `prefix`, so a single feed can serve an existing consumer.
    Spark's Kafka connector must be on the classpath; `options` are passed through to it. Completed
    batches get a commit marker under `log_path` and are never resent. The connector delivers at
    least once, so a batch that is interrupted while publishing can produce duplicate messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        prefix: str,
        log_path: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._prefix = prefix
        self._finished = Folder(spark, log_path)
        self._pattern = f"^{re.escape(prefix)}([0-9]*)$"
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read_messages(self, bounded: bool = True) -> DataFrame:
        subscription = {
            "subscribePattern": self._pattern,
            "startingOffsets": "earliest",
            # Without this limit, one task would read the whole backlog of a high-volume feed.
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        options = subscription | self._options
        if not bounded:
            options.pop("maxOffsetsPerTrigger", None)
        return self.to_messages(
            self._spark.readStream.format("kafka").options(**options).load()
        )

    def publish_messages(self, messages: DataFrame, batch: Batch) -> None:
        commit_marker = f"{batch.writer}/{batch.number}"
        if not self._finished.exists(commit_marker):
            self.send(self.to_records(messages))
            self._finished.write_text(commit_marker, "")

    def send(self, records: DataFrame) -> None:
        """Write records to Kafka."""
        records.write.format("kafka").options(**self._options).save()

    def to_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message envelope schema."""
        feed_id = F.regexp_extract("topic", self._pattern, 1).try_cast("bigint")
        return records.select(
            F.coalesce(feed_id, F.lit(0)).alias("feed_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("sent_at"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to keyless Kafka records, with one task per topic to preserve order."""
        sorted_df = messages.repartition("feed_id").sortWithinPartitions(
            "feed_id", "msg_offset"
        )
        topic = F.concat_ws("", F.lit(self._prefix), F.nullif("feed_id", F.lit(0)))
        return sorted_df.select(topic.alias("topic"), F.col("msg_value").alias("value"))
