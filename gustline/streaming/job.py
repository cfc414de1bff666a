"""Base classes for streaming jobs, handling triggers and batch identifiers."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gustline.sources.tables import Batch


class StreamingJob(ABC):
    """A sink for one stream, which can run continuously or once."""

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for the stream."""

    def backlog_writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for a backlog, which may span several micro-batches."""
        return self.writer(stream)

    def conclude(self) -> None:
        """Finalize the results after the whole backlog is processed. A no-op by default."""

    def start(
        self, stream: DataFrame, checkpoint_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every `interval`, such as "15 minutes"; if None, run until caught up.

        The job stores its offsets in `checkpoint_path`, which no other job may share. With an
        interval, each batch is assumed to hold all available data, so the stream should not limit
        the batch size. Without one, the caller must call `conclude` after the query terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream) if interval else self.backlog_writer(stream)
        return (
            writer.option("checkpointLocation", str(checkpoint_path))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame, checkpoint_path: str) -> None:
        """Process all available data, blocking until done."""
        self.start(stream, checkpoint_path).awaitTermination()
        self.conclude()


class MicroBatchJob(StreamingJob):
    """A job that writes each micro-batch to one or more tables using `foreachBatch`."""

    @abstractmethod
    def process(self, df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. If interrupted, it is replayed with the same rows and `batch`."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return _for_each_batch(stream, self.process)


class BacklogJob(MicroBatchJob):
    """A job that stages each micro-batch and finalizes once the whole backlog is processed.

    Its result would otherwise depend on how the backlog is split into micro-batches.
    """

    @abstractmethod
    def take(self, df: DataFrame, batch: Batch) -> None:
        """Stage one micro-batch idempotently."""

    def process(self, df: DataFrame, batch: Batch) -> None:
        self.take(df, batch)
        self.conclude()

    def backlog_writer(self, stream: DataFrame) -> DataStreamWriter:
        return _for_each_batch(stream, self.take)


def _for_each_batch(
    stream: DataFrame, process: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    def process_batch(df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint location, but the query ID changes with it.
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process(df, Batch(query_id, batch_id))

    return stream.writeStream.foreachBatch(process_batch)
