"""Snapshot a live pipeline's stores and logs as input tables that any plan can run against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.operators.decoding import MESSAGE_ORDER, READING_ORDER
from gustline.schemas import INPUT_TABLES
from gustline.streaming.pipeline import Pipeline


def write_snapshot(pipeline: Pipeline, data_dir: str) -> None:
    """Write all input tables to `data_dir`, failing if a table already exists.

    The pipeline may keep running. All stores are opened before writing, so the snapshot is
    approximately point-in-time.
    """
    for name, df in build_snapshot_tables(pipeline).items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def build_snapshot_tables(pipeline: Pipeline) -> dict[str, DataFrame]:
    """Return the input tables by name, with newly generated ids that increase in event order.

    A station's id is its position in its station list, so calls made before a list was reordered
    have ids that now refer to other stations.
    """
    responses = pipeline.poller.answers.read()
    archive = pipeline.archiver.read()
    cycles = responses.select("feed_id", "cycle_id", "started_at").distinct()
    calls = responses.withColumn("called_at", F.coalesce("called_at", "started_at"))
    replies = _outcomes_to_replies(pipeline.consumer.outcomes.read())
    predictions = pipeline.predictions.predictions()
    tables = {
        "stations": pipeline.stations,
        "poll_cycles": _numbered(
            cycles, "cycle_id", "started_at", "feed_id", "cycle_id"
        ),
        "api_responses": _numbered(
            calls, "response_id", "called_at", "cycle_id", "station_id", "slot"
        ),
        "topic_messages": archive.withColumn(
            "msg_value", F.col("message").cast("binary")
        ),
        "archive_log": _numbered(archive, "log_id", "arrived_at", *MESSAGE_ORDER),
        "weather_history": _numbered(
            pipeline.weather.read(), "doc_id", *READING_ORDER, "doc_id"
        ),
        "forecast_replies": _numbered(replies, "reply_id", *MESSAGE_ORDER, "region"),
        "stored_predictions": _numbered(
            predictions, "prediction_id", "prediction_id", "timestamp", "region"
        ),
    }
    return {
        name: df.to(StructType.fromDDL(INPUT_TABLES[name]))
        for name, df in tables.items()
    }


def _outcomes_to_replies(outcomes: DataFrame) -> DataFrame:
    """Convert model outcomes to forecast service replies. Failures have a null status."""
    succeeded = F.col("error").isNull()
    body = F.when(succeeded, F.to_json(F.struct("predictions"))).otherwise(
        F.col("error")
    )
    return outcomes.withColumns(
        {
            "requested_at": F.col("sent_at"),
            "status": F.when(succeeded, 200),
            "body": body,
        }
    )


def _numbered(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Add unique ids that increase with `order_by`, allowing gaps to avoid a single partition."""
    return df.orderBy(*order_by).withColumn(id_column, F.monotonically_increasing_id())
