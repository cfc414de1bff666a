"""Parse logged forecast service replies into prediction rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.times import parse_epoch
from gustline.functions.wire import reply_items, reply_predictions
from gustline.operators.columns import with_parsed

# Sort columns that define the arrival order of predictions.
ITEM_ORDER = ["requested_at", "reply_id", "pos"]


def failure_reason() -> Column:
    """Classify a failed reply as `no_answer`, `http_error` or `bad_body`."""
    return (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != 200, "http_error")
        .otherwise("bad_body")
    )


def failed_replies(replies: DataFrame) -> DataFrame:
    """Return the deduplicated failed replies with their `reason`."""
    failed = replies.filter(reply_items("status", "body").isNull())
    return failed.distinct().withColumn("reason", failure_reason())


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse predictions into `items`, which is null on failure. Only failed replies keep `body`."""
    items = F.struct(reply_predictions("status", "body").alias("items"))
    parsed = with_parsed(replies, "parsed", items).select(
        *replies.columns, "parsed.items"
    )
    return parsed.withColumn("body", F.when(F.isnull("items"), F.col("body")))


def explode_items(replies: DataFrame, items: Column | str) -> DataFrame:
    """Explode to one row per item, tagged with the requested region rather than the item's own."""
    exploded = replies.select("*", F.posexplode(items).alias("pos", "item"))
    return exploded.select("reply_id", "pos", "requested_at", "region", "item.*")


def unpack_predictions(
    replies: DataFrame, with_other_fields: bool = False
) -> DataFrame:
    """Deduplicate successful replies and return one row per item."""
    parse = reply_predictions if with_other_fields else reply_items
    return explode_items(
        replies.filter(F.col("status") == 200).distinct(), parse("status", "body")
    )


def predictions_with_valid_time(replies: DataFrame, *columns: str) -> DataFrame:
    """Return items with a valid timestamp, with `dt` in epoch seconds, `temperature` and `columns`."""
    predictions = with_parsed(
        unpack_predictions(replies), "dt", parse_epoch("timestamp")
    )
    return predictions.select("region", "dt", *ITEM_ORDER, "temperature", *columns)


def usable_forecasts(replies: DataFrame, *columns: str) -> DataFrame:
    """Return items with a valid timestamp and a temperature, for comparison with observations."""
    return predictions_with_valid_time(replies, *columns).filter(
        F.col("temperature").isNotNull()
    )
