"""Decode topic messages into observations. No step shuffles, so all of them support streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions import wire
from gustline.functions.times import format_epoch
from gustline.schemas import STORED_FIELDS, WireField

# Sort keys that define the arrival order of messages and their readings across all feeds.
MESSAGE_ORDER = ["sent_at", "feed_id", "msg_offset"]
READING_ORDER = [*MESSAGE_ORDER, "pos"]

# Maps each observation timestamp column to its epoch-seconds source column in a reading.
TIME_COLUMNS = {"timestamp": "dt", "sunrise": "sunrise", "sunset": "sunset"}


def explode_readings(messages: DataFrame, fields: Sequence[WireField]) -> DataFrame:
    """Return one row per `reading` with its `pos`, dropping empty and malformed messages."""
    readings = wire.parse_message(wire.decode_message("msg_value"), fields)
    return messages.select(
        *MESSAGE_ORDER, F.posexplode(readings).alias("pos", "reading")
    )


def project_observations(readings: DataFrame, fields: Sequence[WireField]) -> DataFrame:
    """Flatten the `reading` struct into the stored columns, casting epoch seconds to bigint."""
    reading = F.col("reading")
    values = (
        reading[field.name]
        .cast("bigint" if field.column in TIME_COLUMNS.values() else field.type)
        .alias(field.column)
        for field in fields
    )
    return readings.select("*", *values).drop("reading")


def decode_readings(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode messages into readings with `READING_ORDER` and `columns` (all twenty by default).

    Spark can't prune fields inside `from_json` here, so passing `columns` reduces parsing work.
    """
    fields = [STORED_FIELDS[column] for column in columns or STORED_FIELDS]
    return project_observations(explode_readings(messages, fields), fields)


def decode_keyed_readings(messages: DataFrame, *columns: str) -> DataFrame:
    """Like `decode_readings`, but keep only readings with a non-null `region` and `dt`."""
    readings = decode_readings(messages, *dict.fromkeys(["region", "dt", *columns]))
    return readings.dropna(subset=["region", "dt"])


def epochs_to_timestamps(readings: DataFrame) -> DataFrame:
    """Convert the three epoch columns to timestamps, replacing `dt` with `timestamp`."""
    timestamps = {
        name: F.timestamp_seconds(epoch) for name, epoch in TIME_COLUMNS.items()
    }
    return readings.withColumns(timestamps).drop("dt")


def format_timestamps(observations: DataFrame) -> DataFrame:
    """Format the three timestamp columns as the UTC strings used by the weather store."""
    return observations.withColumns(
        {name: format_epoch(F.unix_seconds(name)) for name in TIME_COLUMNS}
    )


def to_stored_form(readings: DataFrame) -> DataFrame:
    """Convert readings with all twenty columns to weather store rows."""
    return format_timestamps(epochs_to_timestamps(readings))
