"""Finalized hourly aggregates, for append-only consumers that cannot handle updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.numeric import floor_div
from gustline.functions.times import HOUR_S, MINUTE_S, epoch_to_date
from gustline.operators.decoding import decode_keyed_readings
from gustline.operators.observations import is_plausible
from gustline.session import cached
from gustline.sources.changes import ChangeTable, MergeSpec
from gustline.sources.tables import AppendLog, Batch
from gustline.streaming.job import BacklogJob

CLOSE_AFTER_S = 2 * HOUR_S

_CLOCK_SKEW_TOLERANCE_S = 5 * MINUTE_S
_MEASURES_SCHEMA = (
    "min_temp double, max_temp double, closing_temp double, max_gust double"
)
_OPEN_HOURS_SCHEMA = f"region string, hour bigint, last_dt bigint, {_MEASURES_SCHEMA}"
_CLOSED_HOURS_SCHEMA = (
    f"region string, hour_start timestamp, {_MEASURES_SCHEMA}, obs_date date"
)
_READING_SCHEMA = """
    region string, dt bigint, temp double, wind_gust double, sent_at timestamp, feed_id bigint,
    msg_offset bigint, pos int"""
_EXTREMES_MERGE_SPEC = MergeSpec(
    ["region", "hour"],
    {
        "last_dt": "max(last_dt)",
        "min_temp": "min(min_temp)",
        "max_temp": "max(max_temp)",
        "closing_temp": "max_by(closing_temp, struct(last_dt, closing_temp))",
        "max_gust": "max(max_gust)",
    },
)

# Writer name for batches of closed hours. The batch number is the first hour that remains open.
_UNTIL = "until"


class HourlyExtremes(BacklogJob):
    """Appends each region's hourly aggregate once, when the hour closes.

    An hour closes when any reading is `close_after_s` past its end, but never while a backlog is
    unprocessed. Late readings for a closed hour go to the `too_late` log next to the table.
    Duplicate readings do not affect the aggregates.
    """

    def __init__(
        self, spark: SparkSession, path: str, close_after_s: int = CLOSE_AFTER_S
    ) -> None:
        self._closed = AppendLog(spark, path, _CLOSED_HOURS_SCHEMA, "obs_date")
        self._open = ChangeTable(
            spark, f"{path}/_open", _OPEN_HOURS_SCHEMA, _EXTREMES_MERGE_SPEC
        )
        self.too_late = AppendLog(spark, f"{path}_too_late", _READING_SCHEMA)
        self._close_after_s = close_after_s

    def take(self, df: DataFrame, batch: Batch) -> None:
        # Exclude future timestamps: a single one would close every hour up to it.
        is_past = F.col("dt").between(
            0, F.unix_seconds("sent_at") + _CLOCK_SKEW_TOLERANCE_S
        )
        valid_df = decode_keyed_readings(df, "temp", "wind_gust").filter(
            is_plausible("temp") & is_past
        )
        is_late = F.col("dt") < self._first_open_hour() * HOUR_S
        hourly_cols = dict.fromkeys(
            ("min_temp", "max_temp", "closing_temp"), F.col("temp")
        ) | {
            "hour": floor_div("dt", HOUR_S),
            "last_dt": F.col("dt"),
            "max_gust": F.when(is_plausible("wind_gust"), F.col("wind_gust")),
        }
        with cached(valid_df) as readings:
            self.too_late.append(readings.filter(is_late), batch)
            self._open.add(readings.filter(~is_late).withColumns(hourly_cols), batch)

    def conclude(self) -> None:
        (max_dt,) = self._open.log.read().select(F.max("last_dt")).first()
        since = self._first_open_hour()
        until = ((max_dt or 0) - self._close_after_s) // HOUR_S
        if until <= since:
            return
        open_hours = self._open.read()
        hour_start_s = F.col("hour") * HOUR_S
        hours_to_close = open_hours.filter(
            F.col("hour").between(since, until - 1)
        ).withColumns(
            {
                "hour_start": F.timestamp_seconds(hour_start_s),
                "obs_date": epoch_to_date(hour_start_s),
            }
        )
        self._closed.append(hours_to_close, Batch(_UNTIL, until))
        self._open.log.replace(open_hours.filter(F.col("hour") >= until))

    def read(self) -> DataFrame:
        """Read the aggregates for all closed hours."""
        return self._closed.read()

    def _first_open_hour(self) -> int:
        return self._closed.last_number(_UNTIL) or 0
