"""Streaming plans that update a live table with all currently available input."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.forecasting.models import (
    ForecastModel,
    LinearTrend,
    explode_forecast_steps,
)
from gustline.functions.times import HOUR_S, QUARTER_HOUR_S
from gustline.operators.sessions import LATE_AFTER_S
from gustline.session import output_folder
from gustline.sources.inputs import read_table, stream_table
from gustline.streaming import arrivals, readings
from gustline.streaming.hourly import CLOSE_AFTER_S, HourlyExtremes
from gustline.streaming.silence import SilenceRule, SilenceWatch
from gustline.streaming.verification import (
    ForecastVerification,
    union_replies_and_observations,
)


def stream_arrival_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_s: int = QUARTER_HOUR_S,
) -> DataFrame:
    """Maintain message counts per tumbling window (15 minutes by default).

    Streams `archive_log` into `arrival_counts` for a dashboard. Returns one row per non-empty
    window, including the open one, with an exact feed count. Late arrivals are never dropped.
    """
    root = output_folder(spark, out_dir)
    job = arrivals.ArrivalCounts(spark, f"{root}/arrival_counts", window_s)
    job.catch_up(
        stream_table(spark, data_dir, "archive_log"), f"{root}/restart/arrival_counts"
    )
    return job.table.read().drop("log_date")


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_after_s: int = LATE_AFTER_S,
) -> DataFrame:
    """Sessionize each feed's arrivals into continuous periods of on-time delivery.

    Streams `archive_log` into `feed_sessions`. Returns one row per session, including open ones.
    Consecutive arrivals in a session are at most `late_after_s` apart. A late record can merge two
    sessions.
    """
    root = output_folder(spark, out_dir)
    job = arrivals.FeedSessions(spark, f"{root}/feed_sessions", late_after_s)
    job.catch_up(
        stream_table(spark, data_dir, "archive_log"), f"{root}/restart/feed_sessions"
    )
    return job.table.read().drop("resumed_at", "resumed_date")


def alert_on_late_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_after_s: int = LATE_AFTER_S,
) -> DataFrame:
    """Maintain alerts for every feed delay and for configured feeds that never delivered.

    Streams `archive_log` into `delay_alerts` for a notifier. Returns one row per arrival not
    followed by another from the same feed within `late_after_s`, using the latest arrival across
    all feeds as the current time. `resumed_at` is null while the feed is silent, and a feed that
    never delivered has null timestamps.
    """
    root = output_folder(spark, out_dir)
    stations = read_table(spark, data_dir, "stations")
    job = arrivals.LateFeedAlerts(stations, f"{root}/delay_alerts", late_after_s)
    job.catch_up(
        stream_table(spark, data_dir, "archive_log"), f"{root}/restart/delay_alerts"
    )
    return job.table.read().drop("resumed_date")


def live_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_after_s: int = LATE_AFTER_S,
) -> DataFrame:
    """Alert on silent feeds using wall-clock time, so alerts fire even if every feed stops.

    Streams `topic_messages` and `stations` into `silence_events`. Returns one row per `event`:
    `silent`, `still_silent` (a reminder) or `resumed`. The result depends on when the plan runs.
    """
    root = output_folder(spark, out_dir)
    # A configured feed with no messages has been silent at least since the earliest topic message.
    messages = read_table(spark, data_dir, "topic_messages")
    (min_sent_at_s,) = messages.select(F.unix_seconds(F.min("sent_at"))).first()
    expected_since = (
        None if min_sent_at_s is None else datetime.fromtimestamp(min_sent_at_s, UTC)
    )
    rule = SilenceRule(late_after_s, expected_since=expected_since)
    job = SilenceWatch(
        stream_table(spark, data_dir, "stations"), f"{root}/silence_events", rule
    )
    job.catch_up(
        stream_table(spark, data_dir, "topic_messages"),
        f"{root}/restart/silence_events",
    )
    return job.read()


def stream_distinct_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_age_s: int = HOUR_S,
) -> DataFrame:
    """Deduplicate observations by region and timestamp, and store late readings separately.

    Streams `topic_messages` into `observations`, keeping the reading sent first across all feeds.
    Readings sent more than `max_age_s` after their event time go to `late_readings`.
    """
    root = output_folder(spark, out_dir)
    observations_path = f"{root}/observations"
    late_readings_path = f"{root}/late_readings"
    job = readings.DistinctObservations(
        spark, observations_path, late_readings_path, max_age_s
    )
    job.catch_up(
        stream_table(spark, data_dir, "topic_messages"), f"{root}/restart/observations"
    )
    return _observed(job.table.read(), *job.COLUMNS, "feed_id", "msg_offset")


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each region's latest reading; late messages never overwrite newer data.

    Streams `topic_messages` into `latest_conditions`. Returns one row per region, with all values
    taken from the same reading. Ties on event time are broken by the latest send time.
    """
    root = output_folder(spark, out_dir)
    job = readings.LatestConditions(spark, f"{root}/latest_conditions")
    job.catch_up(
        stream_table(spark, data_dir, "topic_messages"), f"{root}/restart/conditions"
    )
    return _observed(job.table.read(), *job.COLUMNS, "sent_at")


def stream_sliding_temperature(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain per-region temperature statistics over one-hour windows sliding every 15 minutes.

    Streams `topic_messages` into `sliding_temperature`. Returns one row per region and window with
    plausible temperatures. Duplicate readings count once, and late readings update their event-time
    windows.
    """
    root = output_folder(spark, out_dir)
    job = readings.SlidingTemperature(spark, f"{root}/sliding_temperature")
    job.catch_up(
        stream_table(spark, data_dir, "topic_messages"), f"{root}/restart/sliding"
    )
    return job.table.read().drop("window_date")


def stream_hourly_extremes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    close_after_s: int = CLOSE_AFTER_S,
) -> DataFrame:
    """Append each region's hourly low, high and peak gust once, when the window closes.

    Streams `topic_messages` into `hourly_extremes` for consumers that need append-only output. A
    window closes once any reading is `close_after_s` past its end and there is no unread backlog.
    Readings that arrive for a closed window go to `hourly_extremes_too_late`.
    """
    root = output_folder(spark, out_dir)
    job = HourlyExtremes(spark, f"{root}/hourly_extremes", close_after_s)
    job.catch_up(
        stream_table(spark, data_dir, "topic_messages"),
        f"{root}/restart/hourly_extremes",
    )
    return job.read().drop("obs_date")


def stream_forecast_with_memory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ForecastModel = LinearTrend(),
) -> DataFrame:
    """Maintain a forecast per region from its last three hours, kept as state across batches.

    The two readings in a single message are too few for a good forecast. Streams `topic_messages`
    into `live_forecasts` and recomputes a region's forecast whenever its state changes. Returns one
    row per region and `step`.
    """
    root = output_folder(spark, out_dir)
    job = readings.StatefulForecaster(spark, f"{root}/live_forecasts", model)
    job.catch_up(
        stream_table(spark, data_dir, "topic_messages"),
        f"{root}/restart/live_forecasts",
    )
    return explode_forecast_steps(job.table.read())


def stream_forecast_verification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally match each forecast to the observations received for its target time.

    Streams `forecast_replies` and `weather_history` into `verified_forecasts`; either side may
    arrive first. Returns one row per forecast, with the mean of its region's distinct observations
    in the same 15-minute window.
    """
    root = output_folder(spark, out_dir)
    combined_stream = union_replies_and_observations(
        stream_table(spark, data_dir, "forecast_replies"),
        stream_table(spark, data_dir, "weather_history"),
    )
    job = ForecastVerification(spark, f"{root}/verified_forecasts")
    job.catch_up(combined_stream, f"{root}/restart/verified_forecasts")
    return job.read()


def _observed(df: DataFrame, *columns: str) -> DataFrame:
    return df.select("region", F.timestamp_seconds("dt").alias("observed_at"), *columns)
