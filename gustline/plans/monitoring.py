"""Plans that monitor the feeds, the archive, and the weather and forecast services."""

from pyspark.sql import DataFrame, SparkSession

from gustline.functions.times import QUARTER_HOUR_S
from gustline.operators.sessions import LATE_AFTER_S
from gustline.reports import feeds, messages, services
from gustline.schemas import POLL_INTERVAL_S
from gustline.session import output_folder
from gustline.sources.inputs import read_table
from gustline.sources.tables import publish_table


def arrival_volume(
    spark: SparkSession, data_dir: str, window_s: int = QUARTER_HOUR_S
) -> DataFrame:
    """Count each feed's arrivals and redeliveries per window (15 minutes by default).

    Returns one row per feed in `archive_log` and window, from the feed's first arrival to its last,
    including empty windows. A redelivery is an arrival with a previously seen offset.
    """
    return feeds.arrival_volume(read_table(spark, data_dir, "archive_log"), window_s)


def feed_uptime_daily(
    spark: SparkSession, data_dir: str, late_after_s: int = LATE_AFTER_S
) -> DataFrame:
    """Report each feed's daily uptime, the share of the day during which its data was on time.

    Returns one row per feed and UTC day, from its first arrival to the end of `archive_log`. A feed
    is late while its most recent arrival is more than `late_after_s` old.
    """
    return feeds.uptime_daily(read_table(spark, data_dir, "archive_log"), late_after_s)


def shared_outages(
    spark: SparkSession, data_dir: str, late_after_s: int = LATE_AFTER_S
) -> DataFrame:
    """Find the periods in which most feeds were late at the same time.

    These indicate a problem with the weather service or the broker rather than a poller. Returns
    one row per period in `archive_log` in which at least two feeds, and more than half of the
    active feeds, were late.
    """
    return feeds.shared_outages(
        read_table(spark, data_dir, "archive_log"), late_after_s
    )


def delay_causes(
    spark: SparkSession, data_dir: str, late_after_s: int = LATE_AFTER_S
) -> DataFrame:
    """Classify each delay by root cause: the producer, the archiver or message loss.

    Returns one row per missed deadline in `archive_log`, with the same key as its alert so that the
    alert can be routed to the right team. `n_skipped` is the number of skipped offsets.
    """
    return feeds.classify_delays(
        read_table(spark, data_dir, "archive_log"), late_after_s
    )


def archive_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the archive.

    Returns one row per gap between two of a feed's offsets in `archive_log`, with the first arrival
    time of each of the two bounding offsets.
    """
    return feeds.find_offset_gaps(read_table(spark, data_dir, "archive_log"))


def approx_archive_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles of the lag between sending and archiving.

    Useful for tuning the alert threshold. Returns one row per UTC hour in `archive_log`, with lags
    in microseconds. The count and the maximum are exact.
    """
    return feeds.archive_lag(read_table(spark, data_dir, "archive_log"))


def reconcile_topic_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every message in each feed's topic was archived exactly once.

    Returns one row per feed in `topic_messages` or `archive_log`, counting messages that are
    missing, archived once or duplicated. `n_behind` counts those past the last archived offset.
    """
    return feeds.reconcile_archive(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "archive_log"),
    )


def throttle_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quiet_s: int = feeds.ALERT_COOLDOWN_S,
    late_after_s: int = LATE_AFTER_S,
) -> DataFrame:
    """Throttle delay alerts with a per-feed cooldown and write those that a notifier should send.

    Writes one row per alert to `alerts_to_send`. Each starts a cooldown of `quiet_s` and records
    the number of alerts suppressed during it. Suppressed alerts do not extend the cooldown.
    """
    arrivals = read_table(spark, data_dir, "archive_log")
    alerts = feeds.throttle_alerts(arrivals, quiet_s, late_after_s)
    return publish_table(alerts, f"{output_folder(spark, out_dir)}/alerts_to_send")


def poll_timer_drift(
    spark: SparkSession, data_dir: str, interval_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Report drift, skipped cycles and duplicate triggers for each feed's poll timer.

    Returns one row per feed in `poll_cycles`, measured against the expected `interval_s`.
    """
    return feeds.timer_drift(read_table(spark, data_dir, "poll_cycles"), interval_s)


def station_freshness(
    spark: SparkSession, data_dir: str, late_after_s: int = LATE_AFTER_S
) -> DataFrame:
    """Report whether each configured station is still reporting, has stopped or never reported.

    Returns one row per station, with a `state` of `fresh`, `silent` or `never`. Readings in
    `topic_messages` are matched by feed and station name, and freshness is evaluated as of the
    latest message across all feeds.
    """
    return messages.station_freshness(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "topic_messages"),
        late_after_s,
    )


def reading_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order each feed's readings are sent.

    Useful for choosing a lateness threshold. Returns one row per feed in `topic_messages`. A
    reading's age is measured at send time, and its lag is how far it is behind the latest event
    time in earlier messages.
    """
    return messages.reading_lateness(read_table(spark, data_dir, "topic_messages"))


def api_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather service's failures and latency per feed and hour.

    Counts each call in `api_responses` once, as successful, throttled, timed out or failed. The
    median and the 95th percentile are exact. Calls for unknown stations have a null feed.
    """
    return services.api_health(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "stations"),
    )


def api_peak_call_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's peak API calls per minute, for sizing a shared rate limit.

    Returns one row per UTC hour in `api_responses`, across all feeds, with the maximum call count
    in any 60-second window ending at a call in that hour and the time that peak first occurred.
    """
    return services.peak_call_rate(read_table(spark, data_dir, "api_responses"))


def forecast_service_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a region received no usable forecast.

    Returns one row per run of a region's consecutive `forecast_replies` that lack status 200 or
    have no items. `recovered_at` is the time of the next request, or null if the run is ongoing.
    """
    return services.forecast_failures(read_table(spark, data_dir, "forecast_replies"))
