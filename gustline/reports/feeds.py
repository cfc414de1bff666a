"""Feed delivery reports, based on polling cycles and the archive's arrival log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.numeric import floor_div, floor_to
from gustline.functions.times import (
    DAY_S,
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    QUARTER_HOUR_S,
    truncate_to_period,
    seconds_to_interval,
)
from gustline.operators.ordered import Ordered, running_aggregate
from gustline.operators.sessions import (
    LATE_AFTER_S,
    delay_alerts,
    feed_sessions,
    latest,
)
from gustline.operators.skew import explode_range, lookup_join
from gustline.schemas import POLL_INTERVAL_S
from gustline.session import checkpoint_to_shared_folder

ALERT_COOLDOWN_S = 6 * HOUR_S

_OFFSETS_PER_BLOCK = 4_096
_DAY_US = DAY_S * MICROS_PER_SECOND


def arrival_volume(arrivals: DataFrame, window_s: int = QUARTER_HOUR_S) -> DataFrame:
    """Count arrivals and redeliveries per feed and time window, filling gaps with zeros."""
    window_start = floor_to(F.unix_seconds("arrived_at"), window_s)
    windowed = arrivals.select("feed_id", "msg_offset", window_start.alias("window"))
    has_offset = F.col("msg_offset").isNotNull()

    def select_counts(
        df: DataFrame, n_arrivals: Column, n_redelivered: Column
    ) -> DataFrame:
        return df.select(
            "feed_id",
            "window",
            n_arrivals.alias("n_arrivals"),
            n_redelivered.alias("n_redelivered"),
        )

    # Count every arrival with an offset as a redelivery, then subtract the first deliveries.
    by_message = windowed.filter(has_offset).groupBy("feed_id", "msg_offset")
    first_deliveries = by_message.agg(F.min("window").alias("window"))
    bounds = windowed.groupBy("feed_id").agg(
        F.min("window").alias("low"), F.max("window").alias("high")
    )
    all_windows = explode_range(bounds, "window", F.col("low"), F.col("high"), window_s)
    return (
        select_counts(windowed, F.lit(1), has_offset.cast("int"))
        .union(select_counts(first_deliveries, F.lit(0), F.lit(-1)))
        .union(select_counts(all_windows, F.lit(0), F.lit(0)))
        .groupBy("feed_id", F.timestamp_seconds("window").alias("window_start"))
        .agg(
            F.sum("n_arrivals").alias("n_arrivals"),
            F.sum("n_redelivered").alias("n_redelivered"),
        )
    )


def uptime_daily(arrivals: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Compute the fraction of each day that a feed was on time, starting at its first arrival."""
    # A span runs from one session's start to the next; the time after its deadline counts as late.
    spans = feed_sessions(arrivals, late_after_s).select(
        "feed_id",
        F.unix_micros("started_at").alias("start"),
        (F.unix_micros("ended_at") + late_after_s * MICROS_PER_SECOND).alias(
            "deadline"
        ),
        F.unix_micros(F.coalesce("resumed_at", latest(arrivals, "arrived_at"))).alias(
            "end"
        ),
    )
    spans_by_day = explode_range(
        spans, "day", floor_div("start", _DAY_US), floor_div("end", _DAY_US), 1
    )
    day_start = F.col("day") * _DAY_US

    def sum_overlap_seconds(start_col: str) -> Column:
        overlap = F.least("end", day_start + _DAY_US) - F.greatest(start_col, day_start)
        return F.sum(F.greatest(overlap, F.lit(0))) / MICROS_PER_SECOND

    durations = spans_by_day.groupBy("feed_id", "day").agg(
        sum_overlap_seconds("start").alias("watched_s"),
        sum_overlap_seconds("deadline").alias("late_s"),
    )
    day = floor_div(F.unix_seconds("arrived_at"), DAY_S).alias("day")
    arrival_counts = arrivals.groupBy("feed_id", day).agg(
        F.count_distinct("arrived_at").alias("n_arrivals")
    )
    return (
        durations.filter(F.col("watched_s") > 0)
        .join(arrival_counts, ["feed_id", "day"], "left")
        .select(
            "feed_id",
            F.date_from_unix_date("day").alias("log_date"),
            F.coalesce("n_arrivals", F.lit(0)).alias("n_arrivals"),
            "watched_s",
            "late_s",
            (1 - F.col("late_s") / F.col("watched_s")).alias("uptime"),
        )
    )


def shared_outages(arrivals: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Return the periods when at least two feeds, and over half of the active feeds, were late.

    A feed is active from its first arrival to its last. The running sum of state changes across
    all feeds is partitioned by minute, so only the per-minute totals are combined globally.
    """

    def build_event(at: Column, active_delta: int, late_delta: int) -> Column:
        return F.struct(
            at.alias("at"),
            F.lit(active_delta).alias("active"),
            F.lit(late_delta).alias("late"),
        )

    ended_us = F.unix_micros("ended_at")
    resumed_us = F.unix_micros("resumed_at")
    events = F.array(
        build_event(F.unix_micros("started_at"), 1, 0),
        build_event(F.coalesce(resumed_us, ended_us), -1, 0),
        build_event(
            F.when(resumed_us.isNotNull(), ended_us + late_after_s * MICROS_PER_SECOND),
            0,
            1,
        ),
        build_event(resumed_us, 0, -1),
    )
    deltas = (
        feed_sessions(arrivals, late_after_s)
        .select(F.inline(events))
        .filter(F.col("at").isNotNull())
        .groupBy("at")
        .agg(F.sum("active").alias("active"), F.sum("late").alias("late"))
    )

    def order_by_time(df: DataFrame) -> Ordered:
        return Ordered.in_blocks(
            checkpoint_to_shared_folder(df), [], "at", MINUTE_S * MICROS_PER_SECOND
        )

    states = order_by_time(deltas).running(
        n_active=running_aggregate(F.sum, "active"),
        n_late=running_aggregate(F.sum, "late"),
    )

    def is_outage(n_late: Column, n_active: Column) -> Column:
        return (n_late >= 2) & (2 * n_late > n_active)

    in_outage = is_outage(F.col("n_late"), F.col("n_active"))
    was_in_outage = is_outage(
        F.col("n_late") - F.col("late"), F.col("n_active") - F.col("active")
    )
    outage_start = running_aggregate(F.max, F.when(~was_in_outage, F.col("at")))
    outages = order_by_time(states.filter(was_in_outage | in_outage)).running(
        opened=outage_start
    )
    return outages.groupBy(F.timestamp_micros("opened").alias("started_at")).agg(
        F.timestamp_micros(F.max("at")).alias("ended_at"),
        F.max(F.when(in_outage, F.col("n_late"))).alias("peak_late_feeds"),
    )


def classify_delays(arrivals: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Assign each missed deadline a `cause`, based on the first new message to arrive after it.

    A message is new if its offset exceeds all earlier offsets, which excludes redeliveries.
    The cause is `archiver` if it was sent on time, `lost_messages` if offsets were skipped before
    it, and `producer` otherwise. Without a new message or its send time, the cause is `unknown`.
    A delay cannot fit within one `late_after_s` period, so the window functions run over
    per-period aggregates.
    """
    keys = ["feed_id", "period"]
    with_period = arrivals.withColumn(
        "period", truncate_to_period("arrived_at", late_after_s)
    )
    feed_window = Window.partitionBy("feed_id").orderBy("period")
    preceding_frame = Window.unboundedPreceding, -1
    periods = with_period.groupBy(*keys).agg(
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        F.max("msg_offset").alias("max_offset"),
    )
    high_watermarks = periods.withColumn(
        "known", F.max("max_offset").over(feed_window.rowsBetween(*preceding_frame))
    )
    is_new = F.coalesce(
        F.col("msg_offset") > F.col("known"), F.col("msg_offset").isNotNull()
    )
    first_arrival = F.min(F.struct("arrived_at", "log_id", "sent_at", "msg_offset"))
    first_new_messages = (
        lookup_join(with_period, high_watermarks, keys)
        .filter(is_new)
        .groupBy(*keys)
        .agg(first_arrival.alias("new"))
    )
    following_window = (
        Window.partitionBy("feed_id")
        .orderBy(F.desc("period"))
        .rowsBetween(*preceding_frame)
    )
    with_deadlines = periods.join(first_new_messages, keys, "left").withColumns(
        {
            "deadline": F.col("last_seen") + seconds_to_interval(late_after_s),
            "resumed_at": F.lead("first_seen").over(feed_window),
            "reached": F.max("max_offset").over(feed_window),
            "next": F.min("new").over(following_window),
        }
    )
    n_skipped = F.greatest(F.col("next.msg_offset") - 1 - F.col("reached"), F.lit(0))
    cause = (
        F.when(F.col("next.sent_at").isNull(), "unknown")
        .when(F.col("next.sent_at") <= F.col("deadline"), "archiver")
        .when(n_skipped > 0, "lost_messages")
        .otherwise("producer")
    )
    gap_end = F.coalesce("resumed_at", latest(arrivals, "arrived_at"))
    return with_deadlines.filter(gap_end > F.col("deadline")).select(
        "feed_id",
        "last_seen",
        "deadline",
        "resumed_at",
        n_skipped.alias("n_skipped"),
        cause.alias("cause"),
    )


def find_offset_gaps(arrivals: DataFrame) -> DataFrame:
    """Return the gaps in each feed's archived offsets, with the arrival times on either side."""
    archived = (
        arrivals.filter(F.col("msg_offset").isNotNull())
        .groupBy("feed_id", "msg_offset")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    ordered = Ordered.in_blocks(archived, ["feed_id"], "msg_offset", _OFFSETS_PER_BLOCK)
    offset = F.col("msg_offset")
    next_offset = F.col("next.msg_offset")
    return ordered.with_next(where=next_offset - 1 > offset).select(
        "feed_id",
        (offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - 1 - offset).alias("n_missing"),
        F.col("arrived_at").alias("before_at"),
        F.col("next.arrived_at").alias("after_at"),
    )


def reconcile_archive(messages: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count each feed's topic messages archived zero, one or multiple times, and its backlog."""
    keys = ["feed_id", "msg_offset"]
    combined = messages.select(*keys, F.lit(True).alias("in_topic")).union(
        arrivals.select(*keys, F.lit(False))
    )
    in_topic = F.col("in_topic")
    offset = F.col("msg_offset")
    copies = F.col("copies")
    offsets = combined.groupBy(*keys).agg(
        F.bool_or(in_topic).alias("in_topic"), F.count_if(~in_topic).alias("copies")
    )
    end_offsets = arrivals.groupBy("feed_id").agg(
        F.max("msg_offset").alias("archive_end")
    )
    is_pending = F.coalesce(offset > F.col("archive_end"), F.lit(True))
    return (
        lookup_join(offsets, end_offsets, ["feed_id"])
        .groupBy("feed_id")
        .agg(
            F.count_if(in_topic).alias("n_messages"),
            F.count_if(in_topic & (copies == 0)).alias("n_missing"),
            F.count_if(in_topic & (copies == 1)).alias("n_once"),
            F.count_if(in_topic & (copies > 1)).alias("n_repeated"),
            F.max(F.when(in_topic, offset)).alias("topic_end"),
            F.max("archive_end").alias("archive_end"),
            F.count_if(in_topic & is_pending).alias("n_behind"),
        )
    )


def throttle_alerts(
    arrivals: DataFrame,
    cooldown_s: int = ALERT_COOLDOWN_S,
    late_after_s: int = LATE_AFTER_S,
) -> DataFrame:
    """Return the delay alerts to send, suppressing a feed's alerts for `cooldown_s` after each.

    Whether an alert is sent depends on the last one sent, so a feed's alerts are processed in
    order. Alerts are at least `late_after_s` apart, and one that follows `cooldown_s` without any
    alert is always sent, so the sequential aggregation runs on short, independent episodes.
    """
    cooldown_us = cooldown_s * MICROS_PER_SECOND
    sessions = feed_sessions(arrivals, late_after_s)
    alerts = delay_alerts(sessions, latest(arrivals, "arrived_at"), late_after_s)
    alert_events = alerts.select("feed_id", F.unix_micros("deadline").alias("at"))
    feed_window = Window.partitionBy("feed_id").orderBy("at")
    flagged = alert_events.withColumn(
        "opens", F.col("at") - F.lag("at").over(feed_window) >= cooldown_us
    )
    episodes = (
        flagged.withColumn("episode", F.count_if("opens").over(feed_window))
        .groupBy("feed_id", "episode")
        .agg(F.sort_array(F.collect_list("at")).alias("times"))
    )
    times = F.col("times")
    sent_indexes = F.col("sent")

    def append_if_due(acc: Column, index: Column) -> Column:
        is_due = times[index] - times[F.element_at(acc, -1)] >= cooldown_us
        return F.when((index > 0) & is_due, F.array_append(acc, index)).otherwise(acc)

    def build_notification(index: Column, position: Column) -> Column:
        next_index = F.coalesce(F.get(sent_indexes, position + 1), F.size(times))
        return F.struct(
            F.timestamp_micros(times[index]).alias("notified_at"),
            (next_index - index - 1).cast("bigint").alias("n_suppressed"),
        )

    indexes = F.sequence(F.lit(0), F.size(times) - 1)
    throttled = episodes.withColumn(
        "sent", F.aggregate(indexes, F.array(F.lit(0)), append_if_due)
    )
    return throttled.select(
        "feed_id", F.inline(F.transform(sent_indexes, build_notification))
    )


def archive_lag(arrivals: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate hourly send-to-archive latency percentiles, with a rank error of `1 / accuracy`."""
    lag = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    estimates = F.percentile_approx(lag, list(quantiles.values()), accuracy)
    return (
        arrivals.filter(F.col("sent_at").isNotNull())
        .groupBy(truncate_to_period("arrived_at", HOUR_S).alias("hour_start"))
        .agg(
            F.count("*").alias("n_values"),
            F.max(lag).alias("max_us"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def timer_drift(cycles: DataFrame, interval_s: int = POLL_INTERVAL_S) -> DataFrame:
    """Measure the drift of each feed's polling timer and count its skipped and extra firings.

    The time between firings is rounded to the nearest whole number of intervals. Drift is measured
    only on single-interval steps, so pauses are excluded.
    """
    firings = cycles.select(
        "feed_id", "cycle_id", F.unix_micros("started_at").alias("at")
    )
    steps = Ordered.balanced(firings, ["feed_id"], ["at", "cycle_id"]).with_next()
    step_s = (F.col("next.at") - F.col("at")) / MICROS_PER_SECOND
    n_intervals = F.floor(step_s / interval_s + 0.5)
    avg_drift_s = F.avg(F.when(n_intervals == 1, step_s - interval_s))
    return steps.groupBy("feed_id").agg(
        F.count("*").alias("n_firings"),
        F.sum(F.greatest(n_intervals - 1, F.lit(0))).alias("n_skipped"),
        F.count_if(n_intervals == 0).alias("n_extra"),
        F.max(step_s).alias("longest_step_s"),
        (avg_drift_s * (DAY_S / interval_s)).alias("drift_s_per_day"),
    )
