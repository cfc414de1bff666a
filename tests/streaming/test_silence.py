import time

from gustline.plans.live import live_silence_alerts
from gustline.sources.inputs import stream_table
from gustline.streaming.silence import SilenceRule, SilenceWatch
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.parallel import wait_until
from tests.support.tables import append_parquet_file, epoch_to_datetime, make_message


def test_silent_and_never_seen_feeds_are_reported_once_across_restarts(spark, tmp_path):
    now = int(time.time())
    data_dir = tmp_path / "data"
    stale_time = now - 5_000
    append_parquet_file(
        data_dir,
        "stations",
        [{"station_id": feed_id, "feed_id": feed_id} for feed_id in (1, 2, 3)],
    )
    append_parquet_file(
        data_dir,
        "topic_messages",
        [make_message(1, 0, stale_time, []), make_message(2, 0, now, None)],
    )

    def run_alerts():
        return live_silence_alerts(spark, str(data_dir), f"{tmp_path}/out").drop(
            "raised_at"
        )

    missed_deadline = epoch_to_datetime(stale_time + 1_200)
    silent_events = [
        (1, "silent", epoch_to_datetime(stale_time), missed_deadline),
        (3, "silent", None, missed_deadline),
    ]
    assert_rows_equal(run_alerts(), silent_events)
    append_parquet_file(
        data_dir,
        "topic_messages",
        [make_message(1, 1, now, []), make_message(2, 1, stale_time, [])],
    )
    assert_rows_equal(
        run_alerts(),
        [
            *silent_events,
            (1, "resumed", epoch_to_datetime(now), epoch_to_datetime(now + 1_200)),
        ],
    )


def test_timeout_raises_and_repeats_alert_without_new_messages(spark, tmp_path):
    append_parquet_file(tmp_path, "stations", [])
    append_parquet_file(
        tmp_path, "topic_messages", [make_message(1, 0, time.time() + 3_600, [])]
    )
    rule = SilenceRule(late_after_s=2, remind_every_s=1)
    monitor = SilenceWatch(
        stream_table(spark, tmp_path, "stations"), f"{tmp_path}/events", rule
    )
    messages_df = stream_table(spark, tmp_path, "topic_messages")

    def has_repeated_alert():
        return set(collect_rows(monitor.read().select("event"))) == {
            ("silent",),
            ("still_silent",),
        }

    wait_until(
        has_repeated_alert,
        [monitor.start(messages_df, f"{tmp_path}/restart", "1 second")],
    )
