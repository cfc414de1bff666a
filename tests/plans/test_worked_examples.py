"""Test plans on small cases with hand-computed results, independently of the equivalent SQL."""

import json
import math

import pytest

from gustline.plans.catalog import PLANS
from tests.support.comparison import assert_rows_equal
from tests.support.tables import (
    T0,
    append_parquet_file,
    epoch_to_datetime,
    make_history_rows,
    make_message,
    make_reading,
    format_epoch,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, tables, **options):
        for table, rows in tables.items():
            append_parquet_file(tmp_path, table, rows)
        return PLANS[name](spark, str(tmp_path), **options)

    return run_plan


def make_arrival_tables(times_by_feed):
    arrivals = (
        (feed, epoch_to_datetime(T0 + time))
        for feed, times in times_by_feed.items()
        for time in times
    )
    return {
        "archive_log": [
            (n, feed, n, time, time) for n, (feed, time) in enumerate(arrivals)
        ]
    }


def history(columns, rows):
    """Build weather history for region `a` at one-second intervals, overriding `columns` with `rows`."""
    base_rows = make_history_rows(("a", T0 + n, 20.0) for n in range(len(rows)))
    return {
        "weather_history": [
            row | dict(zip(columns, values)) for row, values in zip(base_rows, rows)
        ]
    }


def test_outage_lasts_while_most_active_feeds_are_late(run):
    # Feed 1 is late from 1,200 to 5,000 and feed 2 from 2,200 to 6,000; feed 4 ends at 3,000.
    times = {
        1: [0, 5_000],
        2: [1_000, 6_000],
        3: range(0, 7_000, 1_000),
        4: [2_000, 3_000],
    }
    assert_rows_equal(
        run("shared_outages", make_arrival_tables(times)),
        [(epoch_to_datetime(T0 + 3_000), epoch_to_datetime(T0 + 5_000), 2)],
    )


def test_suppressed_alerts_do_not_extend_cooldown(run):
    alerts_df = run(
        "throttle_delay_alerts",
        make_arrival_tables({1: [0, 10_000, 20_000, 21_600, 30_000]}),
    )
    assert_rows_equal(
        alerts_df,
        [(1, epoch_to_datetime(T0 + 1_200), 2), (1, epoch_to_datetime(T0 + 22_800), 0)],
    )


def test_peak_call_rate_window_spans_hour_boundary(run):
    seconds = [3_550, 3_590, 3_600, 3_610, 3_610, 3_700]
    calls = [
        {"response_id": n, "called_at": epoch_to_datetime(T0 + s)}
        for n, s in enumerate(seconds)
    ]
    assert_rows_equal(
        run("api_peak_call_rate", {"api_responses": calls * 2}),
        [
            (epoch_to_datetime(T0), 2, 2, epoch_to_datetime(T0 + 3_590)),
            (epoch_to_datetime(T0 + 3_600), 4, 4, epoch_to_datetime(T0 + 3_610)),
        ],
    )


def test_timer_drift_reports_duplicate_skipped_and_delayed_cycles(run):
    cycles = [
        (n, 1, epoch_to_datetime(T0 + second))
        for n, second in enumerate([0, 901, 901, 1_804, 4_504])
    ]
    assert_rows_equal(
        run("poll_timer_drift", {"poll_cycles": cycles}), [(1, 5, 2, 1, 2_700.0, 192.0)]
    )


def test_feed_bias_is_relative_to_mean_of_other_feeds(run):
    temps = {1: 10.0, 2: 11.0, 3: 15.0}
    messages = [
        make_message(
            feed,
            0,
            T0,
            [
                make_reading("shared", T0 + feed, temp),
                make_reading(f"own {feed}", T0, 1.0),
            ],
        )
        for feed, temp in temps.items()
    ]
    assert_rows_equal(
        run("feed_bias_at_shared_sites", {"topic_messages": messages}),
        [(1, 1, 1, -3.0, 3.0), (2, 1, 1, -1.5, 1.5), (3, 1, 1, 4.5, 4.5)],
    )


def test_contradictory_measurements_are_labelled_by_type(run):
    # At 20 degrees, a dew point of 9.3 means 50 percent humidity.
    rows = [(9.3, 50, 5.0, 5.0), (9.3, 70, 5.0, None), (21.0, 100, 5.0, 4.0)]
    tables = history(["dew_point", "humidity", "wind_speed", "wind_gust"], rows)
    assert_rows_equal(
        run("contradictory_measurements", tables).select("doc_id", "contradiction"),
        [
            (1, "humidity_off_dew_point"),
            (2, "dew_point_above_temp"),
            (2, "gust_below_wind"),
        ],
    )


def test_recovers_remaining_readings_after_one_failed_call(run):
    calls = [(1, T0, 200), (1, T0 - 660, 200), (2, T0, 200), (2, T0 - 660, 500)]
    tables = {
        "stations": [(1, 1, "a", 0.0, 0.0), (2, 1, "b", 0.0, 0.0)],
        "poll_cycles": [(9, 1, epoch_to_datetime(T0))],
        "api_responses": [
            (
                n,
                station,
                dt,
                epoch_to_datetime(T0),
                1,
                status,
                json.dumps({"data": [{"dt": dt, "temp": n}]}),
            )
            for n, (station, dt, status) in enumerate(calls)
        ],
    }
    assert_rows_equal(
        run("recover_dropped_readings", tables, readings_per_message=4).drop(
            "cycle_id", "main"
        ),
        [
            (1, 0, "too_few", "a", format_epoch(T0), 0.0),
            (1, 1, "too_few", "a", format_epoch(T0 - 660), 1.0),
            (2, 0, "pair_failed", "b", format_epoch(T0), 2.0),
        ],
    )


def test_search_scores_by_idf_and_term_frequency(run):
    payloads = ["Côte côte".encode(), b"cote\xffrain_1h", b"?!", None]
    tables = {
        "topic_messages": [
            make_message(1, n, T0, payload) for n, payload in enumerate(payloads)
        ]
    }
    assert_rows_equal(
        run("search_archived_messages", tables, searches="CÔTE, rain|...").drop(
            "sent_at"
        ),
        [("CÔTE, rain", 1, 0, 2, 1, math.log(2) * 2.2 * 2 / 3.2)],
    )
