"""Tests for the root-cause reports, with expected results computed by hand."""

import json

from gustline.forecasting.evaluation import compute_skill_by_model
from gustline.reports.faults import grade_points
from gustline.reports.feeds import classify_delays
from gustline.reports.hazards import find_hazard_episodes
from gustline.reports.services import cycles_lost_by_station
from tests.support.comparison import assert_rows_equal
from tests.support.tables import (
    T0,
    epoch_to_datetime,
    create_df,
    make_history_rows,
    format_epoch,
)


def test_classifies_each_delay_by_cause(spark):
    deliveries = [(0, 0, 0), (1, 900, 2_000), (2, 4_000, 4_000), (5, 6_700, 6_700)]
    log_rows = [
        (
            offset,
            1,
            offset,
            epoch_to_datetime(T0 + sent_s),
            epoch_to_datetime(T0 + arrived_s),
        )
        for offset, sent_s, arrived_s in deliveries
    ]
    other_feed_row = (
        9,
        2,
        0,
        epoch_to_datetime(T0 + 9_000),
        epoch_to_datetime(T0 + 9_000),
    )
    causes_df = classify_delays(
        create_df(spark, "archive_log", [*log_rows, other_feed_row])
    )
    assert_rows_equal(
        causes_df.select("last_seen", "n_skipped", "cause"),
        [
            (epoch_to_datetime(T0), 0, "archiver"),
            (epoch_to_datetime(T0 + 2_000), 0, "producer"),
            (epoch_to_datetime(T0 + 4_000), 2, "lost_messages"),
            (epoch_to_datetime(T0 + 6_700), 0, "unknown"),
        ],
    )


def test_outage_ending_in_redelivery_is_not_attributed_to_archiver(spark):
    deliveries = [(0, 0, 0), (0, 0, 5_000), (1, 5_001, 5_001), (1, 5_001, 9_000)]
    log_rows = [
        (
            row_id,
            1,
            offset,
            epoch_to_datetime(T0 + sent_s),
            epoch_to_datetime(T0 + arrived_s),
        )
        for row_id, (offset, sent_s, arrived_s) in enumerate(deliveries)
    ]
    causes_df = classify_delays(create_df(spark, "archive_log", log_rows)).select(
        "resumed_at", "cause"
    )
    assert_rows_equal(
        causes_df,
        [
            (epoch_to_datetime(T0 + 5_000), "producer"),
            (epoch_to_datetime(T0 + 9_000), "unknown"),
        ],
    )


def test_station_is_sole_cause_only_if_no_other_station_failed(spark):
    outcomes = {1: ("ok", "ok"), 2: ("bad_body", "ok"), 3: ("no_answer", "http_error")}
    calls = [
        (1, cycle_id, *call)
        for cycle_id, pair in outcomes.items()
        for call in enumerate(pair)
    ]
    responses_df = create_df(
        spark, "feed_id int, cycle_id int, station_id int, outcome string", calls
    )
    lost_cycles_df = cycles_lost_by_station(responses_df, expected=2)
    assert_rows_equal(
        lost_cycles_df.select("station_id", "n_dropped", "n_sole_cause"),
        [(0, 2, 1), (1, 1, 0)],
    )


def test_hazard_episode_spans_short_gaps_and_ignores_isolated_and_out_of_range_readings(
    spark,
):
    temps = {0: -1.0, 900: 2.0, 3_600: -4.0, 7_201: -9.0, 20_000: 293.0, 22_000: 294.0}
    rows = make_history_rows(
        ("a", T0 + elapsed_s, temp) for elapsed_s, temp in temps.items()
    )
    episodes_df = find_hazard_episodes(create_df(spark, "weather_history", rows))
    assert_rows_equal(
        episodes_df,
        [("a", "frost", epoch_to_datetime(T0), epoch_to_datetime(T0 + 3_600), -4.0)],
    )


def test_flags_spikes_and_repeats_of_frozen_value_across_midnight(spark):
    series = [
        (1.0, "good"),
        (9.0, "spike"),
        (2.0, "good"),
        *[(2.0, "frozen")] * 4,
        (3.0, "good"),
    ]
    points = [(T0 + 1_800 * step, *point) for step, point in enumerate(series, -4)]
    history_df = create_df(
        spark,
        "weather_history",
        make_history_rows(("a", dt, temp) for dt, temp, _ in points),
    )
    graded_df = grade_points(history_df).select("observed_at", "grade")
    assert_rows_equal(
        graded_df, [(epoch_to_datetime(dt), grade) for dt, _, grade in points]
    )


def test_skill_baseline_excludes_observations_after_request_time(spark):
    points = [("a", T0 - 600, 10.0), ("a", T0 + 1, 14.0), ("a", T0 + 3_600, 14.0)]
    prediction = {
        "timestamp": format_epoch(T0 + 3_600),
        "temperature": 13.0,
        "model": "m",
    }
    reply = (
        1,
        "a",
        epoch_to_datetime(T0),
        200,
        json.dumps({"predictions": [prediction]}),
    )
    history_df = create_df(spark, "weather_history", make_history_rows(points))
    skill_df = compute_skill_by_model(
        create_df(spark, "forecast_replies", [reply]), history_df
    )
    assert_rows_equal(skill_df, [("m", 1, 1, 1.0, 4.0, 0.75)])
