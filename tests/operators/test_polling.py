import json

from pyspark.sql import functions as F

from gustline.operators import polling
from gustline.operators.nested import flatten
from tests.support.comparison import assert_rows_equal, collect_records
from tests.support.tables import T0, epoch_to_datetime, create_df


def poll_responses(spark, station_counts, failing):
    """Poll one cycle per feed. For stations in `failing`, the earlier reading's request returns HTTP 500."""
    stations = [
        (100 * feed + index, feed, f"Site {index}", 1.0, 2.0)
        for feed, n_stations in station_counts.items()
        for index in range(n_stations)
    ]
    cycles_df = create_df(
        spark,
        "poll_cycles",
        [(feed, feed, epoch_to_datetime(T0 + 0.9)) for feed in station_counts],
    )
    stations_df = create_df(spark, "stations", stations)
    requests_df = polling.plan_requests(
        stations_df, cycles_df, "https://weather.example"
    )

    def fake_transport(calls_df):
        should_fail = F.col("station_id").isin(failing) & (F.col("slot") == 1)
        body = F.format_string(
            '{"data": [{"dt": %d}], "extra": {"slot": %d}}', "dt", "slot"
        )
        return calls_df.withColumns(
            {"status": F.when(should_fail, 500).otherwise(200), "body": body}
        )

    return cycles_df, polling.fetch_readings(requests_df, fake_transport)


def test_cycle_validation_depends_only_on_reading_count(spark):
    cycles_df, responses_df = poll_responses(
        spark, {1: 13, 2: 13, 3: 14, 4: 14, 5: 0}, failing=[205, 400]
    )
    assert_rows_equal(
        polling.validate_cycles(cycles_df, responses_df).drop("feed_id"),
        [
            (1, 13, 0, 26, "published", None),
            (2, 13, 1, 24, "too_few", 205),
            (3, 14, 0, 28, "too_many", None),
            (4, 14, 1, 26, "published", 400),
            (5, 0, 0, 0, "too_few", None),
        ],
    )


def test_message_orders_complete_pairs_by_station_with_current_reading_first(spark):
    _, responses_df = poll_responses(spark, {1: 3}, failing=[101])
    messages_df = polling.build_cycle_messages(
        polling.tag_readings(polling.keep_successful_pairs(responses_df))
    )
    (message,) = collect_records(messages_df)
    assert json.loads(message["msg_value"]) == [
        {"data_dt": T0 - 660 * slot, "extra_slot": slot, "region_name": name}
        for name in ("Site 0", "Site 2")
        for slot in (0, 1)
    ]


def test_typed_columns_flatten_like_documents(spark):
    schema = """
        a struct<b: int>, a_b int, w array<struct<x: int, y: array<struct<id: int>>>>,
        t array<int>, m array<array<int>>"""
    populated_row = (
        {"b": 1},
        2,
        [{"x": 1, "y": [{"id": 7}, {"id": 8}]}, {"x": 3}],
        [1, 2],
        [[1], [2, 3]],
    )
    flattened_df = flatten(
        create_df(spark, schema, [populated_row, ({"b": 1}, None, [], [], None)])
    )
    assert flattened_df.columns == ["a_b", "w_x", "w_y_id", "t_", "m_"]
    assert_rows_equal(flattened_df, [(2, 3, 8, 2, [2, 3]), (1, None, None, None, None)])
