import json

from gustline.operators import series
from tests.support.comparison import assert_rows_equal, collect_records
from tests.support.tables import T0, create_df, format_epoch

POINTS_SCHEMA = "region string, dt bigint, temp double, lat double, lon double"


def test_request_uses_first_complete_coordinates_and_preserves_null_values(spark):
    points = [
        ("a", T0 + 2, 5.0, 3.0, 4.0),
        ("a", T0, None, 9.0, None),
        ("b", T0, 1.0, None, 1.0),
    ]
    with_coordinates, without_coordinates = collect_records(
        series.collect_series(
            create_df(spark, POINTS_SCHEMA, points), ["region"], ["dt"]
        )
    )
    assert json.loads(with_coordinates["request"]) == {
        "latitude": 3.0,
        "longitude": 4.0,
        "data": [
            {"ds": format_epoch(T0), "y": None},
            {"ds": format_epoch(T0 + 2), "y": 5.0},
        ],
    }
    assert without_coordinates["request"] is None


def test_long_series_builds_single_request_from_fragments(as_if_large):
    points_df = create_df(
        as_if_large,
        POINTS_SCHEMA,
        [("a", T0 + i, i / 2, i + 1.0, 2.0) for i in range(25)],
    )
    (record,) = collect_records(series.collect_series(points_df, ["region"], ["dt"]))
    expected_data = [{"ds": format_epoch(T0 + i), "y": i / 2} for i in range(25)]
    assert json.loads(record["request"]) == {
        "latitude": 1.0,
        "longitude": 2.0,
        "data": expected_data,
    }
    fragments_df = series.build_request_fragments(points_df, ["region"], ["dt"])
    assert_rows_equal(fragments_df.select("first_pos"), [(0,), (7,), (14,), (21,)])
    assert_rows_equal(
        series.unpack_requests(fragments_df, ["region"]),
        [("a", i, 1.0, 2.0, format_epoch(T0 + i), i / 2) for i in range(25)],
    )
