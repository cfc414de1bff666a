"""Tests for name and JSON reports that plain SQL can't express. Malformed bodies are synthetic."""

from gustline.reports.messages import schema_drift
from gustline.reports.quality import name_variants
from gustline.reports.services import parse_typed_responses
from tests.support.comparison import assert_rows_equal
from tests.support.tables import T0, create_df, make_history_rows, make_message


def test_most_frequent_spelling_is_canonical_with_ties_broken_by_code_point(spark):
    counts = {
        "Añil": 2,
        "Añil": 2,
        " ANIL!": 1,
        "東町": 1,
        "東 町": 1,
        "?": 3,
        "": 1,
        None: 4,
    }
    points = [(name, T0, 1.0) for name, n_rows in counts.items() for _ in range(n_rows)]
    assert_rows_equal(
        name_variants(create_df(spark, "weather_history", make_history_rows(points))),
        [
            ("Añil", 2, "anil", 3, "Añil"),
            ("Añil", 2, "anil", 3, "Añil"),
            (" ANIL!", 1, "anil", 3, "Añil"),
            ("東町", 1, "東町", 1, "東町"),
            ("東 町", 1, "東 町", 1, "東 町"),
            ("?", 3, "", 1, "?"),
            ("", 1, "", 1, ""),
        ],
    )


def test_parse_typed_responses_handles_arrays_and_single_objects(spark):
    bodies = {
        1: '{"lat": 1, "data": [{"temp": 5, "weather": [{"id": 1, "main": "Rain"}, {"id": 2}]}]}',
        2: '{"data": {"temp": 6.5, "weather": []}, "lat": 2}',
        3: '{"lat": "north", "data": [{"temp": 7}, {"temp": 8}], "unknown": 1}',
        4: "{}",
        5: '{"lat": 1',
        6: None,
    }
    responses = [
        {"response_id": response_id, "status": 200, "body": body}
        for response_id, body in bodies.items()
    ]
    responses += [responses[0], {"response_id": 7, "status": 500, "body": bodies[1]}]
    parsed_df = parse_typed_responses(create_df(spark, "api_responses", responses))
    assert_rows_equal(
        parsed_df.select(
            "response_id", "lat", "data_temp", "data_weather_id", "data_weather_main"
        ),
        [
            (1, 1.0, 5.0, 2, "Rain"),
            (2, 2.0, 6.5, None, None),
            (3, None, 8.0, None, None),
            (4, None, None, None, None),
        ],
    )


def test_schema_drift_counts_only_last_value_of_duplicate_key(spark):
    payload = (
        b'[{"lat": "7", "lat": 7, "data_dt": 1e3, "data_dt ": -0, "lon": "\\"[1]"}]'
    )
    drift_df = schema_drift(
        create_df(spark, "topic_messages", [make_message(1, 0, T0, payload)])
    )
    assert_rows_equal(
        drift_df.select("field_name", "kind", "n_values", "n_lost"),
        [
            ("lat", "integer", 1, 0),
            ("data_dt", "decimal", 1, 1),
            ("data_dt ", "integer", 1, 1),
            ("lon", "string", 1, 1),
        ],
    )
