"""Tests for the wire format and strict JSON parsing. All malformed payloads are synthetic."""

from pyspark.sql import functions as F

from gustline.functions import wire
from gustline.functions.strict_json import is_json_object, parse_records
from tests.support.tables import apply_column_function


def parse_record_tuples(spark, payloads):
    def parse(payload):
        return parse_records(payload, "struct<a: int, b: double>")

    return [
        parsed and [record and tuple(record.values()) for record in parsed]
        for parsed in apply_column_function(spark, parse, "string", payloads)
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = {
        '[{"a": 1.5, "b": 2}, {"a": 3, "b": 4}]': [(None, 2.0), (3, 4.0)],
        '[{"a": "7", "b": 2}]': [(None, 2.0)],
        '[{"a": 2147483648, "b": 2}]': [(None, 2.0)],
        '[{"a": {"b": 9}, "b": 2}]': [(None, 2.0)],
        '[{"a": 1, "b": "NaN"}]': [(1, None)],
        '[{"A": 1, "z": 1}, null]': [(None, None), None],
        ' {"a": 1}': [(1, None)],
        "[]": [],
    }
    assert parse_record_tuples(spark, cases) == list(cases.values())


def test_malformed_or_non_object_records_parse_to_null(spark):
    payloads = [
        None,
        "",
        "oops",
        "null",
        "7",
        '[{"a": 1}, 5]',
        '[{"a": 1}',
        "[] []",
        "{},{}",
        "[[]]",
    ]
    assert parse_record_tuples(spark, payloads) == [None] * len(payloads)


def test_is_json_object_requires_single_complete_object(spark):
    cases = {
        "{}": True,
        ' {"a": [1]}\n': True,
        '{"a": 1}}': False,
        "[{}]": False,
        None: False,
    }
    assert apply_column_function(spark, is_json_object, "string", cases) == list(
        cases.values()
    )


def test_rejects_json_injection_into_parser_wrapper(spark):
    suffixes = [
        '],"x":[1',
        '],"x":[',
        '],"content":[{}',
        ']},{"content":[{}',
        '],"end":null}',
    ]
    payloads = ['{"a":1}' + suffix for suffix in suffixes]
    assert parse_record_tuples(spark, payloads) == [None] * len(payloads)
    assert not any(apply_column_function(spark, is_json_object, "string", payloads))


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    cases = {b"caf\xc3\xa9": "café", b"\xff\xfex": "��x", b"\xe2\x82": "�", b"": ""}
    assert apply_column_function(spark, wire.decode_message, "binary", cases) == list(
        cases.values()
    )


def test_reply_items_requires_array_of_objects(spark):
    cases = {
        '{"predictions": [{}, {"temperature": "warm"}]}': 2,
        '{"predictions": []}': 0,
        '{"predictions": [{}, null]}': None,
        '{"predictions": {}}': None,
        '[{"predictions": []}]': None,
    }

    def count_items(body):
        return F.array_size(wire.reply_items(F.lit(200), body))

    assert apply_column_function(spark, count_items, "string", cases) == list(
        cases.values()
    )


def test_preserves_extra_prediction_fields_and_their_types(spark):
    cases = {
        '{"predictions":[{"temperature": 1, "region": "x"}]}': [None],
        '{"predictions":[{"low": 1.5, "n" : ["7"]}, {}]}': [
            '{"low":1.5,"n":["7"]}',
            None,
        ],
        '{"predictions":[{"my_model": "m", "model": "m"}]}': ['{"my_model":"m"}'],
        '{"predictions":[{"predictions": 2}]}': ['{"predictions":2}'],
        '{"took": 3, "predictions": [{"model": "m"}]}': [None],
        '{"took": 3}': None,
    }

    def extract_other_fields(body):
        return wire.reply_predictions(F.lit(200), body)["other_fields"]

    assert apply_column_function(spark, extract_other_fields, "string", cases) == list(
        cases.values()
    )


def test_url_appends_query_params_and_requires_finite_coordinates(spark):
    def build_url(lat):
        station_url = wire.build_station_url(
            "https://weather.example/?v=3", lat, F.lit(7.0), "metric"
        )
        return wire.build_request_url(station_url, F.lit(60))

    assert apply_column_function(
        spark, build_url, "double", [0.0004, float("nan"), None]
    ) == [
        "https://weather.example/?v=3&lat=0.0004&lon=7.0&units=metric&dt=60",
        None,
        None,
    ]
