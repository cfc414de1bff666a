import math

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.functions import numeric, times
from gustline.functions.names import fold_name
from tests.support.messy import INVALID_TIMESTAMPS
from tests.support.tables import apply_column_function, epoch_to_datetime


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
@example([0.0004, 7.0, -3.25, 1e7, 1e-7, 2e23, 5e-324, 0.1 + 0.2, 0.002, -0.0])
def test_plain_decimal_returns_shortest_round_trip_string(spark, values):
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert (
        apply_column_function(spark, numeric.plain_decimal, "double", values)
        == expected
    )


def test_integer_division_is_exact_for_positive_and_negative_values(spark):
    values = [-901, -900, -1, 0, 1, 900, 901, 2**62 + 1]

    def floor_and_ceil_div(value):
        return F.array(numeric.floor_div(value, 900), numeric.ceil_div(value, 900))

    assert apply_column_function(spark, floor_and_ceil_div, "bigint", values) == [
        [v // 900, -(-v // 900)] for v in values
    ]


@given(st.lists(st.integers(-62_135_596_800, times.MAX_EPOCH_S), min_size=50))
def test_format_epoch_uses_utc_and_round_trips(spark, epochs):
    formatted = apply_column_function(spark, times.format_epoch, "bigint", epochs)
    assert formatted == [
        str(epoch_to_datetime(epoch).replace(tzinfo=None)) for epoch in epochs
    ]
    assert (
        apply_column_function(spark, times.parse_epoch, "string", formatted) == epochs
    )


def test_malformed_timestamps_parse_to_null(spark):
    assert set(
        apply_column_function(
            spark, times.parse_timestamp, "string", INVALID_TIMESTAMPS
        )
    ) == {None}


def test_fold_name_normalizes_accents_case_and_punctuation(spark):
    cases = {
        " Saint-Étienne ": "saint etienne",
        "ÉTANG  2": "etang 2",
        "İzmir": "izmir",
        "ﬁord №①": "fiord no1",
        "東町_北": "東町 北",
        "--": "",
        None: None,
    }
    assert apply_column_function(spark, fold_name, "string", cases) == list(
        cases.values()
    )
