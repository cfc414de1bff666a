"""Test that an oversized day does not affect the messages or how other days are encoded."""

import json
import re

import pytest

from gustline.maintenance.weather import republish
from gustline.plans.upkeep import republish_history
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.plans import recorded_plans
from tests.support.tables import (
    T0,
    append_parquet_file,
    epoch_to_datetime,
    create_df,
    make_history_rows,
    format_epoch,
)


@pytest.fixture
def data_dir(spark, tmp_path):
    hot_key_rows = make_history_rows(
        [("busy", T0 + 29 - i, float(i)) for i in range(30)]
    )
    # Synthetic bad data: a duplicate row, missing keys, and a NaN, which JSON can't represent.
    valid_row = {
        "doc_id": 99,
        "region": "quiet",
        "timestamp": format_epoch(T0),
        "temp": 1.0,
    }
    overrides = [
        {},
        {},
        {"region": None},
        {"timestamp": None},
        {"region": "", "temp": float("nan")},
    ]
    append_parquet_file(
        tmp_path,
        "weather_history",
        [*hot_key_rows, *(valid_row | override for override in overrides)],
    )
    return str(tmp_path)


def test_regular_and_oversized_days_each_use_one_full_scan(as_if_large, data_dir):
    with recorded_plans(as_if_large) as run:
        plans = run(republish_history, data_dir).plans
    exchanges_per_scan = [
        re.findall(r"Exchange (\w+)", plan_fragment)
        for plan_fragment, columns in re.findall(r"(?s)(.*?)Scan \w+ ?\[(.*?)\]", plans)
        if "timestamp#" in columns
    ]
    assert len(exchanges_per_scan) == 2
    assert ["hashpartitioning"] in exchanges_per_scan and [] in exchanges_per_scan


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_publishes_duplicates_and_skips_null_keys(request, session, data_dir):
    day = epoch_to_datetime(T0).date()
    assert_rows_equal(
        republish_history(request.getfixturevalue(session), data_dir),
        [
            ("busy", day, 0, 26, T0, T0 + 25, 26, 29.0),
            ("busy", day, 1, 4, T0 + 26, T0 + 29, 4, 3.0),
            ("quiet", day, 0, 2, T0, T0, 2, 1.0),
            ("", day, 0, 1, T0, T0, 0, None),
        ],
    )


def test_rerun_publishes_only_new_copies_of_heavily_duplicated_row(
    as_if_large, tmp_path
):
    initial_points = [("a", T0, 1.0)] * 10 + [("b", T0, 2.0)]
    for points in (initial_points, initial_points * 2):
        history_df = create_df(
            as_if_large, "weather_history", make_history_rows(points)
        )
        messages_df = republish(history_df, str(tmp_path)).select(
            "region", "chunk", "msg_value"
        )
    sizes = [
        (region, chunk, len(json.loads(value)))
        for region, chunk, value in collect_rows(messages_df)
    ]
    assert sizes == [("a", 0, 10), ("a", 1, 10), ("b", 0, 1), ("b", 1, 1)]
