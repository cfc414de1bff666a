"""Test that every partitioning strategy gives the same results as processing a series sequentially."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from gustline.operators.ordered import (
    BLOCK,
    Ordered,
    preceding_aggregate,
    with_bounded_window_columns,
    series_aggregate,
    running_aggregate,
)
from gustline.operators.skew import group_limit
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.tables import create_df

PARTITION_STRATEGIES = {
    "in_blocks": lambda rows: Ordered.in_blocks(rows, ["key"], "at", 7),
    "by_range": lambda rows: Ordered.by_range(rows, ["key"], ["at"]),
    "balanced": lambda rows: Ordered.balanced(rows, ["key"], ["at"]),
}


def _generate_series(size):
    rng = Random(size)
    times = sorted(rng.sample(range(-150, 150), size))
    return [
        (time, 1 if time > 60 else rng.choice((1, 1, 1, 5, None))) for time in times
    ]


SERIES = {
    "hot": _generate_series(200),
    None: _generate_series(40),
    "short": _generate_series(5),
    "single": _generate_series(1),
}


@pytest.fixture(scope="module")
def rows(as_if_large):
    points = [(key, *point) for key, series in SERIES.items() for point in series]
    return create_df(as_if_large, "key string, at bigint, value bigint", points)


@pytest.fixture(scope="module", params=PARTITION_STRATEGIES)
def ordered(request, rows):
    return PARTITION_STRATEGIES[request.param](rows)


def test_no_block_exceeds_group_limit(ordered, as_if_large):
    block_sizes_df = ordered.rows.groupBy("key", BLOCK).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] <= group_limit(as_if_large)


def test_running_aggregates(ordered):
    result_df = ordered.running(
        seq=running_aggregate(F.sum, F.lit(1)),
        high=preceding_aggregate(F.max, "value"),
        total=series_aggregate(F.sum, "at"),
    )
    expected = []
    for key, series in SERIES.items():
        for index, (time, value) in enumerate(series):
            preceding_max = max(
                (v for _, v in series[:index] if v is not None), default=None
            )
            expected.append(
                (key, time, value, index + 1, preceding_max, sum(t for t, _ in series))
            )
    assert_rows_equal(result_df, expected)


def test_with_next_adds_following_row(ordered):
    expected = [
        (key, time, next_time)
        for key, series in SERIES.items()
        for (time, _), (next_time, _) in zip(series, [*series[1:], (None, None)])
    ]
    assert_rows_equal(
        ordered.with_next().select("key", "at", F.col("next.at").alias("to")), expected
    )


def test_filter_pushdown_matches_post_filtering(ordered):
    is_gap = F.col("next.at") - F.col("at") > 2
    is_long = F.col("n_rows") > 2
    assert_rows_equal(
        ordered.with_next(where=is_gap),
        collect_rows(ordered.with_next().filter(is_gap)),
    )
    all_runs_df = ordered.runs("value").rows
    assert_rows_equal(
        ordered.runs("value", where=is_long).rows,
        collect_rows(all_runs_df.filter(is_long)),
    )


def test_runs_span_block_boundaries(ordered):
    result_df = ordered.runs("value").rows.selectExpr(
        "key", "first.at", "n_rows", "last.at AS last_at", "next.at AS next_at"
    )
    expected = []
    for key, series in SERIES.items():
        runs = [
            [time for time, _ in run]
            for _, run in groupby(series, lambda point: point[1])
        ]
        for times, next_times in zip(runs, [*runs[1:], [None]]):
            expected.append((key, times[0], len(times), times[-1], next_times[0]))
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("cut", PARTITION_STRATEGIES)
def test_values_at_weighted_ranks(rows, cut):
    weighted = PARTITION_STRATEGIES[cut](rows.fillna(2))
    result_df = weighted.at_ranks(
        "value", middle=lambda n: F.ceil(n / 2), last=lambda n: n
    )
    expected = []
    for key, series in SERIES.items():
        times = [time for time, value in series for _ in range(value or 2)]
        expected.append((key, len(times), times[(len(times) - 1) // 2], times[-1]))
    assert_rows_equal(result_df, expected)


def test_bounded_window_includes_all_rows_in_range(rows):
    def count_nearby(window):
        return {"n": F.count("*").over(window.orderBy("at").rangeBetween(-9, 9))}

    result_df = with_bounded_window_columns(rows, ["key"], "at", 9, 20, count_nearby)
    expected = [
        (key, time, value, sum(abs(other_time - time) <= 9 for other_time, _ in series))
        for key, series in SERIES.items()
        for time, value in series
    ]
    assert_rows_equal(result_df, expected)
