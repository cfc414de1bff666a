"""Test that neighbour medians shuffle only the values a site can use and split large neighbourhoods."""

import re

import pytest

from gustline.operators.neighbourhoods import with_neighbour_median
from tests.support.comparison import assert_rows_equal
from tests.support.plans import recorded_plans
from tests.support.tables import epoch_to_datetime, create_df


def medians(spark, rows):
    df = create_df(spark, "lat double, lon double, hour int, value double", rows)
    return with_neighbour_median(df, 50_000)


def test_shuffle_excludes_values_outside_site_active_hours(spark, capsys):
    long_lived_rows = [(0.0, 0.0, hour, 1.0) for hour in range(100)]
    single_hour_rows = [(0.0, n / 20, 50, 2.0) for n in range(1, 8)]
    result_df = medians(spark, long_lived_rows + single_hour_rows)
    assert len(result_df.collect()) == 107
    result_df.explain("formatted")
    shuffle_row_counts = map(
        float, re.findall(r"rowCount=([\d.E+]+)", capsys.readouterr().out)
    )
    assert max(shuffle_row_counts) == 107 + 7 * 8


@pytest.mark.parametrize(("rows_per_site", "is_large"), [(3, False), (4, True)])
def test_neighbour_values_are_materialized_and_range_partitioned_only_when_large(
    as_if_large, rows_per_site, is_large
):
    rows = [(0.0, lon, 0, float(n)) for lon in (0.0, 0.1) for n in range(rows_per_site)]
    with recorded_plans(as_if_large) as run:
        plans = run(medians, rows).plans
    assert bool(re.search(r"ExistingRDD\[.*value#.*other#", plans)) == is_large
    assert ("rangepartitioning" in plans) == is_large


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_neighbour_median_handles_duplicates_and_null_hours(request, session):
    rows = [(0.0, 0.0, 1, 1.0)] * 2 + [(0.0, 0.1, 1, 5.0), (0.0, 0.0, 2, 6.0)]
    rows += [(0.0, 0.0, None, 7.0), (0.0, 0.2, None, 8.0), (None, None, 1, 9.0)]
    expected = [(2, 3.0), (2, 3.0), (2, 1.0), (0, None), (1, 8.0), (1, 7.0)]
    assert_rows_equal(
        medians(request.getfixturevalue(session), rows),
        [(*row, *neighbour_stats) for row, neighbour_stats in zip(rows, expected)],
    )
