"""Tests that approximate reports match the exact results within their stated error bounds."""

import pytest

from gustline.plans import monitoring, quality
from tests.support.comparison import collect_rows, run_sql, query_shared_table


def assert_within_rank_error(values, estimates, quantiles, relative_error):
    assert estimates == sorted(estimates)
    tolerance = relative_error * len(values) + 1
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_approx_archive_lag_is_within_rank_error(dataset):
    lag_query = """
        SELECT date_trunc('hour', arrived_at) AS hour_start,
            epoch_us(arrived_at) - epoch_us(sent_at) AS lag_us
        FROM archive_log WHERE sent_at IS NOT NULL"""
    groups = dict(
        list(
            run_sql(lag_query, dataset.data_dir)
            .to_pandas()
            .groupby("hour_start")["lag_us"]
        )
    )
    for hour, n_values, max_lag, *estimates in collect_rows(
        monitoring.approx_archive_lag(*dataset)
    ):
        values = groups.pop(hour)
        assert (n_values, max_lag) == (len(values), values.max())
        assert_within_rank_error(values, estimates, (0.5, 0.95, 0.99), 0.002)
    assert not groups


def test_approx_distinct_observations_is_within_tolerance(dataset):
    history_pdf = query_shared_table("keyed_history", dataset.data_dir)
    groups = {
        None: history_pdf,
        **dict(list(history_pdf.groupby(history_pdf["observed_at"].dt.date))),
    }
    for day, n_rows, *estimates in collect_rows(
        quality.approx_distinct_observations(*dataset)
    ):
        group = groups.pop(day)
        exact_counts = [
            group["region"].nunique(),
            len(group.drop_duplicates(["region", "dt"])),
        ]
        assert n_rows == len(group)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert not groups
