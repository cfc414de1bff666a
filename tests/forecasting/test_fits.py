"""Validate fitted models against single-node NumPy references or held-out hours."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.forecasting import clustering, pooled, robust
from gustline.forecasting.gap_filling import estimate_missing_hours
from gustline.functions.times import parse_epoch
from gustline.operators.skew import GROUP_LIMIT_SETTING
from gustline.plans import forecasts
from gustline.sources.inputs import read_table
from tests.support.comparison import (
    assert_rows_equal,
    collect_records,
    collect_rows,
    query_shared_table,
)
from tests.support.tables import T0, epoch_to_datetime, create_df, make_history_rows


def cycle_design_matrix(dt, origin):
    days = np.asarray(dt) / 86_400
    harmonics = [
        trig_fn(k * math.tau * (days % 1))
        for k in (1, 2)
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack([np.ones_like(days), days - origin / 86_400, *harmonics])


def test_daily_cycle_matches_least_squares_fit(dataset):
    expected = []
    for region, points in query_shared_table("points", dataset.data_dir).groupby(
        "region"
    ):
        dt = points["dt"]
        last_dt = int(points["dt"].max())
        if (dt // 3_600 % 24).nunique() >= 20:
            coefficients, (rss,), *_ = np.linalg.lstsq(
                cycle_design_matrix(dt, last_dt), points["temp"]
            )
            for step in range(1, 25):
                (prediction,) = (
                    cycle_design_matrix([last_dt + step * 3_600], last_dt)
                    @ coefficients
                )
                rmse = math.sqrt(rss / len(dt))
                expected.append(
                    (
                        region,
                        step,
                        epoch_to_datetime(last_dt + step * 3_600),
                        prediction,
                        rmse,
                    )
                )
    assert expected
    assert_rows_equal(forecasts.daily_cycle_forecast(*dataset), expected)


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5).sum()


def minimize_convex(objective, low=-400.0, high=400.0):
    """Return the minimum value of a convex function using ternary search."""
    while high - low > 1e-4:
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def min_huber_loss(x, y):
    return minimize_convex(
        lambda slope: minimize_convex(
            lambda intercept: huber_loss(y - intercept - slope * x)
        )
    )


def test_robust_trend_minimizes_huber_loss(dataset):
    history = query_shared_table("keyed_history", dataset.data_dir).sort_values(
        "doc_id"
    )
    history = history[np.isfinite(history["temp"])].drop_duplicates(
        ["region", "dt"], keep="last"
    )
    points_by_region = {
        region: points
        for region, points in history.groupby("region")
        if len(points) >= 10
    }
    trends = collect_records(forecasts.robust_temperature_trend(*dataset))
    assert sorted(trend["region"] for trend in trends) == sorted(points_by_region)
    for trend in trends:
        dt, y = points_by_region[trend["region"]][["dt", "temp"]].to_numpy().T
        x = (dt - dt.min()) / np.ptp(dt)
        assert trend["n_points"] == len(y)
        assert (trend["first_at"], trend["last_at"]) == (
            epoch_to_datetime(dt.min()),
            epoch_to_datetime(dt.max()),
        )
        fitted = trend["start_temp"] * (1 - x) + trend["end_temp"] * x
        assert trend["loss"] == pytest.approx(huber_loss(y - fitted))
        assert trend["loss"] <= 1.001 * min_huber_loss(x, y) + 1e-9


def make_series_with_outliers(n_points):
    """Build a synthetic series with every 40th value in kelvin and the first row dated 1970."""
    i = np.arange(n_points)
    dt = 1_711_300_000 + 30 * i
    y = 20 + 20 * i / n_points + 2 * np.sin(i) + 273 * (i % 40 == 1)
    return dt * (i > 0), y


@pytest.mark.parametrize("group_limit", [200_000, 3_000])
def test_outlier_timestamp_does_not_stop_robust_fit_early(spark, group_limit):
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, group_limit)
    dt, y = make_series_with_outliers(20_000)
    rows = make_history_rows(("a", *point) for point in zip(dt.tolist(), y.tolist()))
    (trend,) = collect_records(
        robust.fit_robust_trend(create_df(session, "weather_history", rows))
    )
    x = (dt - dt[1]) / (dt[-1] - dt[1])
    assert trend["loss"] == pytest.approx(min_huber_loss(x, y), rel=0.001)
    fitted = np.interp(dt, dt[[0, -1]], [trend["start_temp"], trend["end_temp"]])
    assert trend["loss"] == pytest.approx(huber_loss(y - fitted))


def test_robust_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(robust, "_MAX_STEPS", 1)
    dt, y = make_series_with_outliers(20_000)
    with pytest.raises(RuntimeError, match="not converged"):
        robust.fit_huber_line(dt - np.median(dt), y, 1.0)


def test_regions_are_assigned_to_nearest_centroid(dataset):
    points = query_shared_table("points", dataset.data_dir).query("-180 <= lon <= 180")
    slots = (points["dt"] + points["lon"] * 240) // 10_800 % 8
    slot_means = (
        points.assign(slot=slots).pivot_table("temp", "region", "slot").dropna()
    )
    profiles = slot_means.sub(slot_means.mean(axis=1), axis=0)

    result = forecasts.cluster_regions_by_daily_cycle(*dataset).toArrow()
    actual = result.to_pandas().set_index("region").sort_index()
    centroids = profiles.groupby(actual["cluster"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(actual.index) == list(profiles.index)
    assert list(centroids.index) == [0, 1, 2]
    assert list(actual["cluster"]) == list(distances.argmin(axis=1))
    assert list(actual["distance"]) == pytest.approx(distances.min(axis=1), abs=1e-8)
    assert list(actual["daily_range"]) == pytest.approx(
        np.ptp(profiles.to_numpy(), axis=1)
    )

    repartitioned = read_table(*dataset, "weather_history").repartition(5)
    assert_rows_equal(clustering.cluster_regions(repartitioned), collect_rows(result))


def test_identical_profiles_share_a_cluster(spark):
    slopes = {"a": 1.0, "b": 1.0, "c": 1.0, "d": 2.0}
    points = [
        (region, T0 + 10_800 * i, i * slopes[region])
        for region in slopes
        for i in range(8)
    ]
    history = create_df(spark, "weather_history", make_history_rows(points, lon=0.0))
    clusters = [
        row["cluster"] for row in collect_records(clustering.cluster_regions(history))
    ]
    assert clusters in ([0, 0, 0, 1], [1, 1, 1, 0])


def hourly(data_dir):
    points = query_shared_table("points", data_dir)
    return points.groupby(["region", points["dt"] // 3_600])["temp"].mean().to_dict()


def test_pooled_model_predicts_every_held_out_hour(dataset):
    hourly_means = hourly(dataset.data_dir)
    cutoff = max(hour for _, hour in hourly_means) - 8
    result = forecasts.global_temperature_model(*dataset).toArrow()
    assert np.isfinite(result["predicted"]).all()
    assert_rows_equal(
        result.drop_columns("predicted"),
        [
            (
                region,
                epoch_to_datetime((hour + 3) * 3_600),
                hourly_means[region, hour + 3],
                baseline,
            )
            for (region, hour), baseline in hourly_means.items()
            if hour >= cutoff and (region, hour + 3) in hourly_means
        ],
    )


def test_pooled_model_beats_persistence_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    history = read_table(spark, sample_dir, "weather_history")
    result = pooled.train_and_test(history, str(tmp_path))
    metrics = result.selectExpr(
        "avg(abs(predicted - actual)) / avg(abs(baseline - actual))"
    )
    (mae_ratio,) = metrics.first()
    assert mae_ratio <= 0.9

    # The last three hours are only used as targets, so changing them must not affect predictions.
    last_origin = max(hour for _, hour in hourly(sample_dir)) - 3
    is_target = parse_epoch("timestamp") >= (last_origin + 1) * 3_600
    temp = F.when(is_target & F.col("temp").between(0, 60), -F.col("temp")).otherwise(
        F.col("temp")
    )
    perturbed_result = pooled.train_and_test(
        history.withColumn("temp", temp), str(tmp_path)
    )
    assert_rows_equal(
        perturbed_result.drop("actual"), collect_rows(result.drop("actual"))
    )


def test_gap_filling_beats_forward_fill(spark, sample_dir):
    hourly_means = hourly(sample_dir)
    outage_start = max(hour for _, hour in hourly_means) - 20
    in_outage = parse_epoch("timestamp").between(
        outage_start * 3_600, (outage_start + 8) * 3_600 - 1
    )
    masked_regions = sorted(
        {region for region, hour in hourly_means if hour == outage_start - 1}
    )[::4]
    history = read_table(spark, sample_dir, "weather_history")
    estimates = estimate_missing_hours(
        history.where(~(in_outage & F.col("region").isin(masked_regions)))
    )

    errors = []
    for region, hour_start, estimate, _ in collect_rows(estimates):
        actual = hourly_means.get((region, hour_start.timestamp() // 3_600))
        if actual is not None:
            errors.append(
                (
                    abs(estimate - actual),
                    abs(hourly_means[region, outage_start - 1] - actual),
                )
            )
    gap_fill_mae, forward_fill_mae = np.mean(errors, axis=0)
    assert len(errors) >= 4 * len(masked_regions)
    assert gap_fill_mae < forward_fill_mae / 2
