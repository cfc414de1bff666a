"""Tests for the forecast models. All forecast service responses are synthetic."""

import json

import pandas as pd
import pytest

from gustline.forecasting import models
from tests.support.comparison import assert_rows_equal, collect_records
from tests.support.services import counting_service
from tests.support.tables import T0, epoch_to_datetime, create_df, format_epoch

POINTS_SCHEMA = "region string, dt bigint, temp double, lat double, lon double"


def collect_model_outcomes(model, spark, points):
    """Run the model and return a mapping of region to (prediction tuples, error)."""
    return {
        row["region"]: (
            [tuple(item.values()) for item in row["predictions"] or []],
            row["error"],
        )
        for row in collect_records(
            model(create_df(spark, POINTS_SCHEMA, points), ["region"])
        )
    }


def test_linear_trend_extrapolates_or_falls_back_to_mean(spark):
    points = [
        ("line", T0 - 660, 27.0),
        ("line", T0, 27.66),
        ("flat", T0, 1.0),
        ("flat", T0, 2.0),
    ]
    df = create_df(spark, "region string, dt bigint, temp double", points)
    assert_rows_equal(
        models.explode_forecast_steps(models.LinearTrend(steps=2)(df, ["region"])),
        [
            ("line", 1, epoch_to_datetime(T0 + 900), 28.56, 2),
            ("line", 2, epoch_to_datetime(T0 + 1_800), 29.46, 2),
            ("flat", 1, epoch_to_datetime(T0 + 900), 1.5, 2),
            ("flat", 2, epoch_to_datetime(T0 + 1_800), 1.5, 2),
        ],
    )


def test_series_model_sorts_input_and_isolates_failures(spark):
    def last_plus_latitude(latitude, longitude, series):
        if latitude is None:
            raise ValueError("nowhere")
        last = series.tail(1)
        forecast_at = last.ds + pd.Timedelta("1h")
        return pd.DataFrame(
            {"timestamp": forecast_at, "temperature": last.y + latitude, "low": 1.5}
        )

    points = [("good", T0 + 5, 3.0, 20.0, 1.0), ("good", T0, 9.0, 10.0, 1.0)]
    points += [
        ("bad", T0, 1.0, None, None),
        *(("long", T0 - i, 4.0, 1.0, 1.0) for i in range(3)),
    ]
    model = models.SeriesModel(last_plus_latitude, "mine")
    assert collect_model_outcomes(model, spark, points) == {
        "good": ([(format_epoch(T0 + 3_605), 13.0, "mine", '{"low":1.5}')], None),
        "bad": ([], "ValueError: nowhere"),
        "long": ([(format_epoch(T0 + 3_600), 5.0, "mine", '{"low":1.5}')], None),
    }


@pytest.fixture
def remote():
    """Provide a remote model whose stub service sums its inputs, or fails at certain latitudes."""

    def send(url, payload, timeout_s):
        request = json.loads(payload)
        if request["latitude"] == 3:
            raise TimeoutError
        data = request["data"]
        prediction = {
            "timestamp": data[-1]["ds"],
            "temperature": sum(point["y"] for point in data),
        }
        error_responses = {1: (503, "busy"), 2: (200, "<html>")}
        return error_responses.get(
            request["latitude"], (200, json.dumps({"predictions": [prediction]}))
        )

    return models.RemoteModel("https://f.example", models.HttpClient(send=send))


def test_remote_model_reports_each_failure_type(spark, remote):
    points = [(f"at {lat}", T0, 5.0, lat, 0.0) for lat in (0, 1, 2, 3, None)]
    assert collect_model_outcomes(remote, spark, points) == {
        "at 0": ([(format_epoch(T0), 5.0, None, None)], None),
        "at 1": ([], "status 503: busy"),
        "at 2": ([], "bad reply: <html>"),
        "at 3": ([], "no answer: TimeoutError"),
        "at None": ([], "no position"),
    }


def make_single_series(spark, n_points):
    columns = (
        "'long' AS region",
        f"{T0} - id AS dt",
        "1d AS temp",
        "0d AS lat",
        "0d AS lon",
    )
    return spark.range(n_points).selectExpr(*columns)


def test_series_model_receives_large_series_in_full(spark):
    def count_points(latitude, longitude, series):
        return pd.DataFrame(
            {"timestamp": series.ds.tail(1), "temperature": len(series)}
        )

    outcomes = models.SeriesModel(count_points)(
        make_single_series(spark, 2_000_001), ["region"]
    )
    assert_rows_equal(
        models.explode_forecast_steps(outcomes),
        [("long", 1, epoch_to_datetime(T0), 2_000_001.0, 2_000_001)],
    )


def test_remote_model_sends_large_series_in_one_request(spark):
    model = models.RemoteModel("https://f.example", counting_service())
    outcomes = model(make_single_series(spark, 200_001), ["region"])
    assert_rows_equal(
        models.explode_forecast_steps(outcomes),
        [("long", 1, epoch_to_datetime(T0), 200_001.0, 200_001)],
    )
