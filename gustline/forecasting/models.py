"""Interchangeable forecast models.

A model takes points (`dt`, `temp`, `lat`, `lon`) and the key columns that identify each series.
It returns one result row per series: the keys, `n_points`, its `predictions` and any `error`.
One series' failure never affects another.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline import schemas
from gustline.functions.times import format_epoch, parse_iso_timestamp
from gustline.functions.wire import reply_predictions
from gustline.operators.series import collect_series
from gustline.session import checkpoint_to_shared_folder
from gustline.sources.http_client import HttpClient

ForecastModel = Callable[[DataFrame, Sequence[str]], DataFrame]

OUTCOME_SCHEMA = (
    f"n_points bigint, predictions array<{schemas.PREDICTION}>, error string"
)

_POINT_COLUMNS = ["dt", "temp", "lat", "lon"]


@dataclass(frozen=True)
class LinearTrend:
    """Extrapolates each series' least-squares line; the slope is zero if all timestamps are equal.

    The fit is a plain aggregation, so a series may have any length.
    """

    steps: int = 4
    step_s: int = schemas.POLL_INTERVAL_S
    name: str = "trend"

    def __call__(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        slope = F.when(F.min("dt") < F.max("dt"), F.regr_slope("temp", "dt")).otherwise(
            0.0
        )
        fits = points.groupBy(*keys).agg(
            F.count("*").alias("n_points"),
            F.max("dt").alias("last_dt"),
            F.avg("dt").alias("mean_dt"),
            F.avg("temp").alias("mean_temp"),
            slope.alias("slope"),
        )

        def build_prediction(horizon_s: Column) -> Column:
            dt = F.col("last_dt") + horizon_s
            temperature = F.col("mean_temp") + F.col("slope") * (dt - F.col("mean_dt"))
            return F.struct(
                format_epoch(dt).alias("timestamp"),
                temperature.alias("temperature"),
                F.lit(self.name).alias("model"),
                F.lit(None).cast("string").alias("other_fields"),
            )

        horizons = F.lit([self.step_s * step for step in range(1, self.steps + 1)])
        return fits.select(
            *keys,
            "n_points",
            F.transform(horizons, build_prediction).alias("predictions"),
            F.lit(None).cast("string").alias("error"),
        )


@dataclass(frozen=True)
class SeriesModel:
    """Runs any Python function on each series, in parallel on the executors.

    `function(latitude, longitude, series)` receives the first known position (or None, None) and a
    pandas DataFrame of `ds` (naive UTC) and `y` in time order. It returns a DataFrame with
    `timestamp`, `temperature` and any extra columns. Each series is passed in full, so the longest
    must fit in a task's memory, at about 100 bytes per point. Any exception the function raises,
    including MemoryError, is recorded as that series' `error`.
    """

    function: Callable[[float | None, float | None, pd.DataFrame], pd.DataFrame]
    name: str = "custom"

    def __call__(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        key_fields = points.select(*keys).schema.toNullable()
        schema = StructType([*key_fields, *StructType.fromDDL(OUTCOME_SCHEMA)])
        arrow_schema = to_arrow_schema(schema)

        def forecast_series(series: pa.Table) -> pa.Table:
            (key,) = series.select(list(keys)).slice(0, 1).to_pylist()
            return pa.Table.from_pylist([key | self._outcome(series)], arrow_schema)

        return (
            points.select(*keys, *_POINT_COLUMNS)
            .groupBy(*keys)
            .applyInArrow(forecast_series, schema)
        )

    def _outcome(self, series: pa.Table) -> dict:
        try:
            points = (
                series.select(_POINT_COLUMNS).to_pandas().sort_values(_POINT_COLUMNS)
            )
            return {"n_points": len(series), "predictions": self._predictions(points)}
        except Exception as error:
            return {
                "n_points": len(series),
                "error": f"{type(error).__name__}: {error}",
            }

    def _predictions(self, points: pd.DataFrame) -> list[tuple]:
        lat, lon = next(
            points[["lat", "lon"]].dropna().itertuples(index=False), (None, None)
        )
        times = points["dt"].to_numpy().astype("datetime64[s]")
        forecast = self.function(
            lat, lon, pd.DataFrame({"ds": times, "y": points["temp"].array})
        )
        formatted_times = pd.to_datetime(forecast["timestamp"], utc=True).dt.strftime(
            "%Y-%m-%d %H:%M:%S"
        )
        times = (None if pd.isna(text) else text for text in formatted_times)
        values = (
            y if np.isfinite(y) else None for y in forecast["temperature"].astype(float)
        )
        return list(
            zip(times, values, repeat(self.name), _serialize_extra_fields(forecast))
        )


def _serialize_extra_fields(forecast: pd.DataFrame) -> Iterable[str | None]:
    extra_fields = forecast.drop(columns=["timestamp", "temperature"])
    if extra_fields.empty:
        return repeat(None)
    return extra_fields.to_json(
        orient="records", lines=True, date_format="iso"
    ).splitlines()


@dataclass(frozen=True)
class RemoteModel:
    """Calls a forecast service: one GET per series, with its position and points as JSON."""

    endpoint: str
    client: HttpClient = HttpClient()

    def __call__(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        requests = collect_series(
            checkpoint_to_shared_folder(points.select(*keys, *_POINT_COLUMNS)),
            keys,
            _POINT_COLUMNS,
        )
        request = F.col("request")
        replies = self.client.call(
            requests, F.when(request.isNotNull(), self.endpoint), request
        )
        error = (
            F.when(request.isNull(), "no position")
            .when(F.col("status").isNull(), F.concat(F.lit("no answer: "), "failure"))
            .when(
                F.col("status") != 200,
                F.format_string("status %d: %s", "status", "body"),
            )
            .when(F.col("items").isNull(), F.format_string("bad reply: %s", "body"))
        )
        parsed = replies.withColumn("items", reply_predictions("status", "body"))
        predictions = F.coalesce("items", F.array()).alias("predictions")
        return parsed.select(*keys, "n_points", predictions, error.alias("error"))


def explode_forecast_steps(results: DataFrame) -> DataFrame:
    """Explode results keyed by `region` into one row per prediction, numbered by `step` from 1."""
    exploded = results.select(
        "region", "n_points", F.posexplode("predictions").alias("pos", "item")
    )
    return exploded.select(
        "region",
        (F.col("pos") + 1).alias("step"),
        parse_iso_timestamp("item.timestamp").alias("forecast_at"),
        F.col("item.temperature").alias("temperature"),
        "n_points",
    )


def get_failed_forecasts(results: DataFrame) -> DataFrame:
    """Return the series on which the model failed, each with its `error`."""
    return results.where(F.col("error").isNotNull()).drop("predictions")
