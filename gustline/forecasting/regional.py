"""Forecasts that are fitted to each region's own history."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.forecasting.models import ForecastModel, LinearTrend
from gustline.functions.numeric import floor_div
from gustline.functions.times import DAY_S, HOUR_S
from gustline.operators.least_squares import fit_least_squares, predict
from gustline.operators.observations import hourly_means, temperature_points


def forecast_regions(
    history: DataFrame, model: ForecastModel = LinearTrend()
) -> DataFrame:
    """Run `model` on each region's full time series and return the results."""
    return model(temperature_points(history, "lat", "lon"), ["region"])


def daily_cycle_forecast(
    history: DataFrame, hours: int = 24, min_coverage: int = 20
) -> DataFrame:
    """Forecast from a linear trend plus 24-hour and 12-hour harmonics, fitted by least squares.

    Regions with data in fewer than `min_coverage` of the day's 24 hours are dropped as unreliable.
    """
    hour_of_day = floor_div(F.pmod("dt", F.lit(DAY_S)), HOUR_S).cast("int")
    n_distinct_hours = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), hour_of_day))
    )
    fits = fit_least_squares(
        temperature_points(history),
        ["region"],
        _build_cycle_terms(F.col("dt")),
        F.col("temp"),
        F.max("dt").alias("last_dt"),
        n_distinct_hours.alias("coverage"),
    )
    steps = _explode_steps(fits.filter(F.col("coverage") >= min_coverage), hours)
    dt = F.col("last_dt") + F.col("step") * HOUR_S
    return steps.select(
        "region",
        "step",
        F.timestamp_seconds(dt).alias("forecast_at"),
        predict(F.col("fit"), _build_cycle_terms(dt)).alias("temperature"),
        F.col("rmse").alias("fit_rmse"),
    )


def _build_cycle_terms(dt: Column) -> list[Column]:
    angle = F.pmod(dt, F.lit(DAY_S)) * (math.tau / DAY_S)
    return [F.sin(angle), F.cos(angle), F.sin(2 * angle), F.cos(2 * angle), dt / DAY_S]


def forecast_holt_linear(
    history: DataFrame,
    hours: int = 6,
    level_weight: float = 0.5,
    trend_weight: float = 0.3,
) -> DataFrame:
    """Forecast each region's hourly means with Holt's linear smoothing, skipping missing hours.

    The recursion runs on hourly means, so a region has at most 24 values a day at any sample rate.
    """

    def build_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def update_state(state: Column, value: Column) -> Column:
        level = level_weight * value + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        trend = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return build_state(level, trend)

    ordered_means = F.sort_array(F.collect_list(F.struct("hour", "mean_temp")))[
        "mean_temp"
    ]
    by_region = hourly_means(temperature_points(history)).groupBy("region")
    series = by_region.agg(
        ordered_means.alias("means"),
        F.max("hour").alias("last_hour"),
        F.count("*").alias("n_hours"),
    )
    means = F.col("means")
    final_state = F.aggregate(
        F.slice(means, 2, F.size(means)),
        build_state(means[0], F.lit(0.0)),
        update_state,
    )
    steps = _explode_steps(series.withColumn("final", final_state), hours)
    return steps.select(
        "region",
        "step",
        F.timestamp_seconds((F.col("last_hour") + F.col("step")) * HOUR_S).alias(
            "forecast_at"
        ),
        (F.col("final.level") + F.col("step") * F.col("final.trend")).alias(
            "temperature"
        ),
        "n_hours",
    )


def _explode_steps(df: DataFrame, n_steps: int) -> DataFrame:
    return df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n_steps))))
