"""Forecast accuracy metrics, revision history and calibration from past errors."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.numeric import ceil_div
from gustline.functions.times import (
    DAY_S,
    HOUR_S,
    MAX_EPOCH_S,
    MICROS_PER_SECOND,
    format_epoch,
)
from gustline.operators.observations import temperature_points
from gustline.operators.ordered import Ordered, with_bounded_window_columns
from gustline.operators.replies import (
    ITEM_ORDER,
    predictions_with_valid_time,
    usable_forecasts,
)
from gustline.operators.skew import last_per_key, lookup_join
from gustline.schemas import POLL_INTERVAL_S, SAMPLE_OFFSETS_S
from gustline.session import checkpoint_to_shared_folder

MATCH_TOLERANCE_S = POLL_INTERVAL_S // 2


def with_observed_temperature(
    forecasts: DataFrame, history: DataFrame, tolerance_s: int = MATCH_TOLERANCE_S
) -> DataFrame:
    """Add `observed`: the region's temperature reading nearest to `dt`, within `tolerance_s`."""
    observed = find_nearest_temperatures(forecasts, history, tolerance_s, tolerance_s)
    return lookup_join(forecasts, observed, ["region", "dt"])


def find_nearest_temperatures(
    targets: DataFrame, history: DataFrame, lookback_s: int, lookahead_s: int
) -> DataFrame:
    """Return the nearest `observed` temperature within the limits per distinct `region` and `dt`.

    Ties go to the earlier point. This as-of join uses a union and a sort, so dense series and
    duplicate timestamps cause no row explosion. Only the required time range of `history` is read.
    """
    start, end = targets.select(
        format_epoch(F.min("dt") - lookback_s),
        format_epoch(F.least(F.max("dt") + lookahead_s, F.lit(MAX_EPOCH_S))),
    ).first()
    points = temperature_points(history.filter(F.col("timestamp").between(start, end)))
    lookup_keys = targets.select("region", "dt").distinct()
    timeline = points.unionByName(lookup_keys, allowMissingColumns=True)

    def find_adjacent_points(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": _find_nearest_point(window, -1, 0),
            "later": _find_nearest_point(window, 1, 0),
        }

    with_adjacent = with_bounded_window_columns(
        timeline,
        ["region"],
        "dt",
        max(lookback_s, lookahead_s),
        DAY_S,
        find_adjacent_points,
    )

    def build_candidate(name: str, limit_s: int) -> Column:
        distance = F.abs(F.col(name)["dt"] - F.col("dt")).alias("distance")
        return F.when(
            distance <= limit_s, F.struct(distance, F.col(name).alias("point"))
        )

    nearest_temp = F.least(
        build_candidate("earlier", lookback_s), build_candidate("later", lookahead_s)
    )["point"]["temp"]
    return with_adjacent.filter(F.col("temp").isNull()).select(
        "region", "dt", nearest_temp.alias("observed")
    )


def _find_nearest_point(
    window: WindowSpec, direction: int, min_distance_s: int
) -> Column:
    """Return the nearest (`dt`, `temp`) struct at least `min_distance_s` earlier (-1) or later (1).

    The sort order is reversed to look ahead: Spark computes a growing frame in linear time, but a
    shrinking one in quadratic time.
    """
    ordered_window = window.orderBy(F.col("dt") if direction < 0 else F.desc("dt"))
    frame = ordered_window.rangeBetween(Window.unboundedPreceding, -min_distance_s)
    point = F.when(F.col("temp").isNotNull(), F.struct("dt", "temp"))
    return F.last(point, ignorenulls=True).over(frame)


def compute_accuracy_by_lead(
    replies: DataFrame, history: DataFrame, step_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Compute error metrics for the service's forecasts by region and lead time in steps."""
    scored = with_observed_temperature(
        checkpoint_to_shared_folder(usable_forecasts(replies)), history
    )
    lead = ceil_div(
        F.col("dt") * MICROS_PER_SECOND - F.unix_micros("requested_at"),
        step_s * MICROS_PER_SECOND,
    )
    error = F.col("observed") - F.col("temperature")
    return scored.groupBy("region", lead.alias("lead_steps")).agg(
        F.count("*").alias("n_forecasts"),
        F.count("observed").alias("n_scored"),
        F.avg(F.when(error.isNotNull(), F.col("temperature"))).alias("mean_forecast"),
        F.avg("observed").alias("mean_observed"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def compute_skill_by_model(
    replies: DataFrame, history: DataFrame, max_age_s: int = HOUR_S
) -> DataFrame:
    """Score each model per lead hour against persistence (the last temperature at request time).

    Only forecasts with both an observation and a baseline reading at most `max_age_s` old count.
    `skill` is the relative reduction in MAE; negative values mean worse than the baseline.
    """
    forecasts = checkpoint_to_shared_folder(usable_forecasts(replies, "model"))
    request_time = F.unix_seconds("requested_at")
    request_time_columns = {"dt": request_time, "lead_s": F.col("dt") - request_time}
    baseline = find_nearest_temperatures(
        forecasts.withColumns(request_time_columns), history, max_age_s, 0
    )
    cases = lookup_join(
        with_observed_temperature(forecasts, history).withColumns(request_time_columns),
        baseline.withColumnRenamed("observed", "known"),
        ["region", "dt"],
    )
    mae = F.avg(F.abs(F.col("observed") - F.col("temperature")))
    persistence_mae = F.avg(F.abs(F.col("observed") - F.col("known")))
    return (
        cases.dropna(subset=["observed", "known"])
        .groupBy("model", ceil_div("lead_s", HOUR_S).alias("lead_hours"))
        .agg(
            F.count("*").alias("n_cases"),
            mae.alias("mae"),
            persistence_mae.alias("persistence_mae"),
            (1 - F.try_divide(mae, persistence_mae)).alias("skill"),
        )
    )


def calibrated_forecasts(
    replies: DataFrame, history: DataFrame, min_errors: int = 10
) -> DataFrame:
    """Bias-correct each region's latest forecasts by its median error and add an 80% interval."""
    forecasts = checkpoint_to_shared_folder(usable_forecasts(replies))
    error = (F.col("observed") - F.col("temperature")).alias("error")
    matched = with_observed_temperature(forecasts, history).filter(
        F.col("observed").isNotNull()
    )
    histogram = checkpoint_to_shared_folder(matched.groupBy("region", error).count())
    error_quantiles = Ordered.balanced(histogram, ["region"], ["error"]).at_ranks(
        "count",
        low=lambda n: ceil_div(n * 10, 100),
        corrected=lambda n: ceil_div(n * 50, 100),
        high=lambda n: ceil_div(n * 90, 100),
    )
    reply_keys = ["requested_at", "reply_id"]
    latest_replies = last_per_key(
        forecasts.select("region", *reply_keys), ["region"], reply_keys
    )
    corrections = latest_replies.join(
        error_quantiles.filter(F.col("n_values") >= min_errors), "region"
    )
    return forecasts.join(corrections, ["region", *reply_keys]).select(
        "region",
        "pos",
        F.timestamp_seconds("dt").alias("forecast_at"),
        "temperature",
        F.col("n_values").alias("n_errors"),
        *(
            F.expr(f"temperature + {name}").alias(name)
            for name in ("low", "corrected", "high")
        ),
    )


def build_revision_history(replies: DataFrame) -> DataFrame:
    """Return each forecast's versions, numbered from 1, with their validity period (SCD Type 2)."""
    predictions = Ordered.balanced(
        checkpoint_to_shared_folder(predictions_with_valid_time(replies)),
        ["region", "dt"],
        ITEM_ORDER,
    )
    versions = predictions.runs("temperature").numbered("version")
    return versions.select(
        "region",
        F.timestamp_seconds("dt").alias("forecast_at"),
        F.col("version").cast("int"),
        F.col("first.temperature").alias("temperature"),
        F.col("first.reply_id").alias("reply_id"),
        F.col("first.requested_at").alias("valid_from"),
        F.col("next.requested_at").alias("valid_to"),
    )


def backtest_trend(
    history: DataFrame,
    lag_s: int = max(SAMPLE_OFFSETS_S),
    horizon_s: int = POLL_INTERVAL_S,
    max_gap_s: int = 2 * POLL_INTERVAL_S,
) -> DataFrame:
    """Backtest two-point linear extrapolation against persistence, with every point as an origin.

    The line runs through the nearest point at least `lag_s` earlier, and is scored at the
    nearest point at least `horizon_s` later. Both must be within `max_gap_s` of the origin.
    """

    def find_backtest_points(window: WindowSpec) -> dict[str, Column]:
        return {
            "partner": _find_nearest_point(window, -1, lag_s),
            "target": _find_nearest_point(window, 1, horizon_s),
        }

    origins = with_bounded_window_columns(
        temperature_points(history),
        ["region"],
        "dt",
        max_gap_s,
        DAY_S,
        find_backtest_points,
    )
    gap_before = F.col("dt") - F.col("partner.dt")
    gap_after = F.col("target.dt") - F.col("dt")
    actual_change = F.col("target.temp") - F.col("temp")
    predicted_change = (F.col("temp") - F.col("partner.temp")) * gap_after / gap_before
    return (
        origins.filter((gap_before <= max_gap_s) & (gap_after <= max_gap_s))
        .groupBy("region")
        .agg(
            F.count("*").alias("n_cases"),
            F.avg(F.abs(actual_change - predicted_change)).alias("trend_mae"),
            F.avg(F.abs(actual_change)).alias("persistence_mae"),
        )
    )
