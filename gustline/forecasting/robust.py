"""Robust temperature trends using the Huber loss, which resists outliers like spikes and unit errors.

The fit uses iteratively reweighted least squares (IRLS) with a line search. The weighted residuals
after each step, scaled to at most `delta`, are dual feasible and so give a lower bound on the
optimal loss. The fit converges when the duality gap is within tolerance.

A normal-sized region is fitted in a single task. An oversized region is split into random subsets
whose fits provide a warm start, which is then refined by aggregations over all its points.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.functions.numeric import ceil_div, is_finite
from gustline.operators.observations import deduplicate_observations
from gustline.operators.skew import group_limit, lookup_join, split_oversized
from gustline.session import checkpoint_to_shared_folder, materialize_as_parquet

# Convergence threshold for the duality gap, relative to the loss.
_TOLERANCE = 5e-4
# Residuals below this fraction of a line's terms are treated as rounding error.
_EPSILON = 1e-12
_STEP_SIZES = [2.0**power for power in range(12)]
_MAX_STEPS = 10_000

_LINE_FIT_SCHEMA = pa.schema(
    {"region": pa.string()}
    | dict.fromkeys(("n_points", "first_dt", "last_dt"), pa.int64())
    | dict.fromkeys(("centre", "level", "slope", "loss"), pa.float64())
)


def fit_robust_trend(
    history: DataFrame, delta: float = 1.0, min_points: int = 10
) -> DataFrame:
    """Fit a linear trend per region, with loss quadratic up to `delta` degrees and linear beyond.

    Each fit is guaranteed to be within 0.05 percent of the minimum loss; otherwise the job fails.
    The only exception is a fit whose loss overflows a double, which is returned as is.
    """
    points = deduplicate_observations(history.where(is_finite("temp")), "temp")
    normal_df, oversized_df = split_oversized(
        checkpoint_to_shared_folder(points), ["region"]
    )
    lines = _fit_per_group(normal_df, ["region"], delta)
    if oversized_df is not None:
        lines = lines.unionByName(
            _fit_distributed(checkpoint_to_shared_folder(oversized_df), delta)
        )
    return lines.where(F.col("n_points") >= min_points).select(
        "region",
        "n_points",
        F.timestamp_seconds("first_dt").alias("first_at"),
        F.timestamp_seconds("last_dt").alias("last_at"),
        _predict_at("first_dt").alias("start_temp"),
        _predict_at("last_dt").alias("end_temp"),
        "loss",
    )


def fit_huber_line(
    x: np.ndarray, y: np.ndarray, delta: float
) -> tuple[float, float, float]:
    """Fit a line by minimizing the Huber loss and return its intercept, slope and loss."""

    def huber_loss(residuals: np.ndarray) -> float:
        clipped = residuals.clip(-delta, delta)
        return clipped @ (residuals - clipped / 2)

    intercept, slope = np.median(y), 0.0
    for _ in range(_MAX_STEPS):
        residuals = y - intercept - slope * x
        noise = _EPSILON * (abs(intercept) + np.abs(slope * x) + delta)
        weights = delta / np.maximum(np.abs(residuals), delta + noise)
        norm_weights = weights / weights.sum()
        mean_x = norm_weights @ x
        mean_residual = norm_weights @ residuals
        weighted_dx = weights * (x - mean_x)
        variance = weighted_dx @ (x - mean_x)
        slope_step = (
            weighted_dx @ (residuals - mean_residual) / variance if variance else 0.0
        )
        intercept_step = mean_residual - slope_step * mean_x
        direction = intercept_step + slope_step * x

        duals = weights * (residuals - direction)
        duals *= delta / max(np.abs(duals).max(), delta)
        lower_bound = duals @ (residuals - direction - duals / 2)
        loss = huber_loss(residuals - direction)
        step_size = 1.0
        for trial_step in _STEP_SIZES[1:]:
            if (
                not (trial_loss := huber_loss(residuals - trial_step * direction))
                < loss
            ):
                break
            loss, step_size = trial_loss, trial_step
        intercept = intercept + step_size * intercept_step
        slope = slope + step_size * slope_step
        if (
            not np.isfinite(loss)
            or loss - lower_bound <= _TOLERANCE * loss + delta * noise.sum()
        ):
            return intercept, slope, loss
    raise RuntimeError(f"A robust trend has not converged in {_MAX_STEPS} steps.")


def _fit_per_group(points: DataFrame, keys: list[str], delta: float) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by("dt")
        dt = sorted_group["dt"].to_numpy()
        temp = sorted_group["temp"].to_numpy()
        centre = np.median(dt)
        line = fit_huber_line(dt - centre, temp, delta)
        row = (group["region"][0].as_py(), len(dt), dt[0], dt[-1], centre, *line)
        return pa.table([[value] for value in row], schema=_LINE_FIT_SCHEMA)

    return points.groupBy(*keys).applyInArrow(
        fit_group, from_arrow_schema(_LINE_FIT_SCHEMA)
    )


def _fit_distributed(points: DataFrame, delta: float) -> DataFrame:
    lines = materialize_as_parquet(_fit_initial_lines(points, delta))
    duality_gap = F.col("loss") - F.col("bound")
    is_unconverged = is_finite("loss") & (duality_gap > _TOLERANCE * F.col("loss"))
    for _ in range(_MAX_STEPS):
        updated = materialize_as_parquet(
            _apply_line_search(
                points, _with_descent_direction(points, lines, delta), delta
            )
        )
        if updated.where(is_unconverged).isEmpty():
            return updated.drop("bound")
        lines = updated.drop("loss", "bound")
    raise RuntimeError(f"A robust trend has not converged in {_MAX_STEPS} steps.")


def _fit_initial_lines(points: DataFrame, delta: float) -> DataFrame:
    """Fit random task-sized subsets of each region and return the median coefficients."""
    n_parts = ceil_div(F.count("*"), group_limit(points.sparkSession)).alias("n_parts")
    with_n_parts = lookup_join(
        points, points.groupBy("region").agg(n_parts), ["region"]
    )
    salted = with_n_parts.withColumn("part", F.pmod(F.xxhash64("dt"), "n_parts")).drop(
        "n_parts"
    )
    return (
        _fit_per_group(salted, ["region", "part"], delta)
        .groupBy("region")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            *(F.median(name).alias(name) for name in ("centre", "level", "slope")),
        )
    )


def _with_descent_direction(
    points: DataFrame, lines: DataFrame, delta: float
) -> DataFrame:
    """Add the weighted least squares updates to each intercept (`lift`) and slope (`tilt`)."""
    x, residual, weight = map(F.col, ("x", "residual", "weight"))

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope_step = F.try_divide(
        mean(x * residual) - mean(x) * mean(residual), mean(x * x) - mean(x) ** 2
    )
    slope_step = F.coalesce(slope_step, F.lit(0.0))
    grouped = _with_residuals(points, lines, delta).groupBy(*lines.columns)
    return grouped.agg(
        (mean(residual) - slope_step * mean(x)).alias("lift"), slope_step.alias("tilt")
    )


def _apply_line_search(points: DataFrame, lines: DataFrame, delta: float) -> DataFrame:
    """Update each line using the best step size, adding its `loss` and the dual lower `bound`."""
    residual = F.col("residual")
    direction = F.col("lift") + F.col("tilt") * F.col("x")

    def evaluate_step(step_size: float) -> Column:
        new_residual = residual - step_size * direction
        clipped = F.greatest(F.least(new_residual, F.lit(delta)), F.lit(-delta))
        loss = F.sum(clipped * (new_residual - clipped / 2))
        return F.struct(loss.alias("loss"), F.lit(step_size).alias("stride"))

    dual = F.col("weight") * (residual - direction)
    scale = delta / F.greatest(F.max(F.abs(dual)), F.lit(delta))
    lower_bound = (
        scale * F.sum(dual * (residual - direction)) - scale**2 * F.sum(dual**2) / 2
    )
    best_step = F.least(*map(evaluate_step, _STEP_SIZES))
    per_line = _with_residuals(points, lines, delta).groupBy(*lines.columns)
    per_line = per_line.agg(
        best_step.alias("best"), (lower_bound + delta * F.sum("noise")).alias("bound")
    )
    step_cols = {"level": "lift", "slope": "tilt"}
    updates = {
        name: F.col(name) + F.col("best.stride") * F.col(step_col)
        for name, step_col in step_cols.items()
    }
    return per_line.withColumns(updates | {"loss": F.col("best.loss")}).drop(
        "best", *step_cols.values()
    )


def _with_residuals(points: DataFrame, lines: DataFrame, delta: float) -> DataFrame:
    return (
        lookup_join(points, lines, ["region"], "inner")
        .withColumn("x", F.col("dt") - F.col("centre"))
        .withColumn("residual", F.col("temp") - _predict_at("dt"))
        .withColumn(
            "noise",
            _EPSILON * (F.abs("level") + F.abs(F.col("slope") * F.col("x")) + delta),
        )
        .withColumn(
            "weight", delta / F.greatest(F.abs("residual"), delta + F.col("noise"))
        )
    )


def _predict_at(dt: str) -> Column:
    return F.col("level") + F.col("slope") * (F.col(dt) - F.col("centre"))
