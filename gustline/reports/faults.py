"""Detect stuck sensors and spikes: in-range temperatures that are anomalous in their series."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.numeric import floor_div
from gustline.functions.times import DAY_S, HOUR_S, epoch_to_date
from gustline.operators.observations import temperature_points
from gustline.operators.ordered import Ordered, with_bounded_window_columns
from gustline.operators.skew import explode_range
from gustline.schemas import POLL_INTERVAL_S
from gustline.session import checkpoint_to_shared_folder

STUCK_AFTER_S = 2 * HOUR_S
SPIKE_THRESHOLD = 5.0

# Points count as adjacent across one missed polling cycle, but not across two.
MAX_STEP_S = 2 * POLL_INTERVAL_S


def find_stuck_runs(
    history: DataFrame, min_length_s: int = STUCK_AFTER_S, max_step_s: int = MAX_STEP_S
) -> DataFrame:
    """Return the periods in which a region continuously reported the same temperature."""
    return _stuck_run_points(
        temperature_points(history), min_length_s, max_step_s
    ).select(
        "region",
        F.timestamp_seconds("first.dt").alias("started_at"),
        F.timestamp_seconds("last.dt").alias("ended_at"),
        F.col("first.temp").alias("temp"),
        F.col("n_rows").alias("n_points"),
    )


def find_spikes(
    history: DataFrame, threshold: float = SPIKE_THRESHOLD, max_step_s: int = MAX_STEP_S
) -> DataFrame:
    """Return the points more than `threshold` degrees above both adjacent points, or below both."""
    flagged = _mark_spikes(temperature_points(history, "doc_id"), threshold, max_step_s)
    observed_at = F.timestamp_seconds("dt").alias("observed_at")
    return flagged.filter("is_spike").select(
        "region", observed_at, "doc_id", "temp", "previous_temp", "next_temp"
    )


def grade_points(
    history: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    min_length_s: int = STUCK_AFTER_S,
) -> DataFrame:
    """Assign each point a quality `grade`: `spike`, `frozen` or `good`.

    The first point of a stuck run is a real measurement, so only later points are `frozen`.
    The range join is binned by hour, so a point is compared only with runs overlapping its hour.
    """
    points = checkpoint_to_shared_folder(temperature_points(history))
    run_start = F.col("first.dt")
    run_end = F.col("last.dt")
    runs = _stuck_run_points(points, min_length_s, MAX_STEP_S).withColumnRenamed(
        "region", "run_region"
    )
    runs_by_hour = explode_range(
        runs, "hour", floor_div(run_start, HOUR_S), floor_div(run_end, HOUR_S), 1
    )
    join_conditions = [
        F.col("region") == F.col("run_region"),
        floor_div("dt", HOUR_S) == F.col("hour"),
        F.col("dt").between(run_start + 1, run_end),
    ]
    grade = (
        F.when(F.col("is_spike"), "spike")
        .when(run_start.isNotNull(), "frozen")
        .otherwise("good")
    )
    return (
        _mark_spikes(points, threshold, MAX_STEP_S)
        .join(runs_by_hour, join_conditions, "left")
        .select(
            "region",
            F.timestamp_seconds("dt").alias("observed_at"),
            epoch_to_date("dt").alias("obs_date"),
            "temp",
            grade.alias("grade"),
        )
    )


def _stuck_run_points(
    points: DataFrame, min_length_s: int, max_step_s: int
) -> DataFrame:
    meets_min_length = F.col("last.dt") - F.col("first.dt") >= min_length_s
    return (
        Ordered.in_blocks(points, ["region"], "dt", DAY_S)
        .runs("temp", max_step_s, meets_min_length)
        .rows
    )


def _mark_spikes(points: DataFrame, threshold: float, max_step_s: int) -> DataFrame:
    def build_neighbour_columns(block_window: WindowSpec) -> dict[str, Column]:
        time_window = block_window.orderBy("dt")
        return {
            "previous_temp": F.lag("temp").over(time_window),
            "next_temp": F.lead("temp").over(time_window),
            "step_before": F.col("dt") - F.lag("dt").over(time_window),
            "step_after": F.lead("dt").over(time_window) - F.col("dt"),
        }

    with_neighbours = with_bounded_window_columns(
        points, ["region"], "dt", max_step_s, DAY_S, build_neighbour_columns
    )
    delta_above = F.col("temp") - F.greatest("previous_temp", "next_temp")
    delta_below = F.least("previous_temp", "next_temp") - F.col("temp")
    is_spike = (
        (F.col("step_before") <= max_step_s)
        & (F.col("step_after") <= max_step_s)
        & (F.round(F.greatest(delta_above, delta_below), 6) > threshold)
    )
    return with_neighbours.withColumn("is_spike", is_spike)
