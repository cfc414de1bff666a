"""Weather reports for dashboards and charts."""

import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.numeric import (
    ceil_div,
    finite_or_null,
    floor_div,
    floor_to,
    is_finite,
)
from gustline.functions.times import (
    DAY_S,
    HOUR_S,
    QUARTER_HOUR_S,
    epoch_to_date,
    to_utc_date,
)
from gustline.operators.observations import (
    deduplicate_observations,
    is_plausible,
    filter_valid_keys,
    temperature_points,
)
from gustline.operators.ordered import Ordered, with_bounded_window_columns
from gustline.operators.sessions import LATE_AFTER_S, latest
from gustline.operators.skew import explode_range, last_per_key, lookup_join
from gustline.session import checkpoint_to_shared_folder

HOTTEST_PLACES = 10
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def current_conditions_report(
    history: DataFrame, predictions: DataFrame, stale_after_s: int = LATE_AFTER_S
) -> DataFrame:
    """Return each region's latest conditions, next stored forecast and a staleness flag."""
    display_columns = ["temp", "humidity", "main", "description", "icon"]
    valid_history = filter_valid_keys(history.filter(is_plausible("temp")))
    observations = valid_history.select("region", "dt", "doc_id", *display_columns)
    latest_obs = checkpoint_to_shared_folder(
        last_per_key(observations, ["region"], ["dt", "doc_id"])
    )

    forecasts = filter_valid_keys(predictions.filter(is_finite("temperature")))
    latest_times = latest_obs.select("region", F.col("dt").alias("observed"))
    future_forecasts = lookup_join(forecasts, latest_times, ["region"], "inner").filter(
        F.col("dt") > F.col("observed")
    )
    next_forecasts = future_forecasts.groupBy("region").agg(
        F.timestamp_seconds(F.min("dt")).alias("forecast_at"),
        F.max_by("temperature", F.struct(-F.col("dt"), "prediction_id")).alias(
            "forecast_temp"
        ),
    )
    return latest_obs.join(next_forecasts, "region", "left").select(
        "region",
        F.timestamp_seconds("dt").alias("observed_at"),
        *display_columns,
        "forecast_at",
        "forecast_temp",
        (latest(latest_obs, "dt") - F.col("dt") > stale_after_s).alias("stale"),
    )


def local_daily_summary(history: DataFrame) -> DataFrame:
    """Aggregate by region and local date, falling back to UTC for unknown time zones."""
    is_valid_zone = _is_zone_name(history.sparkSession, "timezone")
    zone = F.when(is_valid_zone, F.col("timezone")).otherwise("UTC")
    local_date = to_utc_date(F.from_utc_timestamp(F.timestamp_seconds("dt"), zone))
    observations = temperature_points(history, "timezone", "wind_gust", "main")
    condition_stats = observations.groupBy(
        "region", local_date.alias("local_date"), "main"
    ).agg(
        F.count("*").alias("n_points"),
        F.sum("temp").alias("sum_temp"),
        F.min("temp").alias("min_temp"),
        _max_temp_with_time().alias("warmest"),
        F.max(finite_or_null("wind_gust")).alias("max_gust"),
    )
    frequency_order = F.when(
        F.col("main").isNotNull(), F.struct(-F.col("n_points"), "main")
    )
    return condition_stats.groupBy("region", "local_date").agg(
        F.sum("n_points").alias("n_points"),
        F.min("min_temp").alias("min_temp"),
        F.max("warmest")["temp"].alias("max_temp"),
        (F.sum("sum_temp") / F.sum("n_points")).alias("mean_temp"),
        F.timestamp_seconds(-F.max("warmest")["earliness"]).alias("warmest_at"),
        F.max("max_gust").alias("max_gust"),
        F.min_by("main", frequency_order).alias("usual_main"),
    )


def _is_zone_name(spark: SparkSession, column: str) -> Column:
    """Check that `column` is an IANA zone known to the JVM. Spark would also accept offsets."""
    jvm_zone_ids = spark._jvm.java.util.TimeZone.getAvailableIDs()
    zone_names = sorted(zoneinfo.available_timezones().intersection(jvm_zone_ids))
    return F.expr(f"{column} IN ({', '.join(map(repr, zone_names))})")


def _max_temp_with_time() -> Column:
    """Return a struct of a group's maximum `temp` and the negated time of its first occurrence."""
    return F.max(F.struct("temp", (-F.col("dt")).alias("earliness")))


def rollup(history: DataFrame) -> DataFrame:
    """Aggregate temperature and humidity at the `hour`, `day`, `region` and `all` grains.

    Pre-aggregating by hour avoids expanding every observation into four rows, one per grain.
    """
    humidity = F.when(is_plausible("humidity"), F.col("humidity"))
    hourly_stats = (
        temperature_points(history, "humidity")
        .groupBy(
            "region",
            floor_to("dt", DAY_S).alias("day"),
            floor_to("dt", HOUR_S).alias("hour"),
        )
        .agg(
            F.count("*").alias("n_points"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.sum("temp").alias("sum_temp"),
            F.count(humidity).alias("n_humidity"),
            F.sum(humidity).alias("sum_humidity"),
        )
    )
    rolled_up = hourly_stats.rollup("region", "day", "hour").agg(
        F.sum("n_points").alias("n_points"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        (F.sum("sum_temp") / F.sum("n_points")).alias("mean_temp"),
        F.try_divide(F.sum("sum_humidity"), F.sum("n_humidity")).alias("mean_humidity"),
    )
    grain_labels = (
        F.when(F.col(name).isNotNull(), name) for name in ("hour", "day", "region")
    )
    return rolled_up.select(
        F.coalesce(*grain_labels, F.lit("all")).alias("grain"),
        "region",
        F.timestamp_seconds(F.coalesce("hour", "day")).alias("period_start"),
        *("n_points", "min_temp", "max_temp", "mean_temp", "mean_humidity"),
    )


def hottest_regions(history: DataFrame, top_n: int = HOTTEST_PLACES) -> DataFrame:
    """Return the `top_n` hottest regions for each UTC day.

    Each task keeps only its local top N before the final shuffle.
    """
    by_region_day = temperature_points(history).groupBy(
        epoch_to_date("dt").alias("obs_date"), "region"
    )
    daily_highs = by_region_day.agg(
        _max_temp_with_time()["temp"].alias("max_temp"),
        F.timestamp_seconds(-_max_temp_with_time()["earliness"]).alias("reached_at"),
    )
    rank_window = Window.partitionBy("obs_date").orderBy(F.desc("max_temp"), "region")
    ranked = daily_highs.select(
        "obs_date",
        F.row_number().over(rank_window).alias("place"),
        "region",
        "max_temp",
        "reached_at",
    )
    return ranked.filter(F.col("place") <= top_n)


def condition_spells(history: DataFrame, max_step_s: int = 1_800) -> DataFrame:
    """Return each region's consecutive runs of the same weather condition.

    `next_sky` is the following condition, or null if none is observed within `max_step_s`.
    """
    conditions = history.filter(F.col("main").isNotNull()).withColumn(
        "sky", F.lower(F.trim("main"))
    )
    series = Ordered.in_blocks(
        deduplicate_observations(conditions, "sky"), ["region"], "dt", DAY_S
    )
    is_contiguous = F.col("next.dt") - F.col("last.dt") <= max_step_s
    return series.runs("sky", max_step_s).rows.select(
        "region",
        F.timestamp_seconds("first.dt").alias("started_at"),
        F.timestamp_seconds("last.dt").alias("ended_at"),
        F.col("first.sky").alias("sky"),
        "n_rows",
        F.when(is_contiguous, F.col("next.sky")).alias("next_sky"),
    )


def rolling_temperature(history: DataFrame, window_s: int = DAY_S) -> DataFrame:
    """Compute the temperature count, mean, min and max over the trailing `window_s` seconds.

    A sliding frame would rescan the whole window for every row, which is quadratic for a dense
    series. With time bucketed into periods of `window_s`, a row's window is the head of its own
    period plus the tail of the previous one, and both are running aggregates.
    """
    duplicated = temperature_points(history).withColumn(
        "shift", F.explode(F.lit([0, 1]))
    )
    bucketed = duplicated.withColumns(
        {
            "period": floor_div("dt", window_s) + F.col("shift"),
            "phase": F.pmod("dt", F.lit(window_s)),
        }
    )
    is_original = F.col("shift") == 0
    segments = bucketed.withColumns(
        {
            "head": F.when(is_original, F.col("temp")),
            "tail": F.when(~is_original, F.col("temp")),
        }
    )

    def running_stats(column: str, *order_by: Column | str) -> Column:
        period_window = Window.partitionBy("region", "period").orderBy(*order_by)
        frame = period_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        aggregates = {"n": F.count, "sum": F.sum, "min": F.min, "max": F.max}
        return F.struct(
            *(agg(column).over(frame).alias(name) for name, agg in aggregates.items())
        )

    # Drop the rows copied from the previous period once the tail aggregates are computed.
    with_tails = segments.withColumn(
        "tail", running_stats("tail", F.desc("phase"), "shift")
    )
    with_stats = with_tails.filter(is_original).withColumn(
        "head", running_stats("head", "phase")
    )
    n_points = F.col("head.n") + F.col("tail.n")
    return with_stats.select(
        "region",
        F.timestamp_seconds("dt").alias("observed_at"),
        "temp",
        n_points.alias("n_points"),
        ((F.col("head.sum") + F.coalesce("tail.sum", F.lit(0.0))) / n_points).alias(
            "mean_temp"
        ),
        F.least("head.min", "tail.min").alias("min_temp"),
        F.greatest("head.max", "tail.max").alias("max_temp"),
    )


def resample(
    history: DataFrame, step_s: int = QUARTER_HOUR_S, max_gap_s: int = HOUR_S
) -> DataFrame:
    """Linearly interpolate each region's temperature at multiples of `step_s`.

    Gaps longer than `max_gap_s` are not filled.
    """

    def deltas_to_next(window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy("dt")
        return {
            "gap_s": F.lead("dt").over(ordered_window) - F.col("dt"),
            "rise": F.lead("temp").over(ordered_window) - F.col("temp"),
        }

    intervals = with_bounded_window_columns(
        temperature_points(history), ["region"], "dt", max_gap_s, DAY_S, deltas_to_next
    )
    dt = F.col("dt")
    gap = F.col("gap_s")
    grid_time = F.col("mark")
    range_end = F.when(gap <= max_gap_s, dt + gap - 1).otherwise(dt)
    range_start = ceil_div(dt, step_s) * step_s
    grid = explode_range(
        intervals, "mark", range_start, range_end, step_s, may_be_long=False
    )
    temp_delta = F.when(
        grid_time > dt, F.col("rise") * (grid_time - dt) / gap
    ).otherwise(0.0)
    return grid.select(
        "region",
        F.timestamp_seconds(grid_time).alias("grid_at"),
        (F.col("temp") + temp_delta).alias("temp"),
        F.when(grid_time > dt, gap).otherwise(0).alias("gap_s"),
    )


def temperature_quantiles(history: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return approximate temperature percentiles per region and overall (null `region`).

    The relative rank error is `1 / accuracy`.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx("temp", list(quantiles.values()), accuracy)
    aggregates = [F.count("*").alias("n_values")]
    aggregates += [estimates[index].alias(name) for index, name in enumerate(quantiles)]
    valid_history = history.filter(F.col("region").isNotNull() & is_plausible("temp"))
    return valid_history.rollup("region").agg(*aggregates)


def wind_rose(history: DataFrame, calm_threshold: float = 0.5) -> DataFrame:
    """Return wind frequency and speed by region and compass sector, including a `calm` sector."""
    valid_history = history.filter(
        is_plausible("wind_deg") & is_plausible("wind_speed")
    )
    n_sectors = len(COMPASS_POINTS)
    sector_index = F.floor(F.col("wind_deg") * n_sectors / 360 + 0.5) % n_sectors
    direction = F.get(F.lit(list(COMPASS_POINTS)), sector_index.cast("int"))
    sector = F.when(F.col("wind_speed") < calm_threshold, "calm").otherwise(direction)
    wind_readings = deduplicate_observations(valid_history, "wind_deg", "wind_speed")
    n_readings = F.count("*")
    return wind_readings.groupBy("region", sector.alias("sector")).agg(
        n_readings.alias("n_readings"),
        (n_readings / F.sum(n_readings).over(Window.partitionBy("region"))).alias(
            "share"
        ),
        F.avg("wind_speed").alias("mean_speed"),
        F.max("wind_speed").alias("max_speed"),
    )
