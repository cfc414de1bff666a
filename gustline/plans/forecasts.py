"""Plans that generate forecasts from the full weather history and evaluate their accuracy."""

from pyspark.sql import DataFrame, SparkSession

from gustline.forecasting import (
    clustering,
    evaluation,
    models,
    pooled,
    regional,
    robust,
)
from gustline.forecasting.gap_filling import estimate_missing_hours
from gustline.operators import series
from gustline.session import checkpoint_to_shared_folder, output_folder
from gustline.sources.inputs import read_table
from gustline.sources.tables import publish_table

# Reference site polled by every feed, which allows comparisons across feeds.
DEFAULT_REGION = "Port Ovanesse"


def region_series(
    spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION
) -> DataFrame:
    """Extract one region's full temperature history as a time series for model input.

    Returns every stored row of `region` with a valid timestamp, including duplicates, as `ds` and
    `y`. `seq` is the 1-based row number, ordered by time and then by `doc_id`.
    """
    history = read_table(spark, data_dir, "weather_history")
    return series.to_series(series.filter_by_region(history, region)).drop("region")


def forecast_by_region(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: models.ForecastModel = models.LinearTrend(),
) -> DataFrame:
    """Run a model on each region's history and write the forecasts and the failed regions.

    Use this after replacing the model. Writes one row per region and `step` to `region_forecasts`,
    and failures to `failed_regions`. The default model extrapolates a least-squares trend by four
    15-minute steps.
    """
    output_root = output_folder(spark, out_dir)
    history = read_table(spark, data_dir, "weather_history")
    results = checkpoint_to_shared_folder(regional.forecast_regions(history, model))
    publish_table(models.get_failed_forecasts(results), f"{output_root}/failed_regions")
    return publish_table(
        models.explode_forecast_steps(results), f"{output_root}/region_forecasts"
    )


def daily_cycle_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's next 24 hours from its trend and daily seasonality.

    Returns one row per region and hour ahead, with the in-sample error as `fit_rmse`. A region
    needs data in at least 20 of the 24 hours of the day to separate seasonality from trend.
    """
    return regional.daily_cycle_forecast(read_table(spark, data_dir, "weather_history"))


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's next six hours using Holt's linear exponential smoothing.

    Returns one row per region and hour ahead, based on the region's `n_hours` hourly means.
    """
    return regional.forecast_holt_linear(read_table(spark, data_dir, "weather_history"))


def robust_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per region that is robust to spikes and unit errors.

    Uses Huber loss without filtering out implausible temperatures. Returns one row per region with
    at least ten timestamps, with the fitted values at the first and last of them and the `loss`.
    """
    return robust.fit_robust_trend(read_table(spark, data_dir, "weather_history"))


def global_temperature_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate a single three-hour-ahead model for all regions.

    Holds out the last eight hours for testing and saves the model to `temperature_model`. Returns
    one row per region and held-out hour, with the `actual` mean, the `predicted` mean and the mean
    from three hours earlier as `baseline`.
    """
    path = f"{output_folder(spark, out_dir)}/temperature_model"
    return pooled.train_and_test(read_table(spark, data_dir, "weather_history"), path)


def cluster_regions_by_daily_cycle(
    spark: SparkSession, data_dir: str, k: int = clustering.N_CLUSTERS
) -> DataFrame:
    """Group regions into `k` clusters by their daily temperature profile.

    Similar regions can share a forecast model. Returns one row per region with data in every
    three-hour bucket of the solar day, with its `cluster` and its `distance` from the centroid.
    """
    return clustering.cluster_regions(read_table(spark, data_dir, "weather_history"), k)


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a region's missing hours from the nearest sites, adjusted for its offset from them.

    Intended for outages that can no longer be backfilled. Returns one row per region and imputed
    hour, with the number of contributing sites.
    """
    return estimate_missing_hours(read_table(spark, data_dir, "weather_history"))


def backtest_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two-reading trend forecast against a persistence (no-change) baseline.

    Treats each point in the history as the newer reading of a message. Returns one row per region,
    with the mean absolute error of both forecasts at a horizon of about 15 minutes.
    """
    return evaluation.backtest_trend(read_table(spark, data_dir, "weather_history"))


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the service's forecasts against observations, per region and lead time.

    Each forecast in `forecast_replies` is matched to its region's nearest point within 450 seconds.
    `lead_steps` is the number of 15-minute steps from the request to the target time, rounded up.
    """
    return evaluation.compute_accuracy_by_lead(
        read_table(spark, data_dir, "forecast_replies"),
        read_table(spark, data_dir, "weather_history"),
    )


def forecast_skill_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skill score of each of the service's models against a persistence baseline.

    Returns one row per `model` in `forecast_replies` and lead hour. `skill` is 1 for a perfect
    model, 0 for one as accurate as the last known temperature, and negative for a worse one.
    """
    return evaluation.compute_skill_by_model(
        read_table(spark, data_dir, "forecast_replies"),
        read_table(spark, data_dir, "weather_history"),
    )


def calibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-correct each region's latest forecast and add a prediction interval.

    Returns one row per forecast in the latest reply of each region with at least ten scored
    forecasts. `low`, `corrected` and `high` add the 10th, 50th and 90th percentiles of the region's
    past errors to the forecast.
    """
    return evaluation.calibrated_forecasts(
        read_table(spark, data_dir, "forecast_replies"),
        read_table(spark, data_dir, "weather_history"),
    )


def forecast_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of the forecast values that upserts overwrite.

    Writes one row per region, target time and `version` to `forecast_revisions`. A reply starts a
    new version if it changes the temperature. `valid_to` is null for the current version.
    """
    versions = evaluation.build_revision_history(
        read_table(spark, data_dir, "forecast_replies")
    )
    return publish_table(
        versions, f"{output_folder(spark, out_dir)}/forecast_revisions"
    )
