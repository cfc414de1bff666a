"""A pooled model for all regions that predicts the change in temperature a few hours ahead."""

import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.times import HOUR_S
from gustline.operators.observations import hourly_means, temperature_points
from gustline.session import checkpoint_to_shared_folder
from gustline.sources.files import Folder

# Differences are clipped to this many degrees, so that faulty readings have little leverage.
_MAX_CHANGE = 12.0
_RIDGE_PENALTY = 1e-3


def build_hourly_examples(history: DataFrame, horizon_h: int = 3) -> DataFrame:
    """Build one example per region and `hour`: its mean (`baseline`), future `actual` and `inputs`.

    Features use no data after that hour. They are recent changes, the mean change over the same
    hours on the region's previous days, and solar-time harmonics, both raw and scaled by the
    24-hour standard deviation. The windows run over hourly means: 24 rows per region and day.
    """
    lon = F.min(F.when(F.col("lon").between(-180, 180), F.col("lon"))).alias("lon")
    hourly = _with_window_features(
        hourly_means(temperature_points(history, "lon"), lon), horizon_h
    )
    mean = F.col("mean_temp")
    usual_change = F.col("usual_change")
    solar_days = F.col("hour") / 24 + F.col("lon") / 360
    harmonics = [
        trig_fn(k * math.tau * solar_days) for k in (1, 2) for trig_fn in (F.sin, F.cos)
    ]
    past_mean_columns = ("hour_ago", "three_hours_ago", "day_ago", "day_mean")
    features = [
        *(_clip_change(mean - F.col(name)) for name in past_mean_columns),
        usual_change,
        *harmonics,
        *(harmonic * _clip_change(F.col("day_swing")) for harmonic in harmonics),
        *(F.when(usual_change.isNull(), harmonic) for harmonic in harmonics),
    ]
    filled_features = (
        F.coalesce(value, F.lit(0.0)).alias(f"x{i}") for i, value in enumerate(features)
    )
    return hourly.select(
        "region",
        "hour",
        (F.col("hour") + horizon_h).alias("target"),
        mean.alias("baseline"),
        "actual",
        F.struct(*filled_features).alias("inputs"),
    )


def _with_window_features(hourly: DataFrame, horizon_h: int) -> DataFrame:
    """Add per-region lead, lag and rolling values as columns, so that each is computed once."""
    region_window = Window.partitionBy("region").orderBy("hour")
    last_24h_window = region_window.rangeBetween(-23, 0)
    same_hour_window = Window.partitionBy("region", F.pmod("hour", F.lit(24))).orderBy(
        "hour"
    )
    prior_days_window = same_hour_window.rangeBetween(-7 * 24, -max(24, horizon_h))

    def get_mean_at(offset_h: int) -> Column:
        return F.first("mean_temp").over(region_window.rangeBetween(offset_h, offset_h))

    window_columns = {
        "actual": get_mean_at(horizon_h),
        "hour_ago": get_mean_at(-1),
        "three_hours_ago": get_mean_at(-3),
        "day_ago": get_mean_at(-24),
        "day_mean": F.avg("mean_temp").over(last_24h_window),
        "day_swing": F.stddev_pop("mean_temp").over(last_24h_window),
        "lon": F.last("lon", ignorenulls=True).over(last_24h_window),
    }
    change = _clip_change(F.col("actual") - F.col("mean_temp"))
    return hourly.withColumns(window_columns).withColumn(
        "usual_change", F.avg(change).over(prior_days_window)
    )


def _clip_change(change: Column) -> Column:
    return F.when(
        F.abs(change) > _MAX_CHANGE, F.signum(change) * _MAX_CHANGE
    ).otherwise(change)


def train(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression in one pass. Without examples, the model predicts no change."""
    change = _clip_change(F.col("actual") - F.col("baseline")).alias("label")
    labelled = examples.filter(F.col("actual").isNotNull()).select("inputs.*", change)
    # The fit needs non-constant labels. Dummy rows with all-zero features bias no coefficient.
    zero_features = (F.lit(0.0).alias(name) for name in labelled.columns[:-1])
    dummy_rows = examples.sparkSession.range(2).select(
        *zero_features, F.col("id").cast("double")
    )
    regression = LinearRegression(
        solver="normal", fitIntercept=False, regParam=_RIDGE_PENALTY
    )
    assembler = VectorAssembler(inputCols=labelled.columns[:-1], outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(labelled.union(dummy_rows))


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save `model` as a new version under `path`, keeping earlier versions."""
    folder = Folder(spark, path)
    staging_dir = f"_drafts/{uuid.uuid4().hex}"
    model.save(folder.path_of(staging_dir))
    latest_version = folder.last_match("v*") or "v0"
    folder.promote(staging_dir, f"v{int(latest_version[1:]) + 1:06d}")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version under `path`."""
    folder = Folder(spark, path)
    latest_version = folder.last_match("v*")
    if latest_version is None:
        raise FileNotFoundError(f"There is no model in {path}.")
    return PipelineModel.load(folder.path_of(latest_version))


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the `predicted` mean for each example's target hour, and the `actual` if known."""
    return model.transform(examples.select("*", "inputs.*")).select(
        "region",
        F.timestamp_seconds(F.col("target") * HOUR_S).alias("target_hour"),
        "actual",
        "baseline",
        (F.col("baseline") + F.col("prediction")).alias("predicted"),
    )


def train_and_test(
    history: DataFrame, model_path: str, holdout_h: int = 8
) -> DataFrame:
    """Train on data before the last `holdout_h` hours, save the model, and predict the holdout."""
    spark = history.sparkSession
    examples = checkpoint_to_shared_folder(build_hourly_examples(history))
    cutoff = (examples.select(F.max("hour")).first()[0] or 0) - holdout_h
    save_model(spark, train(examples.filter(F.col("target") < cutoff)), model_path)
    holdout = examples.filter((F.col("hour") >= cutoff) & F.col("actual").isNotNull())
    return predict(load_model(spark, model_path), holdout)
