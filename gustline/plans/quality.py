"""Plans that profile stored and incoming data and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.skew import rebalance_small_scan
from gustline.reports import faults, messages, places, quality
from gustline.schemas import POLL_INTERVAL_S
from gustline.session import output_folder
from gustline.sources.inputs import read_table
from gustline.sources.tables import publish_table


def region_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored regions with their row counts, coordinates and time ranges.

    Returns one row per exact name in `weather_history`, including null, with its first stored
    coordinates. `n_positions` above 1 means the name is used for multiple locations.
    """
    return quality.region_catalog(read_table(spark, data_dir, "weather_history"))


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants, which split a region's time series, to a canonical name.

    Returns one row per name in `weather_history`. Variants share the same normalized (`folded`)
    name, which ignores accents, case and punctuation. The most frequent variant is `canonical`.
    """
    return quality.name_variants(read_table(spark, data_dir, "weather_history"))


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range measurements per region and field.

    Checks every row of `weather_history`, including duplicates, against the ranges in
    `gustline.operators.observations`. NaN counts as missing.
    """
    return quality.measurement_quality(read_table(spark, data_dir, "weather_history"))


def contradictory_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that pass the range checks but fail cross-field consistency checks.

    Returns one row per `weather_history` row and `contradiction`: `dew_point_above_temp`,
    `humidity_off_dew_point` or `gust_below_wind`.
    """
    return quality.find_inconsistent_measurements(
        read_table(spark, data_dir, "weather_history")
    )


def feed_bias_at_shared_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's temperature bias relative to other feeds that poll the same regions.

    Returns one row per feed in `topic_messages` that shares a region and 15-minute window with
    another, with the mean and root mean square of its differences. A positive bias means warmer.
    """
    return messages.feed_bias(read_table(spark, data_dir, "topic_messages"))


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting temperatures stored for the same region and timestamp.

    Run this before compaction, which keeps only the last stored row. Returns one row per region and
    timestamp, with the range of its finite temperatures and the first and last values stored.
    """
    return quality.find_temperature_conflicts(
        read_table(spark, data_dir, "weather_history")
    )


def stuck_temperature_runs(
    spark: SparkSession, data_dir: str, min_length_s: int = faults.STUCK_AFTER_S
) -> DataFrame:
    """Find the periods in which a source was stuck reporting the same temperature.

    A stuck source still delivers on time, so no delay alert fires. Returns one row per run of
    identical values, at most 30 minutes apart, that lasts at least `min_length_s`.
    """
    return faults.find_stuck_runs(
        read_table(spark, data_dir, "weather_history"), min_length_s
    )


def temperature_spikes(
    spark: SparkSession, data_dir: str, jump: float = faults.SPIKE_THRESHOLD
) -> DataFrame:
    """Detect single-point temperature spikes.

    Spikes distort forecasts based on short series. Returns one row per point that is more than
    `jump` degrees above both adjacent points or below both. Each must be within 30 minutes of it.
    """
    return faults.find_spikes(read_table(spark, data_dir, "weather_history"), jump)


def grade_temperature_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    jump: float = faults.SPIKE_THRESHOLD,
    min_length_s: int = faults.STUCK_AFTER_S,
) -> DataFrame:
    """Flag spikes and stuck values in the temperature series for use as model input.

    Writes one row per point to `graded_points`, with a `grade` of `spike`, `frozen` or `good`.
    """
    history = read_table(spark, data_dir, "weather_history")
    graded = faults.grade_points(history, jump, min_length_s)
    path = f"{output_folder(spark, out_dir)}/graded_points"
    return publish_table(graded, path, "obs_date", sort_by=["region", "observed_at"])


def neighbour_temperature_check(
    spark: SparkSession, data_dir: str, radius_m: float = places.NEARBY_M
) -> DataFrame:
    """Compare each region's hourly mean temperature with nearby regions to detect faulty sources.

    Returns one row per region and UTC hour with at least three other regions within `radius_m`. A
    row is `suspect` if its mean is more than 4 degrees from the median of the neighbours' means.
    """
    return places.neighbour_check(
        read_table(spark, data_dir, "weather_history"), radius_m
    )


def plan_backfill(
    spark: SparkSession, data_dir: str, step_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """List the API requests needed to backfill gaps in the weather store.

    Returns one row per request. Each gap longer than `step_s` in a region's `weather_history` gets
    a request every `step_s` after its start, using the coordinates stored there.
    """
    return quality.backfill_requests(
        read_table(spark, data_dir, "weather_history"), step_s
    )


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of regions and observations, per day and overall.

    Indicates when compaction is due. Returns one row per UTC date in `weather_history`, plus a
    grand total with a null date. `n_rows` is exact, and the estimates are within a few percent.
    """
    return quality.estimate_distinct_counts(
        read_table(spark, data_dir, "weather_history")
    )


def wire_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields that producers send but the declared schema drops or parses incorrectly.

    Returns one row per field name and value type (`kind`) in `topic_messages`, with the number of
    values sent and lost, the number of feeds sending them and the time first seen.
    """
    return messages.schema_drift(
        rebalance_small_scan(read_table(spark, data_dir, "topic_messages"))
    )
