"""Data profiling and data quality reports for the weather store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.geo import is_valid_position
from gustline.functions.names import fold_name
from gustline.functions.numeric import is_finite
from gustline.functions.times import DAY_S, epoch_to_date, parse_timestamp
from gustline.operators.observations import (
    PLAUSIBLE_RANGES,
    deduplicate_observations,
    is_plausible,
    filter_valid_keys,
)
from gustline.operators.ordered import Ordered
from gustline.operators.skew import explode_range, lookup_join
from gustline.schemas import POLL_INTERVAL_S
from gustline.session import checkpoint_to_shared_folder

# Magnus formula coefficients for saturation vapour pressure over water.
_MAGNUS_SLOPE, _MAGNUS_OFFSET_C = 17.62, 243.12


def region_catalog(history: DataFrame) -> DataFrame:
    """Return each region's row count, time range, first stored position and distinct position count."""
    has_position = is_finite("lat") & is_finite("lon")
    observations = history.select(
        "region",
        "doc_id",
        parse_timestamp("timestamp").alias("at"),
        F.when(has_position, F.col("lat")).alias("lat"),
        F.when(has_position, F.col("lon")).alias("lon"),
    )
    positions = observations.groupBy("region", "lat", "lon").agg(
        F.count("*").alias("n_rows"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.min(F.when(F.col("lat").isNotNull(), F.col("doc_id"))).alias("first_doc"),
    )
    return positions.groupBy("region").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min_by("lat", "first_doc").alias("lat"),
        F.min_by("lon", "first_doc").alias("lon"),
        F.count("lat").alias("n_positions"),
    )


def measurement_quality(history: DataFrame) -> DataFrame:
    """Count missing and out-of-range values per region and measurement."""

    def count_field_values(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count_if(F.col(name).isNull() | F.isnan(name)).alias("n_missing"),
            F.count_if(is_plausible(name)).alias("n_good"),
        )

    region_stats = history.groupBy("region").agg(
        F.count("*").alias("n_rows"),
        F.array(*map(count_field_values, PLAUSIBLE_RANGES)).alias("fields"),
    )
    return region_stats.select("region", "n_rows", F.inline("fields")).select(
        "region",
        "field_name",
        "n_rows",
        "n_missing",
        (F.col("n_rows") - F.col("n_missing") - F.col("n_good")).alias(
            "n_out_of_range"
        ),
        (F.col("n_good") / F.col("n_rows")).alias("good_share"),
    )


def find_inconsistent_measurements(
    history: DataFrame, temp_tolerance: float = 0.5, humidity_tolerance: float = 10.0
) -> DataFrame:
    """Check in-range measurements for cross-field consistency and return one row per violation.

    Temperature and dew point determine humidity, so a wrong temperature is detectable from one row.
    """
    temp, humidity, wind, gust = (
        F.when(is_plausible(name), F.col(name))
        for name in ("temp", "humidity", "wind_speed", "wind_gust")
    )
    dew_point = F.when(
        F.col("dew_point").between(*PLAUSIBLE_RANGES["temp"]), F.col("dew_point")
    )

    def log_saturation(celsius: Column) -> Column:
        return _MAGNUS_SLOPE * celsius / (_MAGNUS_OFFSET_C + celsius)

    implied_humidity = 100 * F.exp(log_saturation(dew_point) - log_saturation(temp))
    rules = {
        "dew_point_above_temp": dew_point > temp + temp_tolerance,
        "humidity_off_dew_point": F.abs(humidity - implied_humidity)
        > humidity_tolerance,
        "gust_below_wind": gust < wind,
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    observed_at = parse_timestamp("timestamp").alias("observed_at")
    return history.select(
        "doc_id", "region", observed_at, F.explode(violations).alias("contradiction")
    )


def find_temperature_conflicts(history: DataFrame) -> DataFrame:
    """Return the region and timestamp pairs that have more than one distinct finite temperature."""
    value_counts = (
        filter_valid_keys(history.filter(is_finite("temp")))
        .groupBy("region", "dt", "temp")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
        )
    )
    key_stats = value_counts.groupBy(
        "region", F.timestamp_seconds("dt").alias("observed_at")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_values"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.min_by("temp", "first_doc").alias("first_temp"),
        F.max_by("temp", "last_doc").alias("last_temp"),
    )
    return key_stats.filter(F.col("n_values") > 1)


def name_variants(history: DataFrame) -> DataFrame:
    """Map each region name to the most frequent spelling with the same normalized form."""
    with_region = history.filter(F.col("region").isNotNull())
    counts = with_region.groupBy("region").agg(F.count("*").alias("n_rows"))
    names = checkpoint_to_shared_folder(
        counts.withColumn("folded", fold_name("region"))
    )
    canonical_names = (
        names.filter(F.col("folded") != "")
        .groupBy("folded")
        .agg(
            F.count("*").alias("n_variants"),
            F.min_by("region", F.struct(-F.col("n_rows"), "region")).alias("canonical"),
        )
    )
    return lookup_join(names, canonical_names, ["folded"]).withColumns(
        {
            "n_variants": F.coalesce("n_variants", F.lit(1)),
            "canonical": F.coalesce("canonical", "region"),
        }
    )


def backfill_requests(history: DataFrame, step_s: int = POLL_INTERVAL_S) -> DataFrame:
    """Generate a request every `step_s` to backfill each region's gaps longer than `step_s`."""
    observations = deduplicate_observations(
        history.filter(is_valid_position("lat", "lon")), "lat", "lon"
    )
    start, end = F.col("dt"), F.col("next.dt")
    gaps = Ordered.in_blocks(observations, ["region"], "dt", DAY_S).with_next(
        where=end - start > step_s
    )
    return explode_range(gaps, "wanted", start + step_s, end - 1, step_s).select(
        "region",
        F.col("wanted").alias("dt"),
        "lat",
        "lon",
        F.timestamp_seconds(start).alias("gap_start"),
        F.timestamp_seconds(end).alias("gap_end"),
    )


def estimate_distinct_counts(history: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct regions and observations per date, plus a grand total with a null date.

    The daily theta sketches are merged for the total, so the store is read once. The default size
    gives a standard error of 0.8 percent, and the result is independent of row order.
    """
    daily_sketches = (
        filter_valid_keys(history)
        .groupBy(epoch_to_date("dt").alias("obs_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg(F.xxhash64("region"), log2_entries).alias("regions"),
            F.theta_sketch_agg(F.xxhash64("region", "dt"), log2_entries).alias("keys"),
        )
    )
    return daily_sketches.rollup("obs_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("regions", log2_entries)).alias(
            "approx_regions"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("keys", log2_entries)).alias(
            "approx_keys"
        ),
    )
