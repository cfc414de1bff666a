"""Impute a region's missing hourly temperatures from the nearest sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.times import HOUR_S
from gustline.operators.observations import hourly_means_with_position
from gustline.operators.proximity import find_nearest_sites
from gustline.operators.skew import lookup_join
from gustline.session import checkpoint_to_shared_folder


def estimate_missing_hours(
    history: DataFrame, k: int = 3, max_distance_m: int = 100_000
) -> DataFrame:
    """Impute each region's missing hourly mean temperatures from its `k` nearest other sites.

    A neighbour's estimate is its own mean plus the region's offset from it, interpolated between
    the nearest earlier and later hours where both have data. Estimates are averaged, and hours
    without any are omitted. The windows run over hourly means: 24 rows a day.
    """
    means = checkpoint_to_shared_folder(hourly_means_with_position(history))
    sites = means.groupBy("lat", "lon").agg(F.min("region").alias("site_id"))
    means_with_site = lookup_join(means, sites, ["lat", "lon"])
    site_means = means_with_site.groupBy(
        F.col("site_id").alias("neighbour_id"), "hour"
    ).agg(F.avg("mean_temp").alias("neighbour_temp"))
    paired_means = (
        means_with_site.select("region", "site_id")
        .distinct()
        .join(find_nearest_sites(sites, k, max_distance_m), "site_id")
        .join(site_means, "neighbour_id")
        .join(means, ["region", "hour"], "left")
    )

    region_temp = F.col("mean_temp")
    neighbour_temp = F.col("neighbour_temp")
    known_offset = F.when(
        region_temp.isNotNull(),
        F.struct("hour", (region_temp - neighbour_temp).alias("difference")),
    )
    pair_window = Window.partitionBy("region", "neighbour_id")
    with_offsets = paired_means.withColumns(
        {
            "before": F.last(known_offset, ignorenulls=True).over(
                pair_window.orderBy("hour")
            ),
            "after": F.last(known_offset, ignorenulls=True).over(
                pair_window.orderBy(F.desc("hour"))
            ),
        }
    )
    before, after = F.col("before"), F.col("after")
    weight = (F.col("hour") - before["hour"]) / (after["hour"] - before["hour"])
    estimate = (
        neighbour_temp
        + (1 - weight) * before["difference"]
        + weight * after["difference"]
    )
    return (
        with_offsets.filter(
            region_temp.isNull() & before.isNotNull() & after.isNotNull()
        )
        .groupBy(
            "region", F.timestamp_seconds(F.col("hour") * HOUR_S).alias("hour_start")
        )
        .agg(F.avg(estimate).alias("temp"), F.count("*").alias("n_sites"))
    )
