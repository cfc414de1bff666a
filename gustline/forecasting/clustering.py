"""Cluster regions by their daily temperature profile."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.times import DAY_S
from gustline.operators.observations import temperature_points
from gustline.session import checkpoint_to_shared_folder

SLOTS_PER_DAY = 8
N_CLUSTERS = 3

_PROFILES_PER_TASK = 500_000
_MAX_ITERATIONS = 300
_MAX_ATTEMPTS = 10


def compute_daily_profiles(history: DataFrame) -> DataFrame:
    """Return each region's mean temperature per solar-time slot, centred on the mean of all slots.

    Regions with an empty slot are dropped.
    """
    points = temperature_points(history, "lon").filter(F.col("lon").between(-180, 180))
    solar_time = F.col("dt") + F.col("lon") * (DAY_S // 360)
    slot = F.pmod(F.floor(solar_time / (DAY_S // SLOTS_PER_DAY)), F.lit(SLOTS_PER_DAY))
    slot_means = (
        F.avg(F.when(F.col("slot") == i, F.col("temp"))) for i in range(SLOTS_PER_DAY)
    )
    with_slot = points.withColumn("slot", slot)
    regions = with_slot.groupBy("region").agg(F.array(*slot_means).alias("means"))
    daily_mean = (
        F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x) / SLOTS_PER_DAY
    )
    # Round off floating-point noise from summation order, so equal series give equal profiles.
    profile = F.transform("means", lambda mean: F.round(mean - daily_mean, 10))
    complete_regions = regions.filter(daily_mean.isNotNull())
    return complete_regions.select("region", F.array_compact(profile).alias("profile"))


def cluster_regions(history: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """Cluster regions with k-means, capping `k` at the number of distinct profiles."""
    profiles = checkpoint_to_shared_folder(compute_daily_profiles(history))
    assignments = _assign_clusters(profiles, k)
    centroid = F.array(
        *(F.avg(F.col("profile")[i]) for i in range(SLOTS_PER_DAY))
    ).alias("centre")
    centroids = assignments.groupBy("cluster").agg(centroid)
    squared_diffs = F.zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2)
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "region",
        (F.array_max("profile") - F.array_min("profile")).alias("daily_range"),
        "cluster",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    weighted = profiles.groupBy("profile").agg(F.count("*").alias("weight"))
    n_distinct = weighted.count()
    k = min(k, n_distinct)
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))

    # K-means initialization samples each partition, so reproducibility needs a deterministic layout.
    n_partitions = n_distinct // _PROFILES_PER_TASK + 2
    repartitioned = weighted.repartition(n_partitions, "profile").sortWithinPartitions(
        "profile"
    )
    training_data = checkpoint_to_shared_folder(repartitioned)
    k_means = KMeans(
        k=k,
        featuresCol="profile",
        weightCol="weight",
        predictionCol="cluster",
        maxIter=_MAX_ITERATIONS,
        tol=1e-9,
    )
    for seed in range(_MAX_ATTEMPTS):
        model = k_means.setSeed(seed).fit(training_data)
        if (
            model.summary.numIter < _MAX_ITERATIONS
            and min(model.summary.clusterSizes) > 0
        ):
            return model.transform(profiles)
    raise RuntimeError(
        f"k-means has not settled on {k} clusters in {_MAX_ATTEMPTS} attempts."
    )
