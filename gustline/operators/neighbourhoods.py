"""Exact spatial neighbourhood medians that scale to densely clustered positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.geo import distance_m
from gustline.functions.numeric import ceil_div, floor_div
from gustline.operators.ordered import Ordered, series_aggregate, running_aggregate
from gustline.operators.proximity import grid_cell, join_within_radius
from gustline.operators.skew import (
    group_limit,
    lookup_join,
    salted_join,
    split_oversized,
)
from gustline.session import checkpoint_to_shared_folder

_POSITION_COLUMNS = ["lat", "lon"]
_BLOCKS_PER_RADIUS = 32
_DENSE_BLOCK_THRESHOLD = 8
_ROUNDING_MARGIN_M = 0.001


def with_neighbour_median(df: DataFrame, radius_m: float) -> DataFrame:
    """Add `n_neighbours` and `neighbour_median` to rows with `lat`, `lon`, `hour` and `value`.

    A row's neighbours are the other rows in the same hour within `radius_m`. Rows at the same
    position share one neighbourhood that includes them all. Each derives its leave-one-out median
    from that neighbourhood's middle values, which avoids a self-join between them.
    """
    value_counts = df.groupBy(
        F.struct(*_POSITION_COLUMNS).alias("other"), "hour", "value"
    ).count()
    sites = checkpoint_to_shared_folder(
        _summarize_sites(df).withColumn(
            "block", grid_cell(radius_m / _BLOCKS_PER_RADIUS)
        )
    )
    sparse_sites, dense_sites = split_oversized(
        sites, ["block"], _DENSE_BLOCK_THRESHOLD
    )

    neighbours = checkpoint_to_shared_folder(
        join_within_radius(
            sparse_sites, sites.select(*_POSITION_COLUMNS, "most_rows"), radius_m
        )
    )
    # Bound the hourly neighbourhood size using site pairs, which are far fewer than candidate rows.
    size_bounds = neighbours.groupBy(*_POSITION_COLUMNS).agg(
        F.sum("other.most_rows").alias("most_offers")
    )
    may_be_long = (
        size_bounds.filter(F.col("most_offers") > group_limit(df.sparkSession)).count()
        > 0
    )
    pairs = neighbours.withColumn("other", F.col("other").dropFields("most_rows"))
    middle_values = _aggregate_middle_values(
        _filter_to_active_hours(pairs.join(value_counts, "other")), may_be_long
    )
    if dense_sites is not None:
        dense_candidates = _dense_site_candidates(
            dense_sites, sites, value_counts, radius_m
        )
        middle_values = middle_values.unionByName(
            _aggregate_middle_values(dense_candidates, may_be_long=True)
        )

    def leave_one_out_value(rank: str) -> Column:
        """Return the value at `rank` excluding the row's own, which shifts later ranks down one."""
        return F.when(F.col(rank) < F.col("value"), F.col(rank)).otherwise(
            F.col(f"after_{rank}")
        )

    return lookup_join(df, middle_values, [*_POSITION_COLUMNS, "hour"], "inner").select(
        *df.columns,
        (F.col("n_values") - 1).alias("n_neighbours"),
        ((leave_one_out_value("lower") + leave_one_out_value("upper")) / 2).alias(
            "neighbour_median"
        ),
    )


def _summarize_sites(df: DataFrame) -> DataFrame:
    """Return each position's `first_hour`, `last_hour` and peak hourly row count (`most_rows`)."""
    site_hours = df.groupBy(*_POSITION_COLUMNS, "hour").count()
    return site_hours.groupBy(*_POSITION_COLUMNS).agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.max("count").alias("most_rows"),
    )


def _filter_to_active_hours(candidates: DataFrame) -> DataFrame:
    """Drop candidate values from before a site's first hour or after its last."""
    is_active = F.isnull("hour") | F.col("hour").between(
        F.col("first_hour"), F.col("last_hour")
    )
    return candidates.filter(is_active).select(
        *_POSITION_COLUMNS, "hour", "value", "other", "count"
    )


def _aggregate_middle_values(candidates: DataFrame, may_be_long: bool) -> DataFrame:
    """Return `n_values` and the order statistics around the median for each site and hour."""
    # The tiebreaker doesn't affect the median. It only lets long runs of equal values be split.
    order_by = ["value", "other"] if may_be_long else ["value"]
    candidates = checkpoint_to_shared_folder(candidates) if may_be_long else candidates
    return Ordered.balanced(
        candidates, [*_POSITION_COLUMNS, "hour"], order_by, may_be_long=may_be_long
    ).at_ranks(
        "count",
        lower=lambda n: floor_div(n, 2),
        after_lower=lambda n: floor_div(n, 2) + 1,
        upper=lambda n: ceil_div(n, 2),
        after_upper=lambda n: ceil_div(n, 2) + 1,
    )


def _dense_site_candidates(
    dense_sites: DataFrame, sites: DataFrame, value_counts: DataFrame, radius_m: float
) -> DataFrame:
    """Return weighted candidates per dense site that preserve its neighbourhood's middle values.

    A block's core is the sites within range of all its members; its fringe may be within range of
    only some. Members are paired only with the fringe and share one compressed copy of the core.
    """
    centres = dense_sites.groupBy("block").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("other")
    )
    distance = distance_m(*map(F.col, ("lat", "lon", "other.lat", "other.lon")))
    blocks = (
        lookup_join(dense_sites, centres, ["block"])
        .groupBy("block", "other")
        .agg((F.max(distance) + _ROUNDING_MARGIN_M).alias("extent"))
        .select("block", "other.*", "extent")
    )
    search_radius_m = radius_m * (1 + 2 / _BLOCKS_PER_RADIUS)
    excess_distance = F.col("distance_m") - radius_m
    block_neighbours = checkpoint_to_shared_folder(
        join_within_radius(blocks, sites.select(*_POSITION_COLUMNS), search_radius_m)
        .filter(excess_distance <= F.col("extent"))
        .select(
            "block", "other", (excess_distance <= -F.col("extent")).alias("in_core")
        )
    )

    def join_to_members(block_df: DataFrame) -> DataFrame:
        return salted_join(dense_sites, block_df, "block", *_POSITION_COLUMNS)

    fringe = join_to_members(block_neighbours.filter("NOT in_core")).filter(
        distance <= radius_m
    )
    core = join_to_members(
        _compress_core_values(block_neighbours.join(value_counts, "other"))
    )
    return _filter_to_active_hours(core).union(
        _filter_to_active_hours(fringe.join(value_counts, "other"))
    )


def _compress_core_values(candidates: DataFrame) -> DataFrame:
    """Merge core values that no fringe subset can shift to the median into one row per tail."""
    core_weight = F.when(F.col("in_core"), F.col("count")).otherwise(0)
    ranked = Ordered.by_range(
        candidates, ["block", "hour"], ["value", "other"]
    ).running(
        rank=running_aggregate(F.sum, core_weight),
        n_core=series_aggregate(F.sum, core_weight),
        n_fringe=series_aggregate(F.sum, F.col("count") - core_weight),
    )
    rank_offset = F.col("rank") - F.col("n_core") / 2
    rank_margin = F.col("n_fringe") / 2 + 2
    is_low = rank_offset < -rank_margin
    is_high = rank_offset - F.col("count") > rank_margin
    bucket = F.when(is_low, -1).when(is_high, 0).otherwise(F.col("rank"))
    return (
        ranked.filter("in_core")
        .groupBy("block", "hour", bucket)
        .agg(
            F.min("value").alias("value"),
            F.min("other").alias("other"),
            F.sum("count").alias("count"),
        )
    )
