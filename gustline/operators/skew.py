"""Joins, deduplication and group size checks for data with skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_LIMIT_SETTING = "spark.gustline.maxRowsPerGroup"

_DEFAULT_GROUP_LIMIT = 200_000
_KEY_HASH_BUCKETS = 65_536
_MAX_LISTED_GROUPS = 1_000
_MAX_SALTS = 64
_RANGE_CHUNK = 4_096


def group_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order_by`, using partial aggregation before the shuffle."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by `order_by`, using partial aggregation before the shuffle."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Avoiding structs lets Spark use a hash aggregate for numeric columns, with no sort.
        return df.groupBy(*keys).agg(
            *(agg_func(name, order_by[0]).alias(name) for name in value_cols)
        )
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*keys).agg(selected_row.alias("_chosen")).select(*keys, "_chosen.*")
    )


def aggregate_wide_rows(
    df: DataFrame, keys: Sequence[str], salt_col: str, *aggregates: Column
) -> DataFrame:
    """Group by high-cardinality keys and apply `aggregates` that buffer strings or structs.

    These need a sort aggregate, which Spark would run in the scan task, where a file decompresses
    to many times its size. Shuffling first limits each task's sort to one shuffle partition.
    Keys with more than `group_limit` rows are salted with `salt_col` and aggregated in two stages.
    """
    # Counting a fixed number of hash buckets detects hot keys without a count for every key.
    bucketed = df.withColumn(
        "_slot", F.pmod(F.xxhash64(*keys), F.lit(_KEY_HASH_BUCKETS))
    )
    non_skewed, skewed = split_oversized(bucketed, ["_slot"])
    aggregated = non_skewed.repartition(*keys).groupBy(*keys).agg(*aggregates)
    if skewed is None:
        return aggregated
    return aggregated.unionByName(
        skewed.repartition(*keys, salt_col).groupBy(*keys).agg(*aggregates)
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup` table that has one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key only when both sides are shuffled for the join
    itself, which a table just grouped by `keys` is not. A null-safe comparison forces a shuffle on
    both sides. Spark still broadcasts the lookup table if it is small enough.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame, other: DataFrame, key: str, *salt_cols: str
) -> DataFrame:
    """Run a many-to-many inner join, salting `df` to distribute each key across multiple tasks.

    AQE detects skew from a join's input size, so a key with few rows but high fan-out would stay
    in one task. `other` is replicated once per salt value.
    """
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    n_salts = min(n_partitions, _MAX_SALTS)
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_cols), F.lit(n_salts)))
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    left, right = (
        side.repartition(n_partitions, key, "_salt") for side in (salted, replicated)
    )
    return left.join(right.hint("merge"), [key, "_salt"]).drop("_salt")


def selective_salted_join(
    df: DataFrame, other: DataFrame, key: str, *salt_cols: str
) -> DataFrame:
    """Run a many-to-many inner join, salting only keys with more than `group_limit` output rows."""
    tagged_keys = df.select(key, F.lit(True).alias("own")).union(
        other.select(key, F.lit(False))
    )
    n_pairs = F.count_if("own").cast("double") * F.count_if(~F.col("own"))
    pair_counts = tagged_keys.groupBy(key).agg(n_pairs.alias("n_pairs"))
    hot_keys = pair_counts.filter(
        F.col("n_pairs") > group_limit(df.sparkSession)
    ).select(key)
    if not hot_keys.count():
        return df.join(other, key)
    unsalted_result = lookup_join(df, hot_keys, [key], "left_anti").join(other, key)
    skewed_sides = (
        lookup_join(side, hot_keys, [key], "left_semi") for side in (df, other)
    )
    return unsalted_result.unionByName(salted_join(*skewed_sides, key, *salt_cols))


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, ahead of a step with high fan-out.

    AQE would otherwise coalesce such a small input into very few partitions.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def rebalance_small_scan(scan: DataFrame) -> DataFrame:
    """Rebalance a scan that would leave most cores idle, ahead of JSON parsing.

    JSON compresses so well that a file read by one task can hold enough parsing work for several.
    Large scans already have enough partitions and are not shuffled.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan if 2 * scan.rdd.getNumPartitions() >= n_cores else scan.hint("rebalance")
    )


def split_oversized(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` by group size into rows of groups within `limit` and rows of groups above it.

    `limit` defaults to `group_limit`. The second result is None if no group exceeds it. Oversized
    groups are selected with a filter when there are few, and with a join otherwise.
    """
    key_hash = F.xxhash64(*keys, *(F.isnull(key) for key in keys))
    group_sizes = df.groupBy(key_hash.alias("_group")).count()
    oversized = group_sizes.filter(
        F.col("count") > (limit or group_limit(df.sparkSession))
    ).drop("count")
    # Without `orderBy`, `take` would run successive jobs over increasing numbers of partitions.
    oversized_hashes = [
        group for (group,) in oversized.orderBy("_group").take(_MAX_LISTED_GROUPS + 1)
    ]
    if not oversized_hashes:
        return df, None
    if len(oversized_hashes) <= _MAX_LISTED_GROUPS:
        return df.filter(~key_hash.isin(oversized_hashes)), df.filter(
            key_hash.isin(oversized_hashes)
        )
    hashed = df.withColumn("_group", key_hash)
    return (
        lookup_join(hashed, oversized, ["_group"], "left_anti").drop("_group"),
        lookup_join(hashed, oversized, ["_group"], "left_semi").drop("_group"),
    )


def explode_range(
    df: DataFrame,
    output_col: str,
    start: Column,
    end: Column,
    step: int,
    may_be_long: bool = True,
) -> DataFrame:
    """Explode each row over the integers from `start` to `end` inclusive, in increments of `step`.

    Empty ranges produce no rows. Values are generated in chunks to bound the array size. If
    `may_be_long` is set, the chunks are repartitioned so that long ranges span multiple tasks.
    """
    chunk_starts = F.sequence(start, end, F.lit(step * _RANGE_CHUNK))
    chunks = df.filter(start <= end).withColumn("_chunk", F.explode(chunk_starts))
    if may_be_long:
        chunks = repartition_across_cores(chunks)
    chunk_end = F.least(F.col("_chunk") + step * (_RANGE_CHUNK - 1), end)
    values = F.sequence("_chunk", chunk_end, F.lit(step))
    return chunks.withColumn(output_col, F.explode(values)).drop("_chunk")
