import pytest
from pyspark.sql import functions as F

from gustline.operators import skew
from gustline.operators.observations import filter_valid_keys
from gustline.operators.series import filter_by_region
from gustline.reports.quality import backfill_requests
from gustline.sources.inputs import read_table
from tests.support.comparison import assert_rows_equal
from tests.support.tables import T0, create_df, make_history_rows, physical_plan


@pytest.mark.parametrize("order", [["rank"], ["rank", "value"]])
def test_first_and_last_per_key_preserve_nulls(spark, order):
    rows = [(None, 1, None), (None, 2, 5), ("a", 1, 3), ("a", 2, None)]
    df = create_df(spark, "key string, rank int, value int", rows)
    assert_rows_equal(skew.first_per_key(df, ["key"], order), rows[::2])
    assert_rows_equal(skew.last_per_key(df, ["key"], order), rows[1::2])


def test_lookup_join_matches_null_keys(spark):
    df = create_df(spark, "key string", [(None,), ("a",)])
    lookup_df = create_df(spark, "key string, value int", [(None, 1)])
    assert_rows_equal(
        skew.lookup_join(df, lookup_df, ["key"]), [(None, 1), ("a", None)]
    )


def test_lookup_join_allows_aqe_to_split_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    df = session.range(0, 60_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = skew.lookup_join(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in physical_plan(joined_df)


def test_salted_join_distributes_hot_key_without_duplicating_pairs(spark):
    left_df = create_df(
        spark, "key int, a int", [(None, 0), *((1, a) for a in range(30))]
    )
    right_df = create_df(spark, "key int, b int", [(None, 0), (2, 0), (1, 1), (1, 2)])
    joined_df = skew.salted_join(left_df, right_df, "key", "a")
    assert_rows_equal(joined_df, [(1, a, b) for a in range(30) for b in (1, 2)])
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


def test_selective_salted_join_salts_only_hot_keys(spark, as_if_large):
    for session, is_salted in ((spark, False), (as_if_large, True)):
        left_df = create_df(
            session, "key int, a int", [(None, 0), (2, 0), *((1, a) for a in range(30))]
        )
        right_df = create_df(
            session, "key int, b int", [(None, 0), (2, 0), (3, 0), (1, 1), (1, 2)]
        )
        joined_df = skew.selective_salted_join(left_df, right_df, "key", "a")
        assert_rows_equal(
            joined_df, [(2, 0, 0), *((1, a, b) for a in range(30) for b in (1, 2))]
        )
        assert ("_salt" in physical_plan(joined_df)) == is_salted


def test_backfill_of_fifty_year_gap_is_distributed_across_partitions(spark):
    rows = make_history_rows([("a", 0, 1.0), ("a", T0, 1.0)], lat=1.0, lon=2.0)
    requests_df = backfill_requests(create_df(spark, "weather_history", rows))
    partition_sizes = [
        n for _, n in requests_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == T0 // 900 - 1 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_rebalance_shuffles_only_scans_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" in physical_plan(
        skew.rebalance_small_scan(spark.range(0, 9, 1, 1))
    )
    assert "Exchange" not in physical_plan(
        skew.rebalance_small_scan(spark.range(0, 9, 1, parallelism))
    )


@pytest.mark.parametrize("n_large", [2, 1_500])
def test_split_oversized_handles_few_and_many_oversized_groups(spark, n_large):
    keys_df = spark.range(2_000).union(spark.range(n_large))
    regular_df, oversized_df = skew.split_oversized(keys_df, ["id"], limit=1)
    assert_rows_equal(regular_df, [(key,) for key in range(n_large, 2_000)])
    assert_rows_equal(oversized_df, [(key,) for key in range(n_large)] * 2)


def test_oversized_split_is_none_when_all_groups_are_within_limit(spark):
    assert skew.split_oversized(spark.range(10), ["id"], limit=1)[1] is None


def test_explode_range_handles_any_length(spark):
    ranges = [(5, 4), (5, 5), (-3, 30_000)]
    df = create_df(spark, "first bigint, last bigint", [*ranges, (1, None)])
    exploded_df = skew.explode_range(df, "value", F.col("first"), F.col("last"), 3)
    assert_rows_equal(
        exploded_df, [(a, b, value) for a, b in ranges for value in range(a, b + 1, 3)]
    )


def test_history_scan_pushes_down_filter_and_parses_timestamps_once(spark, messy_dir):
    df = filter_by_region(
        filter_valid_keys(read_table(spark, messy_dir, "weather_history")), "Ice Camp"
    )
    plan = physical_plan(df.select("dt", "temp"))
    assert "EqualTo(region,Ice Camp)" in plan
    assert "ReadSchema: struct<temp:double,region:string,timestamp:string>" in plan
    assert plan.count("RLIKE") == 1
