"""Generalized suffix array and longest common prefix (LCP) construction with DataFrame operations.

Input integer sequences have one row per element: `sequence` (any orderable value), `position`
(zero-based), `symbol` (non-negative) and `n_left` (the length of the suffix starting there).
Windows cover one sequence or one range of the array. Equal symbols are only counted and looked up.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.skew import lookup_join
from gustline.session import materialize_as_parquet

_SUFFIX_KEY = ("sequence", "position")
_END_SENTINEL = -1

# `monotonically_increasing_id` stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def with_rank(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add a non-consecutive `rank` that increases with `sort_cols`, which must be a unique key."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumn("rank", F.monotonically_increasing_id())


def build_suffix_array(elements: DataFrame) -> DataFrame:
    """Sort all suffixes by prefix doubling and assign each a `rank` in that order.

    Each iteration doubles the prefix length and ranks prefixes by the ranks of their halves. A
    suffix is resolved once its prefix is unique or reaches the end, and a sequence leaves the loop
    once all its suffixes are resolved. The ranks from all iterations determine the global order.
    `max_lcp` is an upper bound on a suffix's LCP with any other suffix, and `previous` is the
    preceding symbol.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    active = elements.withColumns(
        {
            "previous": F.lag("symbol").over(sequence_window),
            "ranks": F.array("symbol"),
            "max_lcp": F.col("n_left"),
        }
    )
    resolved, prefix_length = [], 1
    while True:
        head = F.element_at("ranks", -1)
        sequence_max_lcp = F.max("max_lcp").over(Window.partitionBy("sequence"))
        rank_pair = {
            "head": head,
            "tail": F.lead(head, prefix_length, _END_SENTINEL).over(sequence_window),
        }
        active = materialize_as_parquet(
            active.withColumns({**rank_pair, "open": sequence_max_lcp >= prefix_length})
        )
        resolved.append(active.filter("NOT open"))
        active = active.filter("open")
        if active.isEmpty():
            break
        prefix_length *= 2
        prefixes = with_rank(active.groupBy(*rank_pair).count(), list(rank_pair))
        lcp_bound = F.when(F.col("count") == 1, prefix_length - 1)
        active = lookup_join(active, prefixes, list(rank_pair), "inner").withColumns(
            {
                "ranks": F.array_append("ranks", F.col("rank")),
                "max_lcp": F.least("max_lcp", lcp_bound),
            }
        )
        active = active.drop("rank", "count")
    suffixes = reduce(DataFrame.unionByName, resolved).drop(*rank_pair, "open")
    return materialize_as_parquet(
        with_rank(suffixes, ["ranks", *_SUFFIX_KEY]).drop("ranks")
    )


def with_lcp(suffixes: DataFrame) -> DataFrame:
    """Add `lcp`, the length of the longest common prefix with the previous suffix in rank order.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous
    position. Only the remaining (irreducible) pairs are compared, and their LCPs sum to O(n log n)
    (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    other = F.struct(*_SUFFIX_KEY, "symbol", "previous", "max_lcp")
    predecessors = _shift_ranks(suffixes).select("rank", other.alias("other"))
    pairs = suffixes.join(predecessors, "rank").filter("symbol = other.symbol")
    pairs = pairs.filter(
        ~F.coalesce(F.col("previous") == F.col("other.previous"), F.lit(False))
    )
    limit = F.least("max_lcp", "other.max_lcp")
    steps = pairs.withColumns(
        {"limit": limit, "step": F.explode(F.sequence(F.lit(0), limit - 1))}
    )
    probe_keys = F.array(
        F.struct("sequence", (F.col("position") + F.col("step")).alias("position")),
        F.struct(
            "other.sequence",
            (F.col("other.position") + F.col("step")).alias("position"),
        ),
    )
    probes = steps.select("rank", "limit", "step", F.inline(probe_keys))
    symbols = probes.join(suffixes.select(*_SUFFIX_KEY, "symbol"), list(_SUFFIX_KEY))
    is_mismatch = F.min("symbol") != F.max("symbol")
    lcp_bound = F.when(is_mismatch, F.col("step")).otherwise(F.col("limit"))
    comparisons = symbols.groupBy("rank", "limit", "step").agg(lcp_bound.alias("reach"))
    irreducible_lcps = comparisons.groupBy("rank").agg(F.min("reach").alias("lcp"))

    sequence_window = Window.partitionBy("sequence").orderBy("position")
    match_end = F.max(F.col("position") + F.coalesce("lcp", F.lit(0))).over(
        sequence_window
    )
    return suffixes.join(irreducible_lcps, "rank", "left").withColumn(
        "lcp", match_end - F.col("position")
    )


def with_interval(suffixes: DataFrame, min_lcp: int) -> DataFrame:
    """Add `interval`, the first rank of the maximal range sharing a prefix of length `min_lcp`."""
    df = suffixes.withColumn("part", _rank_partition_id())
    last_start = F.max(F.when(F.col("lcp") < min_lcp, F.col("rank")))
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    summaries = df.groupBy("part").agg(last_start.alias("last"))
    preceding_starts = summaries.select(
        "part", F.max("last").over(preceding_window).alias("carried")
    )
    interval = F.coalesce(
        last_start.over(Window.partitionBy("part").orderBy("rank")), "carried"
    )
    return (
        _join_partition_summaries(df, preceding_starts)
        .withColumn("interval", interval)
        .drop("part", "carried")
    )


def _shift_ranks(suffixes: DataFrame) -> DataFrame:
    """Replace each suffix's rank with the rank of its successor."""
    df = suffixes.withColumn("part", _rank_partition_id())
    summaries = df.groupBy("part").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    boundaries = summaries.select(
        "part", "last", F.lead("first").over(Window.orderBy("part")).alias("next")
    )
    next_rank = F.when(F.col("rank") == F.col("last"), F.col("next")).otherwise(
        F.col("rank") + 1
    )
    return (
        _join_partition_summaries(df, boundaries)
        .withColumn("rank", next_rank)
        .select(*suffixes.columns)
    )


def _rank_partition_id() -> Column:
    return F.shiftright("rank", _ROW_BITS)


def _join_partition_summaries(df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Broadcast join `summaries`, which is safe as it has at most one row per shuffle partition."""
    return df.join(F.broadcast(summaries), "part")
