"""Window functions over series that are too large for a single task.

A window partitioned by region or feed sends an entire series to one task. This module splits each
series into consecutive blocks and processes them independently. Only one or two rows per block are
combined to propagate results across block boundaries. Results match a plain window exactly.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.numeric import as_column, floor_div
from gustline.operators.skew import group_limit, split_oversized
from gustline.session import checkpoint_to_shared_folder

BLOCK = "_block"

_MERGE_PARTITION = "_home"
_RUN_FIELDS = ("first", "last", "next", "n_rows")


class WindowAggregate(NamedTuple):
    """`F.sum`, `F.min` or `F.max` of a value, over a frame from a series' first row to `reach`."""

    combine: Callable[[str], Column]
    value: Column | str
    reach: int


def running_aggregate(
    agg_func: Callable[[str], Column], value: Column | str
) -> WindowAggregate:
    """Aggregate over all rows up to and including the current row."""
    return WindowAggregate(agg_func, value, Window.currentRow)


def preceding_aggregate(
    agg_func: Callable[[str], Column], value: Column | str
) -> WindowAggregate:
    """Aggregate over all preceding rows; null for the first row."""
    return WindowAggregate(agg_func, value, -1)


def series_aggregate(
    agg_func: Callable[[str], Column], value: Column | str
) -> WindowAggregate:
    """Aggregate over the entire series."""
    return WindowAggregate(agg_func, value, Window.unboundedFollowing)


@dataclass(frozen=True)
class Ordered:
    """Rows partitioned into series by `keys` and sorted by `order`, which must have no ties.

    Construct with `in_blocks`, `by_range` or `balanced`, which differ in how they split series.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    parts: Sequence["Ordered"] = ()

    @classmethod
    def in_blocks(
        cls, df: DataFrame, keys: Sequence[str], order_column: str, width: int
    ) -> Self:
        """Split at multiples of `width` in an integer column, with up to `width` rows per block."""
        return cls(
            df.withColumn(BLOCK, floor_div(order_column, width)), keys, [order_column]
        )

    @classmethod
    def by_range(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition and sort, then split into blocks by row count, regardless of skew.

        Range boundaries are sampled, so the result is checkpointed to keep them stable.
        """
        sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        indexed = sorted_df.withColumn(BLOCK, F.monotonically_increasing_id())
        with_blocks = indexed.withColumn(
            BLOCK, floor_div(BLOCK, group_limit(df.sparkSession))
        )
        return cls(checkpoint_to_shared_folder(with_blocks), keys, order)

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        is_costly: bool = False,
        may_be_long: bool = True,
    ) -> Self:
        """Count the rows in each series and split only the oversized series, by range.

        Splitting reads them twice, so set `is_costly` to checkpoint them if `df` is expensive to
        compute. Pass `may_be_long=False` to skip the count when no series can be oversized.
        """
        regular, oversized = split_oversized(df, keys) if may_be_long else (df, None)
        if oversized is None:
            return cls(df, keys, order)
        split_series = cls.by_range(
            checkpoint_to_shared_folder(oversized) if is_costly else oversized,
            keys,
            order,
        )
        combined = split_series.rows.unionByName(regular.withColumn(BLOCK, F.lit(0)))
        return cls(combined, keys, order, [split_series, cls(regular, keys, order)])

    def in_parts(self, transform: Callable[["Ordered"], DataFrame]) -> DataFrame:
        """Apply `transform` separately to the series split by `balanced` and the rest, then union.

        Unsplit series skip the extra pass and shuffles that propagate results across blocks.
        """
        return reduce(DataFrame.unionByName, map(transform, self.parts or [self]))

    def running(self, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column for each window aggregate."""
        df = self.rows.withColumns(
            {name: as_column(agg.value) for name, agg in aggregates.items()}
        )
        if not self._is_cut:
            return df.withColumns(_build_window_columns(self._window(), aggregates))

        # Prepend a seed row to each block that holds the contribution of the other blocks.
        block_totals = df.groupBy(*self.keys, BLOCK).agg(
            *(agg.combine(name).alias(name) for name, agg in aggregates.items())
        )
        series_aggs = {
            name: agg
            for name, agg in aggregates.items()
            if agg.reach == Window.unboundedFollowing
        }
        seed_aggs = {
            name: preceding_aggregate(agg.combine, name)
            for name, agg in aggregates.items()
        } | series_aggs
        seeds = block_totals.withColumns(
            _build_window_columns(
                Window.partitionBy(*self.keys).orderBy(BLOCK), seed_aggs
            )
        )
        seeded = df.unionByName(
            seeds.withColumn("_seed", F.lit(True)), allowMissingColumns=True
        )
        block_window = Window.partitionBy(*self.keys, BLOCK).orderBy(
            F.desc("_seed"), *self.order
        )
        seed_lookups = {name: running_aggregate(F.first, name) for name in series_aggs}
        windowed = seeded.withColumns(
            _build_window_columns(block_window, aggregates | seed_lookups)
        )
        return windowed.filter(F.col("_seed").isNull()).drop("_seed", BLOCK)

    def numbered(self, name: str) -> DataFrame:
        """Add the 1-based row number within each series as the column `name`."""
        return self.running(**{name: running_aggregate(F.sum, F.lit(1))})

    def at_ranks(self, weight: str, **ranks: Callable[[Column], Column]) -> DataFrame:
        """Compute exact order statistics of the first order column, weighted by `weight`.

        Returns one row per series with its total weight as `n_values` and the value at each of
        `ranks`. Each rank function maps the total weight to a 1-based rank.
        """
        ranked = self.running(
            _rank=running_aggregate(F.sum, weight),
            n_values=series_aggregate(F.sum, weight),
        )
        value = F.col(self.order[0])
        cumulative_weight = F.col("_rank")
        return ranked.groupBy(*self.keys, "n_values").agg(
            *(
                F.min(
                    F.when(cumulative_weight >= rank_func(F.col("n_values")), value)
                ).alias(name)
                for name, rank_func in ranks.items()
            )
        )

    def with_next(self, where: Column | None = None) -> DataFrame:
        """Add the following row in the series as the struct `next`; null for the last row.

        `where` filters the result, and is applied early so that dropped rows skip a second shuffle.
        """
        predicate = F.lit(True) if where is None else where
        row = F.struct(*self._values)
        if not self._is_cut:
            return self.rows.withColumn(
                "next", F.lead(row).over(self._window())
            ).filter(predicate)
        block_window = self._window(BLOCK)
        linked = self.rows.withColumns(
            {
                "next": F.lead(row).over(block_window),
                "_place": F.row_number().over(block_window),
            }
        )
        is_interior = (F.col("_place") > 1) & F.col("next").isNotNull()
        next_row = F.coalesce("next", F.lead(row).over(self._window(_MERGE_PARTITION)))
        merged = _colocate_boundary_rows(linked, is_interior, predicate).withColumn(
            "next", next_row
        )
        return merged.filter(predicate).drop("_place", _MERGE_PARTITION, BLOCK)

    def runs(
        self, label: str, max_gap: int | None = None, where: Column | None = None
    ) -> "Ordered":
        """Collapse each run of consecutive rows with the same `label` (null-safe) into one row.

        A gap larger than `max_gap` in the first order column also ends a run. Each run has `n_rows`
        and three structs: its `first` row, its `last` row, and the `next` row after it.
        `where` filters the runs, and is applied early so that dropped runs skip a second shuffle.
        """

        def is_same_run(earlier: Column, later: Column) -> Column:
            same_label = (
                earlier.isNotNull()
                & later.isNotNull()
                & earlier[label].eqNullSafe(later[label])
            )
            if max_gap is None:
                return same_label
            return same_label & (
                later[self.order[0]] - earlier[self.order[0]] <= max_gap
            )

        def merge_runs(segments: DataFrame, window: WindowSpec) -> DataFrame:
            """Keep the last segment of each run in the window, extended back to the run's start."""
            first = F.col("first")
            last = F.col("last")
            next_row = F.col("next")
            previous_successor = F.coalesce(F.lag(next_row).over(window), first)
            linked = segments.withColumns(
                {
                    "next": F.coalesce(next_row, F.lead(first).over(window)),
                    "_starts": ~is_same_run(
                        F.lag(last).over(window), previous_successor
                    ),
                    "_before": F.sum("n_rows").over(_cumulative_frame(window))
                    - F.col("n_rows"),
                }
            )
            run_start = F.last(
                F.when(F.col("_starts"), F.struct(first, "_before")), ignorenulls=True
            )
            with_start = linked.withColumn(
                "_start", run_start.over(_cumulative_frame(window))
            )
            return with_start.filter(~is_same_run(last, next_row)).withColumns(
                {
                    "first": F.col("_start.first"),
                    "n_rows": F.col("_before")
                    + F.col("n_rows")
                    - F.col("_start._before"),
                    "_is_inner": (F.col("_start._before") > 0) & next_row.isNotNull(),
                }
            )

        predicate = F.lit(True) if where is None else where
        block_keys = [BLOCK] if self._is_cut else []
        row = F.struct(*self._values)
        single_row_runs = self.rows.withColumns(
            {
                "first": row,
                "last": row,
                "next": F.when(F.lit(False), row),
                "n_rows": F.lit(1),
            }
        )
        runs = merge_runs(single_row_runs, self._window(*block_keys))
        if self._is_cut:
            runs = merge_runs(
                _colocate_boundary_rows(runs, F.col("_is_inner"), predicate),
                self._window(_MERGE_PARTITION),
            )
        filtered_runs = runs.filter(predicate).select(
            *self.keys, *block_keys, *_RUN_FIELDS
        )
        return Ordered(filtered_runs, self.keys, ["first"])

    @property
    def _is_cut(self) -> bool:
        return BLOCK in self.rows.columns

    @property
    def _values(self) -> list[str]:
        """The non-key columns, with order columns first so that their structs sort in row order."""
        excluded = {*self.keys, *self.order, BLOCK}
        return [
            *self.order,
            *(name for name in self.rows.columns if name not in excluded),
        ]

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


def _colocate_boundary_rows(
    df: DataFrame, is_interior: Column, predicate: Column
) -> DataFrame:
    """Assign the first and last row of every block to a shared window partition for merging.

    Interior rows are already final, so they stay in their block and are filtered by `predicate`.
    """
    return df.filter(~is_interior | predicate).withColumn(
        _MERGE_PARTITION, F.when(is_interior, F.col(BLOCK))
    )


def _cumulative_frame(
    window: WindowSpec, frame_end: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _build_window_columns(
    window: WindowSpec, aggregates: dict[str, WindowAggregate]
) -> dict[str, Column]:
    return {
        name: agg.combine(name).over(_cumulative_frame(window, agg.reach))
        for name, agg in aggregates.items()
    }


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    overlap: int,
    width: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that depend only on rows within `overlap` of each row, in a single pass.

    Series are split at multiples of `width` in `order_column`, and rows near a boundary are
    replicated across it. `build_columns` receives an unordered window over one block. That window
    may include rows farther away than `overlap`, which the caller must ignore.
    """
    position = F.col(order_column)
    block_ids = F.sequence(
        floor_div(position - overlap, width), floor_div(position + overlap, width)
    )
    replicated = df.withColumn(BLOCK, F.explode(block_ids))
    windowed = replicated.withColumns(build_columns(Window.partitionBy(*keys, BLOCK)))
    return windowed.filter(F.col(BLOCK) == floor_div(position, width)).drop(BLOCK)
