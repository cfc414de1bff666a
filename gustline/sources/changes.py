"""Merge-on-read keyed tables, where a streaming batch's cost is proportional to its changes.

Each batch appends only its own rows, and readers merge the rows by key. When a date partition
accumulates too many writes, the small ones are compacted. A large write is left until the others
add up to its size, so a row is rewritten only a few times however many batches its date receives.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.sources.tables import Batch, VersionedTable

MAX_WRITES_PER_DATE = 12


class MergeSpec(NamedTuple):
    """Rules for merging rows with the same `key`: one SQL aggregate per non-key column.

    The merge must be associative and commutative, as subsets may be merged first in any order.
    """

    key: Sequence[str]
    aggregates: Mapping[str, str]

    @classmethod
    def first(
        cls, key: Sequence[str], values: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Keep the `values` of the first row per key, ordered by `order_by`."""
        return cls._choosing("min_by", key, values, order_by)

    @classmethod
    def last(
        cls, key: Sequence[str], values: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Keep the `values` of the last row per key, ordered by `order_by`."""
        return cls._choosing("max_by", key, values, order_by)

    @classmethod
    def distinct(cls, *key: str) -> Self:
        return cls(key, {})

    @classmethod
    def _choosing(
        cls,
        agg_func: str,
        key: Sequence[str],
        values: Sequence[str],
        order_by: Sequence[str],
    ) -> Self:
        sort_key = f"struct({', '.join(order_by)})"
        return cls(
            key,
            {name: f"{agg_func}({name}, {sort_key})" for name in (*values, *order_by)},
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        if not self.aggregates:
            return df.select(*self.key).distinct()
        aggregates = (F.expr(sql).alias(name) for name, sql in self.aggregates.items())
        return df.groupBy(*self.key).agg(*aggregates)


class ChangeTable:
    """A table with one row per merge key (`fold.key`), stored as a change log.

    The key includes `date_column`. The optional `prune` callback runs during compaction and may
    drop rows that readers no longer need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: MergeSpec,
        date_column: str | None = None,
        sort_by: Sequence[str] = (),
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        properties = {"kind": type(self).__name__, "fold": fold._asdict()}
        self.log = VersionedTable(spark, path, schema, date_column, sort_by, properties)
        self.fold = fold
        self._date_column = date_column
        self._prune = prune

    def add(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Merge `changes` into the table. They are not evaluated if `batch` is already stored."""
        self.add_folded(self.fold(changes), batch)

    def add_folded(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Like `add`, for changes that already have one row per key."""
        self.log.append(changes, batch)
        to_compact = {
            date: self._small_writes(date, names)
            for date, names in self.log.writes().items()
            if len(names) > MAX_WRITES_PER_DATE
        }
        if to_compact:
            merged = self.fold(self.log.read_writes(to_compact))
            self.log.replace_writes(
                self._prune(merged) if self._prune else merged, to_compact
            )

    def dates(self) -> set[str]:
        """Return the dates of the non-empty partitions."""
        return self.log.dates()

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to `dates`. Later changes don't affect it."""
        return read_merged(self.log, dates)

    def logged_around(self, df: DataFrame, column: str) -> DataFrame:
        """Read the unmerged changes within the dates and the integer `column` range of `df`.

        Both filters are pushed down to the scan, so a batch of recent rows reads little more than
        the recent writes.
        """
        if not self.dates():
            return self.log.read()
        date = F.col(self._date_column).cast("string")
        bounds = df.groupBy(date).agg(F.min(column), F.max(column)).collect()
        dates, min_values, max_values = zip(*bounds) if bounds else ((), (0,), (0,))
        return self.log.read(dates).filter(
            F.col(column).between(min(min_values), max(max_values))
        )

    def _small_writes(self, date: str, names: Sequence[str]) -> list[str]:
        """Select the writes to compact, in ascending order of size.

        Take the smaller half, then continue until a write exceeds the total size selected so far.
        """
        selected, total_size = [], 0
        for size, name in sorted(
            (self.log.size_of(name, date), name) for name in names
        ):
            if 2 * len(selected) >= len(names) and size > total_size:
                break
            selected.append(name)
            total_size += size
        return selected


def read_merged(log: VersionedTable, dates: Collection[str] | None = None) -> DataFrame:
    """Read a `ChangeTable` log and merge it by key. Single-write partitions skip the shuffle."""
    writes = {
        date: names
        for date, names in log.writes().items()
        if dates is None or date in dates
    }
    to_merge = {date: names for date, names in writes.items() if len(names) > 1}
    compacted = log.read_writes(
        {date: names for date, names in writes.items() if len(names) == 1}
    )
    if not to_merge:
        return compacted
    return compacted.unionByName(
        MergeSpec(**log.properties["fold"])(log.read_writes(to_merge))
    )
