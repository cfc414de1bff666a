"""Parquet sinks with atomic, idempotent writes.

Spark writes the rows to a folder that is not yet visible to readers, and a single rename commits
them. A job that stops at any point leaves the previous contents readable, and nothing is ever
overwritten or deleted. Each table expects one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.session import file_stream
from gustline.sources.files import Folder

# Spark's partition name for rows with a null date. It sorts after every date.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_BUCKETS_PER_DATE = 16


class Batch(NamedTuple):
    """Idempotency key for a write, so that a table can detect a replayed batch."""

    writer: str
    number: int

    @classmethod
    def one_off(cls) -> "Batch":
        return cls(uuid.uuid4().hex, 0)


class AppendLog:
    """An append-only table: plain Parquet with one subfolder per batch, readable by any tool."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partitioning = [date_column] if date_column else []

    def is_empty(self) -> bool:
        """Return True if no batch has been appended yet."""
        return self._folder.last_match("batch=*") is None

    def has(self, batch: Batch) -> bool:
        return self._folder.exists(self._name_of(batch))

    def last_number(self, writer: str) -> int | None:
        """Return the number of the last batch appended by `writer`, if any."""
        name = self._folder.last_match(f"batch={writer}_*")
        return int(name.rpartition("_")[2]) if name else None

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append `df`. If `batch` is already committed, skip the write without evaluating `df`."""
        if self.has(batch):
            return
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        writer = df.to(self._schema).write.partitionBy(*self._partitioning)
        writer.parquet(self._folder.path_of(staging_dir))
        self._folder.promote(staging_dir, self._name_of(batch))

    def read(self, batch: Batch | None = None) -> DataFrame:
        """Read the whole table, or only the rows appended by `batch`."""
        self._folder.create()
        path = (
            self._folder.path_of(self._name_of(batch)) if batch else self._folder.path
        )
        return self._spark.read.schema(self._schema).parquet(path).drop("batch")

    def read_stream(self, bounded: bool = True) -> DataFrame:
        """Stream the table from its first batch, without the date partition column."""
        self._folder.create()
        reader = file_stream(self._spark, self._schema, bounded).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._folder.path).drop(*self._partitioning)

    @staticmethod
    def _name_of(batch: Batch) -> str:
        return f"batch={batch.writer}_{batch.number:010d}"


@dataclass
class _Manifest:
    """Metadata for one table version: the writes per date partition and the committed batches."""

    version: int = 0
    schema: dict | None = None
    date_column: str | None = None
    writes: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number


class VersionedTable:
    """A mutable table in which each commit rewrites only the affected date partitions.

    Dates are ISO strings or `NULL_DATE_PARTITION`. An existing table can be opened by path alone.
    Files are sorted by `sort_by`, so a reader that filters on its first column skips most pages.
    `properties` are stored in the manifest for readers to use.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        date_column: str | None = None,
        sort_by: Sequence[str] = (),
        properties: dict | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._sort_by = sort_by
        self._seen: _Manifest | None = None
        if schema is None:
            manifest = self._latest()
            if manifest.schema is None:
                raise FileNotFoundError(f"There is no table at {path}.")
            schema = StructType.fromJson(manifest.schema)
            date_column = manifest.date_column
            properties = manifest.properties
        self.properties = properties or {}
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._date_column = date_column

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._latest().version

    def has(self, batch: Batch) -> bool:
        return self._latest().has(batch)

    def writes(self) -> Mapping[str, Sequence[str]]:
        """Map each date partition to the names of the writes that contain its rows."""
        return self._latest().writes

    def size_of(self, write_name: str, date: str) -> int:
        """Return the size in bytes of one date partition within a write."""
        return self._folder.size_of(self._folder_of(write_name, date))

    def dates(self, since: str = "") -> set[str]:
        """Return the table's date partitions on or after `since`."""
        return {date for date in self._latest().writes if date >= since}

    def dates_of(self, df: DataFrame) -> set[str]:
        """Collect the date partitions of `df`. The result is small, at most one value per day."""
        if not self._date_column:
            return {NULL_DATE_PARTITION}
        dates = df.select(self._date_column).distinct()
        date_strings = dates.select(F.col(self._date_column).cast("string"))
        return {date or NULL_DATE_PARTITION for (date,) in date_strings.collect()}

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only `dates`. Later commits don't affect it."""
        return self.read_writes(self._writes_of(dates))

    def read_writes(self, writes: Mapping[str, Sequence[str]]) -> DataFrame:
        """Read only the given `writes`, a mapping of date partition to write names."""
        paths = [self._folder.path_of(name) for name in self._folders(writes)]
        if not paths:
            null_cols = (
                F.lit(None).cast(col.dataType).alias(col.name) for col in self._schema
            )
            return self._spark.range(0).select(*null_cols).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(*self._schema.names)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df` without rewriting existing data."""
        self.replace(df, dates=(), batch=batch)

    def replace(
        self,
        df: DataFrame,
        dates: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Atomically drop the partitions in `dates` (all by default) and add `df`."""
        self.replace_writes(df, self._writes_of(dates), batch)

    def clear(self) -> None:
        """Drop all rows."""
        self.replace_writes(None, self.writes())

    def replace_writes(
        self,
        df: DataFrame | None,
        to_drop: Mapping[str, Sequence[str]],
        batch: Batch | None = None,
    ) -> None:
        """Atomically drop the writes listed per date partition in `to_drop` and add `df`."""
        current = self._latest()
        if current.has(batch):
            return
        writes = {
            date: remaining_writes
            for date, names in current.writes.items()
            if (
                remaining_writes := [
                    name for name in names if name not in to_drop.get(date, ())
                ]
            )
        }
        if df is not None:
            name = f"write={current.version + 1}_{uuid.uuid4().hex}"
            for date in self._write(df.to(self._schema), name):
                writes[date] = [*writes.get(date, []), name]
        batches = current.batches | ({batch.writer: batch.number} if batch else {})
        layout = self._schema.jsonValue(), self._date_column
        updated = _Manifest(
            current.version + 1, *layout, writes, batches, self.properties
        )
        staging_file = f"_versions/{uuid.uuid4().hex}.draft"
        self._folder.write_text(staging_file, json.dumps(asdict(updated)))
        self._folder.promote(staging_file, self._manifest_name(updated.version))
        self._seen = updated

    def superseded_folders(self) -> list[str]:
        """List folders the current version no longer references, for a retention job to delete.

        A reader that started before the last commit may still need them.
        """
        manifest = self._latest()
        in_use = set(self._folders(manifest.writes))
        writes = [
            name
            for name in self._folder.matches("write=*")
            if int(name.removeprefix("write=").partition("_")[0]) <= manifest.version
        ]
        folders = [
            self._folder_of(name, date)
            for name in writes
            for date in self._dates_in(name)
        ]
        return [self._folder.path_of(name) for name in folders if name not in in_use]

    def _write(self, df: DataFrame, write_name: str) -> list[str]:
        partition_cols = [self._date_column] if self._date_column else []
        if partition_cols:
            # Rebalancing coalesces a small date partition into one file and splits up a large one.
            # Bucketing lets several tasks write a medium-sized partition in parallel.
            bucket_hash = F.hash(self._sort_by[0]) if self._sort_by else F.lit(0)
            bucketed = df.withColumn(
                "_bucket", F.pmod(bucket_hash, F.lit(_BUCKETS_PER_DATE))
            )
            df = bucketed.hint("rebalance", *partition_cols, "_bucket").drop("_bucket")
        if self._sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self._sort_by)
        df.write.partitionBy(*partition_cols).parquet(self._folder.path_of(write_name))
        return self._dates_in(write_name)

    def _dates_in(self, write_name: str) -> list[str]:
        if not self._date_column:
            return [NULL_DATE_PARTITION]
        folders = self._folder.matches(f"{write_name}/{self._date_column}=*")
        return [folder.partition("=")[2] for folder in folders]

    def _folder_of(self, write_name: str, date: str) -> str:
        return (
            f"{write_name}/{self._date_column}={date}"
            if self._date_column
            else write_name
        )

    def _writes_of(self, dates: Collection[str] | None) -> Mapping[str, Sequence[str]]:
        writes = self.writes()
        return (
            writes
            if dates is None
            else {date: writes.get(date, ()) for date in sorted(dates)}
        )

    def _folders(self, writes: Mapping[str, Sequence[str]]) -> list[str]:
        return [
            self._folder_of(name, date)
            for date, names in writes.items()
            for name in names
        ]

    def _latest(self) -> _Manifest:
        """Return the latest manifest. The growing version log is listed only on a cache miss."""
        if self._seen is None or self._folder.exists(
            self._manifest_name(self._seen.version + 1)
        ):
            name = self._folder.last_match("_versions/*.json")
            fields = (
                json.loads(self._folder.read_text(f"_versions/{name}")) if name else {}
            )
            self._seen = _Manifest(**fields)
        return self._seen

    @staticmethod
    def _manifest_name(version: int) -> str:
        return f"_versions/{version:012d}.json"


def publish_table(
    df: DataFrame,
    path: str,
    date_column: str | None = None,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the contents of the table at `path` with `df`, and return the new snapshot."""
    table = VersionedTable(
        df.sparkSession, path, df.schema.toNullable(), date_column, sort_by
    )
    table.replace(df)
    return table.read()
