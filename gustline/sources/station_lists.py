"""Human-editable station lists, stored as one multi-line JSON array per feed.

For example, the list for feed 7 is the JSON file in the partition folder `feed_id=7`.
"""

import logging

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gustline import schemas
from gustline.functions.numeric import finite_or_null
from gustline.functions.strict_json import parse_json
from gustline.operators.columns import with_parsed
from gustline.sources.tables import AppendLog, Batch, publish_table

_LOG = logging.getLogger(__name__)
_FILE_SCHEMA = "feed_id bigint, file string, value string"

# Station ids are computed as `feed_id * _IDS_PER_FEED + list_pos`.
_IDS_PER_FEED = 2**24


def write_stations(stations: DataFrame, path: str) -> None:
    """Write each feed's list, ordered by `station_id`, under `path`, which must not exist yet.

    Entries are written line by line, so no list is collected in memory.
    """
    entry = F.struct(
        "name",
        finite_or_null("latitude").alias("latitude"),
        finite_or_null("longitude").alias("longitude"),
    )
    feed_window = Window.partitionBy("feed_id").orderBy("station_id")
    line = F.concat(
        F.when(F.lag("station_id").over(feed_window).isNull(), "[\n  ").otherwise("  "),
        F.to_json(entry, {"ignoreNullFields": "false"}),
        F.when(F.lead("station_id").over(feed_window).isNull(), "\n]").otherwise(","),
    )
    # Repartition explicitly: file count drives the cost, but AQE sees only the small data size.
    by_feed = stations.repartition(
        stations.sparkSession.sparkContext.defaultParallelism, "feed_id"
    )
    lines = by_feed.withColumn("line", line).sortWithinPartitions(
        "feed_id", "station_id"
    )
    lines.select("feed_id", "line").write.partitionBy("feed_id").text(path)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read all lists, returning the stations table's columns plus `list_pos` and `list_size`.

    The read fails if a file is not an array of objects; otherwise its feed would silently stop.
    """
    parse_error = F.raise_error(F.concat(F.lit("Not a station list: "), "file"))
    return _stations(
        _read_list_files(spark.read, path), F.coalesce(_parse_entries(), parse_error)
    )


def snapshot_stations(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Like `read_stations`, but snapshot the files so later edits don't affect a running pipeline.

    The lists are copied to `loaded_station_lists` under `root`. Malformed lists are reported in
    `broken_station_lists` with a warning, and all other feeds are still polled.
    """
    snapshots = AppendLog(spark, f"{root}/loaded_station_lists", _FILE_SCHEMA)
    batch = Batch.one_off()
    snapshots.append(_read_list_files(spark.read, path), batch)
    files = snapshots.read(batch)
    report_path = f"{root}/broken_station_lists"
    if n_malformed := publish_table(
        files.filter(_parse_entries().isNull()), report_path
    ).count():
        _LOG.warning(
            "%d station lists can't be read and are not polled; see %s",
            n_malformed,
            report_path,
        )
    return _stations(files, _parse_entries())


def stream_listed_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Stream the `feed_id` of every station list, including lists added later."""
    return _read_list_files(spark.readStream, path).select("feed_id")


def _parse_entries() -> Column:
    return parse_json("value", f"array<{schemas.STATION_ENTRY}>")


def _stations(files: DataFrame, entries: Column) -> DataFrame:
    parsed = with_parsed(files, "entries", entries).withColumn(
        "list_size", F.size("entries")
    )
    exploded = parsed.select("*", F.posexplode("entries").alias("list_pos", "entry"))
    station_id = F.col("feed_id") * _IDS_PER_FEED + F.col("list_pos")
    return exploded.select(
        station_id.alias("station_id"), "feed_id", "list_pos", "entry.*", "list_size"
    )


def _read_list_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    feed_id = F.regexp_extract(file_path, "/feed_id=(-?[0-9]+)/[^/]+$", 1).cast(
        "bigint"
    )
    files = reader.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(feed_id.alias("feed_id"), file_path.alias("file"), "value")
