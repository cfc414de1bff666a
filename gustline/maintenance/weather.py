"""Recover, compact and republish the weather store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.numeric import finite_or_null, floor_div
from gustline.functions.times import epoch_to_date, parse_epoch, parse_timestamp
from gustline.operators.decoding import (
    READING_ORDER,
    decode_keyed_readings,
    to_stored_form,
)
from gustline.operators.observations import filter_valid_keys
from gustline.operators.ordered import Ordered
from gustline.operators.skew import aggregate_wide_rows, first_per_key, lookup_join
from gustline.schemas import OBSERVATION_COLUMNS, READINGS_PER_MESSAGE, STORED_FIELDS
from gustline.session import checkpoint_to_shared_folder
from gustline.sources.stores import WeatherStore
from gustline.sources.tables import AppendLog, Batch, publish_table

_SUN_TIME_COLUMNS = ("sunrise", "sunset")
_VALUE_COLUMNS = [
    name for name in OBSERVATION_COLUMNS if name not in ("region", "timestamp")
]
_REGION_DAY_KEY = ["region", "obs_date"]
_HISTORY_MESSAGES_SCHEMA = """
    region string, obs_date date, chunk bigint, msg_key binary, msg_value binary,
    reading_hashes array<bigint>"""


def replay_messages(messages: DataFrame, store: WeatherStore) -> None:
    """Append the first reading for each region and timestamp that is missing from the store.

    Only the dates present in the messages are read from the store.
    """
    readings = decode_keyed_readings(messages, *STORED_FIELDS)
    deduplicated = first_per_key(readings, ["region", "dt"], READING_ORDER)
    incoming = checkpoint_to_shared_folder(
        to_stored_form(deduplicated.withColumn("obs_date", epoch_to_date("dt")))
    )
    dates = [row.obs_date for row in incoming.select("obs_date").distinct().collect()]
    join_keys = ["region", "timestamp"]
    existing = (
        store.read().filter(F.col("obs_date").isin(dates)).select(*join_keys).distinct()
    )
    store.append_observations(
        incoming.join(existing, join_keys, "left_anti"), Batch.one_off()
    )


def _clean_column(name: str) -> Column:
    return finite_or_null(name) if STORED_FIELDS[name].type == "double" else F.col(name)


def compact_history(history: DataFrame) -> DataFrame:
    """Return the last inserted row per region and time, with typed columns and a copy count."""
    latest = aggregate_wide_rows(
        filter_valid_keys(history),
        ["region", "dt"],
        "doc_id",
        F.max("doc_id").alias("doc_id"),
        F.count("*").alias("n_copies"),
        F.max_by(F.struct(*_VALUE_COLUMNS), "doc_id").alias("values"),
    )
    typed_values = (
        parse_timestamp(name) if name in _SUN_TIME_COLUMNS else _clean_column(name)
        for name in _VALUE_COLUMNS
    )
    return latest.select("*", "values.*").select(
        "region",
        F.timestamp_seconds("dt").alias("observed_at"),
        epoch_to_date("dt").alias("obs_date"),
        "doc_id",
        "n_copies",
        *(value.alias(name) for name, value in zip(_VALUE_COLUMNS, typed_values)),
    )


def find_invalid_key_rows(history: DataFrame) -> DataFrame:
    """Return rows with an invalid compaction key. `reason` is `no_region` or `bad_timestamp`."""
    reason = F.when(F.col("region").isNull(), "no_region").when(
        parse_timestamp("timestamp").isNull(), "bad_timestamp"
    )
    return history.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def compact_store(
    history: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the compacted and quarantine tables, and return the compacted table."""
    publish_table(find_invalid_key_rows(history), quarantine_path)
    return publish_table(
        compact_history(history), table_path, "obs_date", ["region", "observed_at"]
    )


def history_messages(
    history: DataFrame,
    size: int = READINGS_PER_MESSAGE,
    published: DataFrame | None = None,
) -> DataFrame:
    """Encode each region and day, in time order, as numbered messages of at most `size` readings.

    `reading_hashes` identifies the readings in each message. Rows already in `published` are
    skipped, and chunk numbering continues from the last published chunk.
    """
    values = (
        parse_epoch(name) if name in _SUN_TIME_COLUMNS else _clean_column(name)
        for name in _VALUE_COLUMNS
    )
    readings = filter_valid_keys(history).select(
        "region",
        epoch_to_date("dt").alias("obs_date"),
        "dt",
        "doc_id",
        *(value.alias(name) for name, value in zip(_VALUE_COLUMNS, values)),
    )
    null_flags = (F.isnull(name) for name in STORED_FIELDS)
    readings = readings.withColumn("hash", F.xxhash64(*STORED_FIELDS, *null_flags))
    if published is not None:
        readings = checkpoint_to_shared_folder(_filter_unpublished(readings, published))
    daily_series = Ordered.balanced(
        readings, _REGION_DAY_KEY, ["dt", "doc_id"], is_costly=published is None
    )
    chunks = daily_series.in_parts(lambda part: _encode_daily_messages(part, size))
    if published is None:
        return chunks
    chunk_offsets = published.groupBy(*_REGION_DAY_KEY).agg(
        (F.max("chunk") + 1).alias("taken")
    )
    chunk = F.col("chunk") + F.coalesce("taken", F.lit(0))
    return (
        lookup_join(chunks, chunk_offsets, _REGION_DAY_KEY)
        .withColumn("chunk", chunk)
        .drop("taken")
    )


def _encode_daily_messages(daily_series: Ordered, size: int) -> DataFrame:
    numbered = daily_series.numbered("seq")
    reading = F.struct(
        *(F.col(name).alias(field.name) for name, field in STORED_FIELDS.items())
    )
    readings = F.sort_array(F.collect_list(F.struct("seq", reading.alias("reading"))))[
        "reading"
    ]
    return numbered.groupBy(
        *_REGION_DAY_KEY, floor_div(F.col("seq") - 1, size).alias("chunk")
    ).agg(
        F.to_json(readings).cast("binary").alias("msg_value"),
        F.collect_list("hash").alias("reading_hashes"),
    )


def _filter_unpublished(readings: DataFrame, published: DataFrame) -> DataFrame:
    """Drop published rows by content hash and occurrence count, as ids differ between snapshots."""
    join_keys = [*_REGION_DAY_KEY, "hash"]
    published_counts = (
        published.select(*_REGION_DAY_KEY, F.explode("reading_hashes").alias("hash"))
        .groupBy(*join_keys)
        .count()
    )
    # Counting by hash needs every column, so checkpoint to avoid rereading and reparsing the store.
    hash_groups = Ordered.balanced(
        checkpoint_to_shared_folder(readings), join_keys, ["doc_id"]
    )
    numbered = hash_groups.in_parts(lambda part: part.numbered("copy"))
    is_new = F.col("copy") > F.coalesce("count", F.lit(0))
    return (
        lookup_join(numbered, published_counts, join_keys)
        .filter(is_new)
        .drop("copy", "count")
    )


def republish(
    history: DataFrame, path: str, size: int = READINGS_PER_MESSAGE
) -> DataFrame:
    """Append unpublished rows to the message log at `path`, and return all messages in the log."""
    log = AppendLog(history.sparkSession, path, _HISTORY_MESSAGES_SCHEMA)
    published = None if log.is_empty() else log.read()
    log.append(history_messages(history, size, published), Batch.one_off())
    return log.read()
