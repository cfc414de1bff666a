"""Plans for store recovery, compaction, aggregation and retention. Inputs are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions import wire
from gustline.maintenance import predictions, recovery, weather
from gustline.maintenance.daily_totals import DailyTotals
from gustline.schemas import READINGS_PER_MESSAGE, STORED_FIELDS
from gustline.session import output_folder
from gustline.sources.inputs import read_table
from gustline.sources.stores import PredictionStore, WeatherStore
from gustline.sources.tables import publish_table


def replay_topic_into_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topics after consumer offsets are lost, inserting only the missing readings.

    `weather` is seeded from `weather_history`. For each region and timestamp not yet stored, the
    first reading in `topic_messages` is inserted, so reruns are idempotent. Returns one row per
    inserted reading.
    """
    store = WeatherStore(spark, f"{output_folder(spark, out_dir)}/weather")
    store.import_history(read_table(spark, data_dir, "weather_history"))
    weather.replay_messages(read_table(spark, data_dir, "topic_messages"), store)
    inserted = store.read().filter(F.col("feed_id").isNotNull())
    lineage_columns = ["feed_id", "msg_offset"]
    return inserted.select(
        "region", "timestamp", "temp", "humidity", "main", *lineage_columns
    )


def repair_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "topic_messages",
) -> DataFrame:
    """Repair readings affected by truncated messages, kelvin units or millisecond timestamps.

    Writes one row per repaired reading to `repaired_readings`, with the weather store's columns and
    a flag for each defect type. `source` may also be `dead_letters`.
    """
    repaired = recovery.repaired_readings(read_table(spark, data_dir, source))
    return publish_table(repaired, f"{output_folder(spark, out_dir)}/repaired_readings")


def compact_weather_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the weather store as a typed, deduplicated table partitioned by date.

    `compact_weather` keeps the last stored row per region and time, with its `n_copies`, native
    timestamp columns and non-finite values replaced by null. Rows without a region or a valid
    timestamp go to `weather_quarantine`.
    """
    root = output_folder(spark, out_dir)
    history = read_table(spark, data_dir, "weather_history")
    return weather.compact_store(
        history, f"{root}/compact_weather", f"{root}/weather_quarantine"
    )


def refresh_daily_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge topic readings into the daily temperature aggregates, building the table if needed.

    `daily_totals` has one row per region and UTC date. A reading from `topic_messages` is merged,
    and counted in `n_new`, only if its region has no point at that timestamp yet, so the merge is
    idempotent.
    """
    totals = DailyTotals(spark, f"{output_folder(spark, out_dir)}/daily_totals")
    if totals.table.version() == 0:
        totals.rebuild(read_table(spark, data_dir, "weather_history"))
    totals.merge(read_table(spark, data_dir, "topic_messages"))
    return totals.table.read()


def republish_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    readings_per_message: int = READINGS_PER_MESSAGE,
) -> DataFrame:
    """Republish the stored observations as messages and summarise each decoded payload.

    Useful for seeding a new topic or consumer. Each region's UTC day is split, in time order, into
    numbered chunks of `readings_per_message`. Returns one row per message in `history_messages`. A
    rerun publishes only newly stored rows, as additional chunks.
    """
    path = f"{output_folder(spark, out_dir)}/history_messages"
    history = read_table(spark, data_dir, "weather_history")
    messages = weather.republish(history, path, readings_per_message)
    fields = [STORED_FIELDS["dt"], STORED_FIELDS["temp"]]
    payload = wire.decode_message("msg_value")
    parsed = messages.withColumn("read", wire.parse_message(payload, fields))
    timestamps = F.col("read.data_dt").cast("array<bigint>")
    temps = F.col("read.data_temp")
    return parsed.select(
        "region",
        "obs_date",
        "chunk",
        F.size(timestamps).alias("n_readings"),
        F.element_at(timestamps, 1).alias("first_dt"),
        F.element_at(timestamps, -1).alias("last_dt"),
        F.size(F.array_compact(temps)).alias("n_temps"),
        F.array_max(temps).alias("max_temp"),
    )


def expire_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retention_s: int = predictions.RETENTION_S,
) -> DataFrame:
    """Remove invalid, duplicate and expired predictions, and return each row's status as `fate`.

    `predictions` is seeded from `stored_predictions`. Rows marked `invalid`, `duplicate` or
    `expired` move to `removed_predictions`, and the rest are marked `kept`. A prediction expires
    once its region has an observation more than `retention_s` after it.
    """
    root = output_folder(spark, out_dir)
    store = PredictionStore(spark, f"{root}/predictions")
    store.import_predictions(read_table(spark, data_dir, "stored_predictions"))
    history = read_table(spark, data_dir, "weather_history")
    removed = predictions.expire(
        store, history, f"{root}/removed_predictions", retention_s
    )
    retained = store.predictions().withColumn("fate", F.lit("kept"))
    return retained.unionByName(removed.drop("other_fields"))


def normalize_forecast_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize forecast timestamps and deduplicate forecasts for the same region and instant.

    Reads `stored_predictions` followed by the items in `forecast_replies`. Writes one row per
    region and instant to `forecasts_by_instant`, with the last temperature and the first model.
    Forecasts whose time is not an ISO 8601 string go to `forecast_quarantine`.
    """
    root = output_folder(spark, out_dir)
    stored = read_table(spark, data_dir, "stored_predictions")
    forecasts = predictions.union_forecasts(
        stored, read_table(spark, data_dir, "forecast_replies")
    )
    quarantined = forecasts.filter(F.isnull("forecast_at")).drop("forecast_at", "rank")
    publish_table(quarantined, f"{root}/forecast_quarantine")
    deduplicated = predictions.deduplicate_forecasts(forecasts)
    return publish_table(
        deduplicated, f"{root}/forecasts_by_instant", "forecast_date", ["region"]
    )
