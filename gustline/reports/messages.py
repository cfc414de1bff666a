"""Reports on topic data: malformed messages, schema drift, late readings and stale stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions import wire
from gustline.functions.numeric import floor_div
from gustline.functions.strict_json import parse_records
from gustline.functions.times import QUARTER_HOUR_S, seconds_to_interval
from gustline.operators.decoding import decode_readings, decode_keyed_readings
from gustline.operators.observations import is_plausible
from gustline.operators.ordered import Ordered, preceding_aggregate
from gustline.operators.sessions import LATE_AFTER_S, latest
from gustline.operators.skew import lookup_join
from gustline.schemas import READINGS_PER_MESSAGE, STORED_FIELDS, WIRE_FIELDS
from gustline.session import checkpoint_to_shared_folder

# A reading needs these fields to be usable for forecasting.
_REQUIRED_FIELDS = [
    STORED_FIELDS[column] for column in ("region", "dt", "temp", "lat", "lon")
]

_MESSAGES_PER_BLOCK = 4_096
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARK = "'"


def check_messages(
    messages: DataFrame, expected: int = READINGS_PER_MESSAGE
) -> DataFrame:
    """Add a validation `verdict` to each message, and `repeat_of` for duplicates within a feed.

    The verdict is `no_value`, `unreadable`, `wrong_count`, `incomplete` or `ok`. Only messages
    that aren't `ok` keep their `msg_value`. Duplicate payloads are detected by SHA-256, so valid
    payloads are parsed once and never shuffled.
    """
    readings = wire.parse_message(wire.decode_message("msg_value"), _REQUIRED_FIELDS)

    def has_missing_field(reading: Column) -> Column:
        return F.greatest(*(reading[field.name].isNull() for field in _REQUIRED_FIELDS))

    with_counts = messages.withColumn(
        "lacking", F.transform(readings, has_missing_field)
    ).withColumns(
        {
            "n_readings": F.coalesce(F.array_size("lacking"), F.lit(0)),
            "n_incomplete": F.coalesce(
                F.array_size(F.array_remove("lacking", False)), F.lit(0)
            ),
        }
    )
    verdict = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "no_value")
        .when(F.col("lacking").isNull(), "unreadable")
        .when(F.col("n_readings") != expected, "wrong_count")
        .when(F.col("n_incomplete") > 0, "incomplete")
        .otherwise("ok")
    )
    validated = with_counts.withColumns(
        {
            "verdict": verdict,
            "digest": F.unhex(F.sha2("msg_value", 256)),
            "msg_value": F.when(verdict != "ok", F.col("msg_value")),
        }
    )
    validated = checkpoint_to_shared_folder(validated.drop("lacking"))
    by_digest = validated.filter(F.col("digest").isNotNull()).groupBy(
        "feed_id", "digest"
    )
    digest_stats = by_digest.agg(
        F.min("msg_offset").alias("first_offset"), F.count("*").alias("n")
    )
    joined = lookup_join(
        validated, digest_stats.filter(F.col("n") > 1).drop("n"), ["feed_id", "digest"]
    )
    repeat_of = F.nullif("first_offset", "msg_offset")
    return joined.withColumn("repeat_of", repeat_of).drop("digest", "first_offset")


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count values per field name and JSON type, and how many the declared schema would drop."""
    # Prefix each JSON string with a marker, since "7" and 7 are identical once parsed as strings.
    marked_json = F.regexp_replace(
        wire.decode_message("msg_value"), _JSON_STRING, f'"{_STRING_MARK}$1"'
    )
    readings = messages.select(
        "feed_id",
        "sent_at",
        F.explode(parse_records(marked_json, "map<string, string>")).alias("reading"),
    )
    entries = readings.select(
        "feed_id", "sent_at", F.inline(_deduplicate_map_entries(F.col("reading")))
    )
    per_feed = entries.groupBy(
        "key", _json_value_type(F.col("value")).alias("kind"), "feed_id"
    ).agg(F.count("*").alias("n_values"), F.min("sent_at").alias("first_sent_at"))

    field_name = F.substr("key", F.lit(len(_STRING_MARK) + 1))
    json_type = F.col("kind")

    def is_declared_as(*types: str) -> Column:
        return field_name.isin(
            [field.name for field in WIRE_FIELDS if field.type in types]
        )

    is_compatible = (
        (json_type == "null")
        | is_declared_as("string")
        | (is_declared_as("int") & (json_type == "integer"))
        | (
            is_declared_as("double")
            & json_type.isin("integer", "wide integer", "decimal")
        )
    )
    n_lost = F.when(is_compatible, 0).otherwise(F.col("n_values"))
    by_field = per_feed.withColumn("n_lost", n_lost).groupBy(
        field_name.alias("field_name"),
        F.when(json_type == "wide integer", "integer")
        .otherwise(json_type)
        .alias("kind"),
        is_declared_as("int", "double", "string").alias("declared"),
    )
    return by_field.agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_lost").alias("n_lost"),
        F.count_distinct("feed_id").alias("n_feeds"),
        F.min("first_sent_at").alias("first_sent_at"),
    )


def _deduplicate_map_entries(reading: Column) -> Column:
    """Return the last entry for each map key, since `from_json` preserves duplicate keys."""
    keys = F.map_keys(reading)
    entries = F.map_entries(reading)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _json_value_type(value: Column) -> Column:
    """Infer a JSON value's type. Strings must be prefixed with `_STRING_MARK`.

    An integer that does not fit in 32 bits is a `wide integer`.
    """
    is_integer = F.btrim(value, F.lit("-0123456789")) == ""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARK), "string")
        .when(value.startswith("["), "list")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.contains(".") | ~is_integer, "decimal")
        .when(value.try_cast("int").isNull(), "wide integer")
        .otherwise("integer")
    )


def reading_lateness(
    messages: DataFrame, stale_after_s: int = LATE_AFTER_S
) -> DataFrame:
    """Summarize reading age at send time and event-time lag behind earlier messages, per feed."""
    time_field = STORED_FIELDS["dt"]
    event_times = wire.parse_message(wire.decode_message("msg_value"), [time_field])[
        time_field.name
    ]
    parsed = checkpoint_to_shared_folder(
        messages.select("feed_id", "msg_offset", "sent_at", event_times.alias("times"))
    )
    ordered = Ordered.in_blocks(parsed, ["feed_id"], "msg_offset", _MESSAGES_PER_BLOCK)
    with_prior_max = ordered.running(
        newest_before=preceding_aggregate(F.max, F.array_max("times"))
    )
    readings = with_prior_max.withColumn(
        "dt", F.explode(F.col("times").cast("array<bigint>"))
    )
    age = F.unix_seconds("sent_at") - F.col("dt")
    lag = F.greatest(F.col("newest_before") - F.col("dt"), F.lit(0))
    return (
        readings.filter(F.col("dt").isNotNull())
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(age > stale_after_s).alias("n_old"),
            F.max(age).alias("max_age_s"),
            F.count_if(lag > 0).alias("n_out_of_order"),
            F.max(lag).alias("max_lag_s"),
        )
    )


def station_freshness(
    stations: DataFrame, messages: DataFrame, late_after_s: int = LATE_AFTER_S
) -> DataFrame:
    """Classify each station as `fresh`, `silent` or `never` seen, as of the latest message."""
    readings = decode_readings(messages, "region", "dt").filter(
        F.col("region").isNotNull()
    )
    last_activity = readings.groupBy("feed_id", F.col("region").alias("name")).agg(
        F.max("sent_at").alias("last_seen"),
        F.timestamp_seconds(F.max("dt")).alias("last_observed_at"),
    )
    state = (
        F.when(F.col("last_seen").isNull(), "never")
        .when(
            F.col("last_seen") + seconds_to_interval(late_after_s)
            < latest(messages, "sent_at"),
            "silent",
        )
        .otherwise("fresh")
    )
    station_keys = stations.select("station_id", "feed_id", "name")
    return lookup_join(station_keys, last_activity, ["feed_id", "name"]).withColumn(
        "state", state
    )


def feed_bias(messages: DataFrame, slot_s: int = QUARTER_HOUR_S) -> DataFrame:
    """Compute each feed's temperature bias and RMSE against other feeds, by region and time slot.

    The other feeds' mean is derived from the slot total minus the feed's own value, which avoids
    a pairwise self-join.
    """
    readings = decode_keyed_readings(messages, "temp").filter(is_plausible("temp"))
    feed_means = checkpoint_to_shared_folder(
        readings.select("feed_id", "region", "dt", "temp")
        .distinct()
        .groupBy("feed_id", "region", floor_div("dt", slot_s).alias("slot"))
        .agg(F.avg("temp").alias("own"))
    )
    slot_totals = feed_means.groupBy("region", "slot").agg(
        (F.count("*") - 1).alias("n_others"), F.sum("own").alias("total")
    )
    joined = lookup_join(
        feed_means,
        slot_totals.filter(F.col("n_others") > 0),
        ["region", "slot"],
        "inner",
    )
    difference = F.col("own") - (F.col("total") - F.col("own")) / F.col("n_others")
    return joined.groupBy("feed_id").agg(
        F.count_distinct("region").alias("n_regions"),
        F.count("*").alias("n_comparisons"),
        F.avg(difference).alias("bias"),
        F.sqrt(F.avg(difference * difference)).alias("rmse"),
    )
