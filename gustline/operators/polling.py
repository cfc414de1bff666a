"""Build requests from cycles and station lists, validate the responses and encode messages."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions import wire
from gustline.functions.flatten import flatten_to_json
from gustline.functions.geo import is_valid_position
from gustline.functions.strict_json import is_json_object
from gustline.operators.skew import lookup_join, selective_salted_join
from gustline.schemas import READINGS_PER_MESSAGE, SAMPLE_OFFSETS_S

# See `gustline.sources.weather_service`.
Transport = Callable[[DataFrame], DataFrame]

CYCLE_KEY = ["feed_id", "cycle_id"]
CALL_KEY = ["cycle_id", "station_id", "slot", "dt"]


def flag_station_problems(stations: DataFrame) -> DataFrame:
    """Add `problem`: the first match of `no_name`, `bad_position` or `repeated_name`, else null."""
    first_ids = stations.groupBy("feed_id", "name").agg(
        F.min("station_id").alias("first_use")
    )
    problem = (
        F.when(F.col("name").isNull() | (F.trim("name") == ""), "no_name")
        .when(
            ~is_valid_position("latitude", "longitude").eqNullSafe(True), "bad_position"
        )
        .when(F.col("station_id") > F.col("first_use"), "repeated_name")
    )
    joined = lookup_join(stations, first_ids, ["feed_id", "name"])
    return joined.withColumn("problem", problem).drop("first_use")


def explode_sample_times(
    cycles: DataFrame, offsets_s: Sequence[int] = SAMPLE_OFFSETS_S
) -> DataFrame:
    """Explode to one `slot` per offset, with `dt` as the start in epoch seconds minus the offset."""
    started_at_s = F.unix_seconds("started_at")
    sample_times = F.array(*(started_at_s - offset for offset in offsets_s))
    return cycles.select("*", F.posexplode(sample_times).alias("slot", "dt"))


def plan_requests(
    stations: DataFrame,
    cycles: DataFrame,
    endpoint: str,
    offsets_s: Sequence[int] = SAMPLE_OFFSETS_S,
    units: str = "metric",
) -> DataFrame:
    """Build one request, with its `url`, per cycle, station in the cycle's feed, and slot."""
    station_urls = stations.select(
        "feed_id",
        "station_id",
        "name",
        wire.build_station_url(endpoint, "latitude", "longitude", units).alias("url"),
    )
    cycle_stations = selective_salted_join(cycles, station_urls, "feed_id", "cycle_id")
    requests = explode_sample_times(cycle_stations, offsets_s)
    return requests.withColumn("url", wire.build_request_url("url", "dt"))


def fetch_readings(requests: DataFrame, transport: Transport) -> DataFrame:
    """Add each request's response and `outcome`: `no_answer`, `http_error`, `bad_body` or `ok`."""
    outcome = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != 200, "http_error")
        .when(~is_json_object("body"), "bad_body")
        .otherwise("ok")
    )
    return transport(requests).withColumn("outcome", outcome)


def mark_successful_pairs(responses: DataFrame) -> DataFrame:
    """Add `pair_ok`: whether all of the station's calls in this cycle succeeded."""
    station_window = Window.partitionBy(*CYCLE_KEY, "station_id")
    return responses.withColumn(
        "pair_ok", F.bool_and(F.col("outcome") == "ok").over(station_window)
    )


def keep_successful_pairs(responses: DataFrame) -> DataFrame:
    """Drop both of a station's responses in a cycle if either call failed."""
    return mark_successful_pairs(responses).filter("pair_ok").drop("pair_ok")


def validate_cycles(
    cycles: DataFrame,
    responses: DataFrame,
    expected_readings: int = READINGS_PER_MESSAGE,
) -> DataFrame:
    """Return each cycle's counts and `verdict`: `published`, `too_few` or `too_many`.

    Only the reading count is checked, so a list with one extra station passes when one of its
    stations fails.
    """
    station_counts = responses.groupBy(*CYCLE_KEY, "station_id").agg(
        F.count("*").alias("n_calls"),
        F.count_if(F.col("outcome") != "ok").alias("n_failed"),
    )
    has_failures = F.col("n_failed") > 0
    all_cycles = station_counts.unionByName(
        cycles.select(*CYCLE_KEY), allowMissingColumns=True
    )
    counts = all_cycles.groupBy("cycle_id", "feed_id").agg(
        F.count("station_id").alias("n_stations"),
        F.coalesce(F.sum("n_failed"), F.lit(0)).alias("n_failed_calls"),
        F.sum(F.when(~has_failures, F.col("n_calls")).otherwise(0)).alias("n_readings"),
        F.min(F.when(has_failures, F.col("station_id"))).alias("first_failed_station"),
    )
    verdict = (
        F.when(F.col("n_readings") < expected_readings, "too_few")
        .when(F.col("n_readings") > expected_readings, "too_many")
        .otherwise("published")
    )
    return counts.select(
        *counts.columns[:-1], verdict.alias("verdict"), "first_failed_station"
    )


def keep_complete_cycles(
    responses: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Keep the responses of the cycles that pass `validate_cycles`."""
    valid_cycles = validation_results.filter(F.col("verdict") == "published").select(
        *CYCLE_KEY
    )
    return lookup_join(responses, valid_cycles, CYCLE_KEY, "left_semi")


def tag_readings(responses: DataFrame) -> DataFrame:
    """Add `reading`: the flattened JSON body, with the station's name as its `region_name`."""
    return responses.withColumn(
        "reading", flatten_to_json("body", "region_name", "name")
    )


def build_cycle_messages(readings: DataFrame) -> DataFrame:
    """Build one keyless message per cycle, sorted by station and slot. Validation bounds its size."""
    sorted_readings = F.array_sort(
        F.collect_list(F.struct("station_id", "slot", "reading"))
    )
    by_cycle = readings.groupBy(
        "feed_id",
        F.col("cycle_id").alias("msg_offset"),
        F.col("started_at").alias("sent_at"),
    )
    return by_cycle.agg(
        wire.encode_message(sorted_readings["reading"]).alias("msg_value")
    )
