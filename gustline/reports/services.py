"""Reports on the weather and forecast services, based on their API call logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline import schemas
from gustline.functions import wire
from gustline.functions.flatten import flat_members
from gustline.functions.numeric import ceil_div, floor_to
from gustline.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    truncate_to_period,
)
from gustline.operators.columns import with_parsed
from gustline.operators.nested import flatten
from gustline.operators.ordered import Ordered, running_aggregate
from gustline.operators.polling import CYCLE_KEY
from gustline.operators.skew import lookup_join
from gustline.session import checkpoint_to_shared_folder

_MILLISECONDS_PER_BLOCK = 65_536


def flatten_response_fields(responses: DataFrame) -> DataFrame:
    """Flatten each JSON object response into one row per field, regardless of its schema."""
    bodies = responses.select("response_id", "body").distinct()
    fields = bodies.select("response_id", F.inline(flat_members("body")))
    is_number = F.col("kind") == "number"
    return fields.select(
        "response_id",
        "flat_key",
        "kind",
        F.when(~is_number, F.col("text")).alias("text_value"),
        F.when(is_number, F.col("text")).cast("double").alias("number_value"),
    )


def parse_typed_responses(responses: DataFrame) -> DataFrame:
    """Parse each HTTP 200 response into one flat, typed row using the service's declared schema.

    The service usually sends `data` as an array, but sometimes as a single object; both are parsed.
    """
    bodies = (
        responses.filter(F.col("status") == 200)
        .select("response_id", "body")
        .distinct()
    )
    parsed = with_parsed(bodies, "answer", wire.parse_response("body"))
    response = F.col("answer")
    single_sample = wire.parse_response(
        "body", f"struct<data: {schemas.WEATHER_SAMPLE}>"
    )["data"]
    normalized = response.withField(
        "data", F.coalesce(response["data"], F.array(single_sample))
    )
    return flatten(
        parsed.withColumn("answer", normalized).select("response_id", "answer.*")
    )


def api_health(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute call counts by outcome and exact median and p95 latency, per feed and hour."""
    keys = ["feed_id", "hour_start"]
    status = F.col("status")
    count_conditions = {
        "n_calls": F.lit(True),
        "n_ok": status == 200,
        "n_throttled": status == 429,
        "n_timeouts": status.isNull(),
        "n_errors": ~status.isin(200, 429),
    }
    calls = (
        responses.select(
            "response_id", "station_id", "called_at", "status", "elapsed_ms"
        )
        .distinct()
        .join(stations.select("station_id", "feed_id"), "station_id", "left")
        .withColumn("hour_start", truncate_to_period("called_at", HOUR_S))
    )
    histogram = checkpoint_to_shared_folder(
        calls.groupBy(*keys, "elapsed_ms").agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    latencies = histogram.filter(F.col("elapsed_ms").isNotNull())
    percentiles = Ordered.in_blocks(
        latencies, keys, "elapsed_ms", _MILLISECONDS_PER_BLOCK
    ).at_ranks(
        "n_calls",
        median_ms=lambda n: ceil_div(n * 50, 100),
        p95_ms=lambda n: ceil_div(n * 95, 100),
    )
    return (
        histogram.unionByName(percentiles, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            *(F.max(name).alias(name) for name in ("median_ms", "p95_ms")),
        )
    )


def cycles_lost_by_station(
    responses: DataFrame, expected: int = schemas.READINGS_PER_MESSAGE
) -> DataFrame:
    """Count each station's polling cycles, its failed cycles, and those dropped as incomplete.

    `n_sole_cause` counts the dropped cycles that were missing only this station's responses.
    """
    polls = checkpoint_to_shared_folder(
        responses.groupBy(*CYCLE_KEY, "station_id").agg(
            F.count("*").alias("n_calls"),
            F.bool_or(F.col("outcome") != "ok").alias("failed"),
        )
    )
    failed = F.col("failed")
    n_calls = F.col("n_calls")
    shortfall = expected - F.sum(F.when(failed, 0).otherwise(n_calls))
    cycles = polls.groupBy(*CYCLE_KEY).agg(shortfall.alias("shortfall"))
    return (
        lookup_join(polls, cycles, CYCLE_KEY)
        .groupBy("station_id", "feed_id")
        .agg(
            F.count("*").alias("n_cycles"),
            F.count_if(failed).alias("n_failed"),
            F.count_if(failed & (F.col("shortfall") > 0)).alias("n_dropped"),
            F.count_if(failed & (F.col("shortfall") == n_calls)).alias("n_sole_cause"),
        )
    )


def peak_call_rate(responses: DataFrame, window_s: int = MINUTE_S) -> DataFrame:
    """Return the peak call count of sliding windows ending in each hour, and when it first occurred.

    Each call adds 1 when it is made and subtracts 1 `window_s` later, so the load is a running
    sum. A call whose window crosses an hour boundary also counts towards the next hour's load.
    """
    hour_us = HOUR_S * MICROS_PER_SECOND
    start = F.unix_micros("called_at")
    end = start + window_s * MICROS_PER_SECOND
    hours = F.sequence(floor_to(start, hour_us), end, F.lit(hour_us))
    distinct_calls = responses.select("response_id", "called_at").distinct()
    calls_by_hour = distinct_calls.withColumn("hour", F.explode(hours))

    def build_event(at: Column, load_delta: int, n_calls: Column) -> Column:
        return F.struct(
            at.alias("at"), F.lit(load_delta).alias("load"), n_calls.alias("n_calls")
        )

    started_in_hour = (start >= F.col("hour")).cast("int")
    events = F.array(
        build_event(start, 1, started_in_hour), build_event(end, -1, F.lit(0))
    )
    deltas = (
        calls_by_hour.select("hour", F.inline(events))
        .groupBy("hour", "at")
        .agg(F.sum("load").alias("load"), F.sum("n_calls").alias("n_calls"))
    )
    ordered = Ordered.balanced(checkpoint_to_shared_folder(deltas), ["hour"], ["at"])
    loads = ordered.running(load=running_aggregate(F.sum, "load")).filter(
        F.col("n_calls") > 0
    )
    return loads.groupBy(F.timestamp_micros("hour").alias("hour_start")).agg(
        F.sum("n_calls").alias("n_calls"),
        F.max("load").alias("peak_calls"),
        F.timestamp_micros(F.min_by("at", F.struct(-F.col("load"), "at"))).alias(
            "peak_at"
        ),
    )


def forecast_failures(replies: DataFrame) -> DataFrame:
    """Return each region's runs of consecutive replies with no prediction, with recovery times."""
    has_prediction = F.coalesce(
        F.array_size(wire.reply_items("status", "body")) > 0, F.lit(False)
    )
    outcomes = replies.withColumn("usable", has_prediction).drop("body")
    ordered = Ordered.balanced(
        checkpoint_to_shared_folder(outcomes.distinct()),
        ["region"],
        ["requested_at", "reply_id"],
    )
    return ordered.runs("usable", where=~F.col("first.usable")).rows.select(
        "region",
        F.col("first.reply_id").alias("first_reply_id"),
        F.col("first.status").alias("first_status"),
        F.col("first.requested_at").alias("started_at"),
        F.col("last.requested_at").alias("ended_at"),
        F.col("n_rows").alias("n_failures"),
        F.col("next.requested_at").alias("recovered_at"),
    )
