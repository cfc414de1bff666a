"""Producer-side plans: station lists, API requests, responses and published messages.

Unless a plan is given a `transport`, it replays `api_responses` instead of calling the service.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.forecasting.models import ForecastModel, LinearTrend
from gustline.functions import wire
from gustline.functions.strict_json import parse_json
from gustline.maintenance.recovery import find_unpublished_readings
from gustline.operators import polling
from gustline.reports import services
from gustline.schemas import READINGS_PER_MESSAGE, STORED_FIELDS
from gustline.session import checkpoint_to_shared_folder, output_folder
from gustline.sources.inputs import read_table, stream_table
from gustline.sources.station_lists import read_stations, write_stations
from gustline.sources.tables import publish_table
from gustline.sources.topics import FolderTopics
from gustline.sources.weather_service import RecordedWeatherService
from gustline.streaming.pipeline import Pipeline, PipelineConfig
from gustline.streaming.poller import Poller

EXAMPLE_ENDPOINT = "https://weather.example/history"


def load_station_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the station lists as JSON, reload them and flag entries that are invalid for polling.

    Writes `stations` as one multi-line file per feed and reads the files back. Returns one row per
    entry, with its list index and its `problem`: `no_name`, `bad_position`, `repeated_name` or
    null.
    """
    path = f"{output_folder(spark, out_dir)}/station_lists_{uuid.uuid4().hex}"
    write_stations(read_table(spark, data_dir, "stations"), path)
    return polling.flag_station_problems(read_stations(spark, path)).drop("station_id")


def plan_requests(
    spark: SparkSession, data_dir: str, endpoint: str = EXAMPLE_ENDPOINT
) -> DataFrame:
    """List the weather API requests and their URLs for every poll cycle.

    Returns one row per cycle in `poll_cycles`, station in its feed and `slot`. Slot 0 requests the
    cycle time in whole seconds, and slot 1 requests 660 seconds earlier. `url` contains no
    credentials and is null unless the station has finite coordinates.
    """
    return _build_requests(spark, data_dir, endpoint).select(*polling.CALL_KEY, "url")


def fetch_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: str = EXAMPLE_ENDPOINT,
    transport: polling.Transport | None = None,
) -> DataFrame:
    """Make all planned calls, store the raw responses and flag stations where both calls succeeded.

    Writes one row per call to `raw_answers`, with an `outcome` of `no_answer`, `http_error`,
    `bad_body` or `ok`. A failed call is not retried and does not stop the others.
    """
    results = polling.mark_successful_pairs(
        _fetch_responses(spark, data_dir, endpoint, transport)
    )
    raw_responses = results.select(
        *polling.CALL_KEY, "status", "body", "outcome", "pair_ok"
    )
    return publish_table(raw_responses, f"{output_folder(spark, out_dir)}/raw_answers")


def cycle_gate_report(
    spark: SparkSession, data_dir: str, readings_per_message: int = READINGS_PER_MESSAGE
) -> DataFrame:
    """Report whether each poll cycle passes the completeness check for publishing, and if not, why.

    Returns one row per cycle. A station contributes two readings, or none if either call failed.
    `verdict` is `published` for exactly `readings_per_message` readings, otherwise `too_few` or
    `too_many`.
    """
    cycles = read_table(spark, data_dir, "poll_cycles")
    return polling.validate_cycles(
        cycles, _fetch_outcomes(spark, data_dir), readings_per_message
    )


def cycles_lost_by_station(
    spark: SparkSession, data_dir: str, readings_per_message: int = READINGS_PER_MESSAGE
) -> DataFrame:
    """Attribute dropped poll cycles to the stations whose calls failed.

    Returns one row per polled station. `n_sole_cause` counts the cycles dropped only because of
    that station, so fix the stations with the highest values first.
    """
    return services.cycles_lost_by_station(
        _fetch_outcomes(spark, data_dir), readings_per_message
    )


def flatten_json_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses with arbitrary schemas into one row per field, keyed by its path.

    Covers every body in `api_responses` that is a JSON object, regardless of status. `kind` is the
    value type of each `flat_key`. See `gustline.functions.flatten` for the naming rules.
    """
    return services.flatten_response_fields(
        read_table(spark, data_dir, "api_responses")
    )


def flatten_typed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses into typed columns using the service's declared schema.

    Returns one row per response with status 200 and a JSON object body. This avoids Python UDFs at
    the cost of dropping undeclared fields.
    """
    return services.parse_typed_responses(read_table(spark, data_dir, "api_responses"))


def poll_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: str = EXAMPLE_ENDPOINT,
    transport: polling.Transport | None = None,
    readings_per_message: int = READINGS_PER_MESSAGE,
) -> DataFrame:
    """Run all poll cycles, publish the complete ones and decode the published readings.

    Streams `poll_cycles` and writes `topics`, `answers` (all responses) and `dropped_cycles`. Each
    message is a JSON array of flattened readings, ordered by station and tagged with the station
    name. Returns one row per published reading, with its field count as `n_keys`.
    """
    root = output_folder(spark, out_dir)
    topics = FolderTopics(spark, f"{root}/topics")
    stations = read_table(spark, data_dir, "stations")
    transport = transport or _load_recorded_service(spark, data_dir)
    poller = Poller(stations, endpoint, transport, topics, root, readings_per_message)
    poller.catch_up(
        stream_table(spark, data_dir, "poll_cycles"), f"{root}/restart/poller"
    )
    return _published_readings(topics.log.read())


def poll_to_store_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: str = EXAMPLE_ENDPOINT,
    transport: polling.Transport | None = None,
    model: ForecastModel = LinearTrend(),
    readings_per_message: int = READINGS_PER_MESSAGE,
) -> DataFrame:
    """Run the poller, consumer and archiver end to end, and summarise their output by region.

    Streams `poll_cycles` through `topics` into `weather`, `predictions` and `archive`. Returns one
    row per stored region, summarising its archived messages, observations and predictions.
    """
    root = output_folder(spark, out_dir)
    transport = transport or _load_recorded_service(spark, data_dir)
    config = PipelineConfig(
        root, endpoint, transport, model, readings_per_message=readings_per_message
    )
    pipeline = Pipeline(read_table(spark, data_dir, "stations"), config)
    pipeline.catch_up(stream_table(spark, data_dir, "poll_cycles"))
    return pipeline.region_account()


def recover_dropped_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    readings_per_message: int = READINGS_PER_MESSAGE,
) -> DataFrame:
    """Recover valid readings dropped because the paired call failed or the cycle was incomplete.

    Returns one row per successful response that was never published, with the `reason`. The
    `recovered_readings` table has all the columns of the weather store.
    """
    responses = checkpoint_to_shared_folder(
        _fetch_responses(spark, data_dir).drop("url")
    )
    readings = find_unpublished_readings(responses, readings_per_message)
    recovered = publish_table(
        readings, f"{output_folder(spark, out_dir)}/recovered_readings"
    )
    key_columns = ["cycle_id", "station_id", "slot"]
    return recovered.select(
        *key_columns, "reason", "region", "timestamp", "temp", "main"
    )


def _load_recorded_service(
    spark: SparkSession, data_dir: str
) -> RecordedWeatherService:
    return RecordedWeatherService(read_table(spark, data_dir, "api_responses"))


def _build_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    stations = read_table(spark, data_dir, "stations")
    cycles = read_table(spark, data_dir, "poll_cycles")
    return polling.plan_requests(stations, cycles, endpoint)


def _fetch_responses(
    spark: SparkSession,
    data_dir: str,
    endpoint: str = EXAMPLE_ENDPOINT,
    transport: polling.Transport | None = None,
) -> DataFrame:
    requests = _build_requests(spark, data_dir, endpoint)
    return polling.fetch_readings(
        requests, transport or _load_recorded_service(spark, data_dir)
    )


def _fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fetch_responses(
        spark,
        data_dir,
        transport=_load_recorded_service(spark, data_dir).without_content(),
    )


def _published_readings(messages: DataFrame) -> DataFrame:
    payload = wire.decode_message("msg_value")
    output_fields = [
        STORED_FIELDS[column] for column in ("region", "dt", "temp", "icon")
    ]
    readings = F.arrays_zip(
        wire.parse_message(payload, output_fields).alias("declared"),
        parse_json(payload, "array<map<string, string>>").alias("members"),
    )
    exploded = messages.select("*", F.posexplode(readings).alias("pos", "reading"))
    return exploded.select(
        F.col("msg_offset").alias("cycle_id"),
        "feed_id",
        "pos",
        F.size("reading.members").alias("n_keys"),
        "reading.declared.*",
    ).withColumn("data_dt", F.col("data_dt").cast("bigint"))
