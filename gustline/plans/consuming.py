"""Consumer plans that ingest messages and forecast replies into the stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.forecasting.models import ForecastModel, LinearTrend, RemoteModel
from gustline.operators import replies, series, upsert
from gustline.operators.decoding import decode_keyed_readings
from gustline.reports import search
from gustline.reports.messages import check_messages
from gustline.schemas import OBSERVATION_COLUMNS, READINGS_PER_MESSAGE
from gustline.session import checkpoint_to_shared_folder, output_folder
from gustline.sources.http_client import HttpClient
from gustline.sources.inputs import read_table, stream_table
from gustline.sources.stores import PredictionStore, WeatherStore
from gustline.sources.tables import publish_table
from gustline.streaming.consumers import (
    Archiver,
    ForecastConsumer,
    ReplyConsumer,
    WeatherConsumer,
)
from gustline.streaming.relay import TopicRelay

EXAMPLE_ENDPOINT = "https://forecast.example/predict"
EXAMPLE_SEARCHES = (
    "Thunderstorm driving mist|amber CÔTE|hello, ping|Ovanesse data_rain_1h"
)


def consume_and_append_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the message stream and append every reading to the weather store.

    Streams `topic_messages` into `weather`. Returns one row per reading, including late and
    duplicate ones, with its three timestamps as UTC strings. Missing or wrongly typed fields are
    null, and unparseable messages are skipped.
    """
    out = output_folder(spark, out_dir)
    weather_store = WeatherStore(spark, f"{out}/weather")
    messages = stream_table(spark, data_dir, "topic_messages")
    WeatherConsumer(weather_store).catch_up(messages, f"{out}/restart/consumer")
    return weather_store.read().select(
        "feed_id", "msg_offset", "pos", *OBSERVATION_COLUMNS
    )


def consume_forecast_and_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ForecastModel = LinearTrend(),
    per_batch: bool = False,
) -> DataFrame:
    """Store the readings, forecast each region from them, and upsert the stored predictions.

    Streams `topic_messages` into `weather`, `forecast_log` and `predictions`. Returns `predictions`,
    which is seeded from `stored_predictions`. `model` receives a region's readings from one message
    or, with `per_batch`, from all of a feed's pending messages. For each region and timestamp, the
    most recently sent message takes precedence.
    """
    out = output_folder(spark, out_dir)
    weather_store = WeatherStore(spark, f"{out}/weather")
    prediction_store = _predictions(spark, data_dir, out)
    log_path = f"{out}/forecast_log"
    consumer = ForecastConsumer(
        spark, weather_store, prediction_store, log_path, model, per_batch
    )
    consumer.catch_up(
        stream_table(spark, data_dir, "topic_messages"), f"{out}/restart/consumer"
    )
    return prediction_store.predictions()


def forecast_with_external_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: str = EXAMPLE_ENDPOINT,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Send each region's pending readings to a forecast service, and upsert its predictions.

    Like `consume_forecast_and_store`, but calls `endpoint` once per feed and region in each run,
    regardless of backlog size. Failed calls are recorded in `forecast_log` with their `error`.
    """
    model = RemoteModel(endpoint, client)
    return consume_forecast_and_store(spark, data_dir, out_dir, model, per_batch=True)


def upsert_forecast_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of forecast replies into the stored predictions, and record failed replies.

    Streams `forecast_replies` into `failed_replies` and `predictions`. Returns `predictions`, which
    is seeded from `stored_predictions`. An existing region and timestamp gets the latest temperature
    and keeps its other fields; a new one is inserted with all its fields.
    """
    out = output_folder(spark, out_dir)
    consumer = ReplyConsumer(
        spark, _predictions(spark, data_dir, out), f"{out}/failed_replies"
    )
    consumer.catch_up(
        stream_table(spark, data_dir, "forecast_replies"), f"{out}/restart/replies"
    )
    return consumer.predictions.predictions()


def archive_raw_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every message unparsed, independently of the weather consumer.

    Streams `topic_messages` into `archive`, from which lost stores can be rebuilt. Returns one row
    per message regardless of content, decoded as text with invalid UTF-8 bytes replaced by U+FFFD.
    """
    out = output_folder(spark, out_dir)
    archiver = Archiver(spark, f"{out}/archive")
    archiver.catch_up(
        stream_table(spark, data_dir, "topic_messages"), f"{out}/restart/archiver"
    )
    return archiver.read().drop("arrived_at", "log_date")


def search_archived_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    searches: str = EXAMPLE_SEARCHES,
) -> DataFrame:
    """Build an inverted index of the raw messages, and run keyword queries scored by relevance.

    Writes `message_index` from `topic_messages`; `gustline.reports.search.search` can run further
    queries using only that index. `searches` holds `|`-separated queries. Returns one row per query
    and message matching any of its terms, with the BM25 `score`.
    """
    index = search.build_inverted_index(read_table(spark, data_dir, "topic_messages"))
    stored_index = publish_table(
        index, f"{output_folder(spark, out_dir)}/message_index", None, ["word"]
    )
    return search.search(stored_index, searches.split("|"))


def merge_feed_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = "weather",
) -> DataFrame:
    """Relay all feeds' messages into one ordered topic, for consumers limited to a single topic.

    Streams `topic_messages` into the `topic` directory under `merged_topics`. Returns one row per
    relayed message, with its topic offset, source feed and offset, and payload size and SHA-256.
    """
    out = output_folder(spark, out_dir)
    relay = TopicRelay(spark, f"{out}/merged_topics", topic)
    relay.catch_up(
        stream_table(spark, data_dir, "topic_messages"), f"{out}/restart/relay/{topic}"
    )
    return relay.log.read().select(
        "topic",
        "topic_offset",
        "feed_id",
        "msg_offset",
        "due_at",
        F.length("msg_value").cast("bigint").alias("n_bytes"),
        F.sha2("msg_value", 256).alias("digest"),
    )


def validate_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    readings_per_message: int = READINGS_PER_MESSAGE,
) -> DataFrame:
    """Validate every message, and quarantine those that a consumer would drop or misread.

    Returns one row per message, with a `verdict` of `no_value`, `unreadable`, `wrong_count`,
    `incomplete` or `ok`. `repeat_of` is the offset at which its feed first sent the same payload.
    `message_quarantine` stores the raw payload of every message that is not `ok`.
    """
    validated = check_messages(
        read_table(spark, data_dir, "topic_messages"), readings_per_message
    )
    quarantine_path = f"{output_folder(spark, out_dir)}/message_quarantine"
    publish_table(validated.filter(F.col("verdict") != "ok"), quarantine_path)
    return validated.drop("sent_at", "msg_key", "msg_value")


def forecast_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one forecast request per feed and region, and return the points they contain.

    Processes all of a feed's `topic_messages` as one batch and writes the JSON to `forecast_requests`.
    A request holds the first known coordinates and every reading, in time order, as `ds` and `y`.
    Very long requests are split across rows, to be concatenated in `first_pos` order.
    """
    keys = ["feed_id", "region"]
    readings = decode_keyed_readings(
        read_table(spark, data_dir, "topic_messages"), "temp", "lat", "lon"
    )
    points = checkpoint_to_shared_folder(readings.drop("sent_at"))
    fragments = series.build_request_fragments(
        points, keys, ["dt", "msg_offset", "pos"]
    )
    path = f"{output_folder(spark, out_dir)}/forecast_requests"
    return series.unpack_requests(
        publish_table(fragments.dropna(subset="fragment"), path), keys
    )


def unpack_forecast_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse successful forecast replies into prediction rows, and quarantine the failed ones.

    Returns one row per item of a well-formed reply with status 200, tagged with the requested region.
    All other `forecast_replies` are written to `unusable_replies` with a `reason`.
    """
    raw_replies = read_table(spark, data_dir, "forecast_replies")
    quarantine_path = f"{output_folder(spark, out_dir)}/unusable_replies"
    publish_table(replies.failed_replies(raw_replies), quarantine_path)
    return replies.unpack_predictions(raw_replies)


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which keys the forecast replies would insert, update or leave unchanged.

    Returns one row per region and timestamp string in `forecast_replies`, with its latest
    temperature and the current value in `stored_predictions`. Nothing is written.
    """
    incoming = upsert.ranked_reply_items(
        read_table(spark, data_dir, "forecast_replies")
    )
    return upsert.preview_upsert(
        read_table(spark, data_dir, "stored_predictions"), incoming
    )


def _predictions(spark: SparkSession, data_dir: str, out: str) -> PredictionStore:
    store = PredictionStore(spark, f"{out}/predictions")
    store.import_predictions(read_table(spark, data_dir, "stored_predictions"))
    return store
