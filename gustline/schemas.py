"""Schemas for the input tables and the JSON payloads exchanged between pipeline stages."""

from collections.abc import Iterable
from typing import NamedTuple


class WireField(NamedTuple):
    """A field of a flattened reading and its target column (None if it is not stored)."""

    name: str
    type: str
    column: str | None


# The fields a consumer parses from each reading in a message. Other fields are ignored.
WIRE_FIELDS = (
    WireField("data_clouds", "int", None),
    WireField("data_dew_point", "double", "dew_point"),
    WireField("data_dt", "int", "dt"),
    WireField("data_feels_like", "double", "feels_like"),
    WireField("data_humidity", "int", "humidity"),
    WireField("data_pressure", "int", "pressure"),
    WireField("data_sunrise", "int", "sunrise"),
    WireField("data_sunset", "int", "sunset"),
    WireField("data_temp", "double", "temp"),
    WireField("data_uvi", "double", "uvi"),
    WireField("data_visibility", "int", "visibility"),
    WireField("data_weather_description", "string", "description"),
    WireField("data_weather_icon", "string", "icon"),
    WireField("data_weather_id", "int", None),
    WireField("data_weather_main", "string", "main"),
    WireField("data_wind_deg", "int", "wind_deg"),
    WireField("data_wind_gust", "double", "wind_gust"),
    WireField("data_wind_speed", "double", "wind_speed"),
    WireField("lat", "double", "lat"),
    WireField("lon", "double", "lon"),
    WireField("region_name", "string", "region"),
    WireField("timezone", "string", "timezone"),
    WireField("timezone_offset", "int", None),
)
STORED_FIELDS = {field.column: field for field in WIRE_FIELDS if field.column}

# A feed polls 13 stations every 15 minutes, each for the current time and for 11 minutes earlier.
POLL_INTERVAL_S = 900
SAMPLE_OFFSETS_S = (0, 660)
READINGS_PER_MESSAGE = 26

STATION_ENTRY = "struct<name: string, latitude: double, longitude: double>"

WEATHER_SAMPLE = """struct<
    dt: int, sunrise: int, sunset: int, temp: double, feels_like: double, pressure: int,
    humidity: int, dew_point: double, uvi: double, clouds: int, visibility: int,
    wind_speed: double, wind_deg: int, wind_gust: double,
    weather: array<struct<id: int, main: string, description: string, icon: string>>>"""
WEATHER_RESPONSE = f"""struct<
    lat: double, lon: double, timezone: string, timezone_offset: int,
    data: array<{WEATHER_SAMPLE}>>"""

FORECAST_REQUEST = "struct<latitude: double, longitude: double, data: array<struct<ds: string, y: double>>>"
FORECAST_ITEM = "struct<timestamp: string, temperature: double, model: string>"
# Any extra fields a model returns, such as error bounds, are preserved as a JSON object.
PREDICTION = "struct<timestamp: string, temperature: double, model: string, other_fields: string>"

# A stored observation. `sunrise`, `sunset` and `timestamp` are UTC strings.
OBSERVATION = """
    dew_point double, feels_like double, humidity int, pressure int, sunrise string,
    sunset string, temp double, uvi double, visibility int, description string, main string,
    wind_deg int, wind_gust double, wind_speed double, lat double, lon double, region string,
    timezone string, icon string, timestamp string"""
OBSERVATION_COLUMNS = tuple(column.split()[0] for column in OBSERVATION.split(","))

MESSAGE = "feed_id bigint, msg_offset bigint, sent_at timestamp, msg_key binary, msg_value binary"

INPUT_TABLES = {
    "stations": """
        station_id bigint, feed_id bigint, name string, latitude double, longitude double""",
    "poll_cycles": "cycle_id bigint, feed_id bigint, started_at timestamp",
    "api_responses": """
        response_id bigint, station_id bigint, dt bigint, called_at timestamp, elapsed_ms int,
        status int, body string""",
    "topic_messages": MESSAGE,
    "dead_letters": MESSAGE,
    "archive_log": """
        log_id bigint, feed_id bigint, msg_offset bigint, sent_at timestamp,
        arrived_at timestamp""",
    "weather_history": f"doc_id bigint, {OBSERVATION}",
    "forecast_replies": """
        reply_id bigint, region string, requested_at timestamp, status int, body string""",
    "stored_predictions": """
        prediction_id bigint, region string, timestamp string, temperature double, model string""",
}


def reading_type(fields: Iterable[WireField] = WIRE_FIELDS) -> str:
    """Return the DDL struct type of a reading containing only `fields`."""
    fields_ddl = ", ".join(f"{field.name}: {field.type}" for field in fields)
    return f"struct<{fields_ddl}>"
