"""Wire formats for request URLs, topic messages, and forecast requests and responses."""

from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline import schemas
from gustline.functions.numeric import as_column, plain_decimal
from gustline.functions.strict_json import parse_json, parse_records

# An item's own `region` is dropped because the requested region replaces it.
_ITEM_FIELDS = ("timestamp", "temperature", "model", "region")
# Matches the closing quote of any key except these fields and a response's leading `predictions`.
_UNKNOWN_FIELD_PATTERN = (
    r'"(?=\s*:)(?<!"(?:' + "|".join(_ITEM_FIELDS) + r')"|^\{"predictions")'
)


def build_station_url(
    endpoint: str, lat: Column | str, lon: Column | str, units: str
) -> Column:
    """Build the base URL for a station's requests, or null if it has no coordinates."""
    prefix = endpoint + ("&" if "?" in endpoint else "?")
    return F.concat(
        F.lit(f"{prefix}lat="),
        plain_decimal(lat),
        F.lit("&lon="),
        plain_decimal(lon),
        F.lit(f"&units={quote(units)}"),
    )


def build_request_url(station_url: Column | str, dt: Column | str) -> Column:
    """Build the URL for a station's weather at `dt`. The API secret is added only at send time."""
    return F.concat(station_url, F.lit("&dt="), as_column(dt).cast("string"))


def parse_response(
    body: Column | str, schema: str = schemas.WEATHER_RESPONSE
) -> Column:
    """Parse a weather API response into a nested struct, or null if it is not a JSON object."""
    return parse_json(body, schema)


def encode_message(readings: Column) -> Column:
    """Encode an array of JSON-serialized readings as a single binary message."""
    return F.concat(F.lit("["), F.array_join(readings, ","), F.lit("]")).cast("binary")


def decode_message(value: Column | str) -> Column:
    """Decode message bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(as_column(value).cast("string"))


def parse_message(
    text: Column | str, fields: Iterable[schemas.WireField] = schemas.WIRE_FIELDS
) -> Column:
    """Parse a message into an array of reading structs, or null if it is malformed."""
    return parse_records(text, schemas.reading_type(fields))


def build_forecast_payload(lat: Column, lon: Column, points: Column) -> Column:
    """Build the JSON body of a forecast request. A missing `y` is written as an explicit null."""
    request = F.struct(
        lat.alias("latitude"), lon.alias("longitude"), points.alias("data")
    )
    return F.to_json(request, {"ignoreNullFields": "false"})


def reply_items(status: Column | str, body: Column | str) -> Column:
    """Extract the (possibly empty) predictions from a forecast response, or null on failure.

    Success requires status 200 and a JSON object whose `predictions` is an array of objects.
    """
    response = parse_json(body, f"struct<predictions: array<{schemas.FORECAST_ITEM}>>")
    valid_predictions = F.filter(
        F.array(response["predictions"]),
        lambda items: F.forall(items, lambda item: item.isNotNull()),
    )
    return F.when(as_column(status) == 200, F.get(valid_predictions, 0))


def reply_predictions(status: Column | str, body: Column | str) -> Column:
    """Return `reply_items` with each item's unknown fields as a JSON string in `other_fields`.

    Extracting them requires a second parse, which a regex check skips for responses that have none.
    """
    all_fields = parse_json(body, "struct<predictions: array<map<string, variant>>>")[
        "predictions"
    ]
    field_maps = F.coalesce(
        F.when(as_column(body).rlike(_UNKNOWN_FIELD_PATTERN), all_fields), F.array()
    )

    def with_other_fields(item: Column, fields: Column) -> Column:
        other_fields = F.map_filter(fields, lambda name, _: ~name.isin(*_ITEM_FIELDS))
        return item.withField(
            "other_fields", F.when(F.size(other_fields) > 0, F.to_json(other_fields))
        )

    return F.zip_with(reply_items(status, body), field_maps, with_other_fields)
