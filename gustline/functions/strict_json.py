"""JSON parsing with strict syntax validation and permissive field handling.

Input that is not exactly one standard JSON value parses to null. Within a valid value, a missing
or mistyped field becomes null without affecting the other fields.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.numeric import as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = secrets.token_hex(12)


def parse_json(text: Column | str, data_type: str) -> Column:
    """Parse `text` as a single JSON value of `data_type`."""
    return F.get(_parse_single_value(text, data_type), 0)


def parse_records(text: Column | str, record_type: str) -> Column:
    """Parse an array of objects and nulls, treating a single object as a one-element array."""
    is_object = as_column(text).rlike(r"^\s*\{")
    parsed_array = parse_json(text, f"array<{record_type}>")
    return F.when(is_object, _parse_single_value(text, record_type)).otherwise(
        parsed_array
    )


def is_json_object(text: Column | str) -> Column:
    """Check whether `text` is exactly one complete JSON object. Never returns null."""
    return parse_json(text, "struct<>").isNotNull()


def _parse_single_value(text: Column | str, data_type: str) -> Column:
    """Return the parsed value in a one-element array, or null.

    `from_json` ignores anything after the first value, so the text is wrapped in an envelope.
    Parsing the envelope as a map exposes any keys injected by the input, and its last key is a
    random sentinel that the input cannot forge.
    """
    wrapped = F.concat(
        F.lit('[{"content":['), text, F.lit(f'],"{_END_SENTINEL}":null}}]')
    )
    envelope_schema = f"array<map<string, array<{data_type}>>>"
    expected_keys = F.lit(["content", _END_SENTINEL])
    valid_envelopes = F.filter(
        F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS),
        lambda envelope, index: (
            (index == 0)
            & (F.map_keys(envelope) == expected_keys)
            & (F.size(envelope["content"]) == 1)
        ),
    )
    return F.get(valid_envelopes, 0)["content"]
