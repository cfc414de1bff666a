"""Recover readings from billed API calls that never reached the weather store intact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions import wire
from gustline.functions.numeric import floor_div
from gustline.functions.strict_json import parse_json
from gustline.operators import polling
from gustline.operators.columns import with_parsed
from gustline.operators.decoding import (
    MESSAGE_ORDER,
    TIME_COLUMNS,
    project_observations,
    to_stored_form,
)
from gustline.operators.observations import PLAUSIBLE_RANGES
from gustline.operators.skew import lookup_join
from gustline.schemas import (
    OBSERVATION_COLUMNS,
    READINGS_PER_MESSAGE,
    STORED_FIELDS,
    reading_type,
)

ZERO_CELSIUS_K = 273.15

_TEMPERATURE_FIELDS = ("temp", "feels_like", "dew_point")
# Values that overflow the wire format's 32-bit epoch seconds but fit after dividing by 1,000.
_EPOCH_MILLIS_RANGE = (2**31, 2**31 * 1_000 - 1)
# Matches JSON from the previous match to the next bracket outside a string. Stops at a NUL byte.
_NEXT_BRACKET_PATTERN = (
    r'\G(?:[^"\[\]{}\x00]++|"(?:[^"\\\x00]++|\\[^\x00])*+")*+[\[\]{}]'
)


def find_unpublished_readings(
    responses: DataFrame, expected_count: int = READINGS_PER_MESSAGE
) -> DataFrame:
    """Return successful API responses that were never published, as weather store rows.

    One failed call drops its entire cycle, so these far outnumber the failures. `reason` is
    `pair_failed` if the station's other call failed, and the cycle's verdict otherwise.
    """
    verdicts = polling.validate_cycles(responses, responses, expected_count).select(
        *polling.CYCLE_KEY, "verdict"
    )
    successful = polling.mark_successful_pairs(responses).filter(
        F.col("outcome") == "ok"
    )
    reason = F.when(F.col("pair_ok"), F.col("verdict")).otherwise("pair_failed")
    unpublished = lookup_join(successful, verdicts, polling.CYCLE_KEY).filter(
        reason != "published"
    )
    readings = polling.tag_readings(unpublished).select(
        *polling.CYCLE_KEY,
        "station_id",
        "slot",
        reason.alias("reason"),
        parse_json("reading", reading_type()).alias("reading"),
    )
    return to_stored_form(project_observations(readings, list(STORED_FIELDS.values())))


def repaired_readings(messages: DataFrame) -> DataFrame:
    """Repair readings that a consumer would drop or misread, and return them as weather store rows.

    Covers complete readings in truncated messages (`was_cut`), epoch times in milliseconds
    (`in_milliseconds`), and Kelvin temperatures (`in_kelvin`), whose range does not overlap the
    plausible Celsius range. Each field is repaired independently.
    """
    epoch_columns = TIME_COLUMNS.values()
    fields = [
        field._replace(type="bigint") if column in epoch_columns else field
        for column, field in STORED_FIELDS.items()
    ]
    text = wire.decode_message("msg_value")
    parsed = with_parsed(
        messages, "whole", F.struct(wire.parse_message(text, fields).alias("all"))
    )
    recovered = F.coalesce(
        "whole.all", wire.parse_message(_close_truncated_array(text), fields)
    )
    exploded = parsed.select(
        *MESSAGE_ORDER,
        F.col("whole.all").isNull().alias("was_cut"),
        F.posexplode(recovered).alias("pos", "reading"),
    )

    min_kelvin, max_kelvin = (
        limit + ZERO_CELSIUS_K for limit in PLAUSIBLE_RANGES["temp"]
    )
    in_kelvin = {
        name: F.col(name).between(min_kelvin, max_kelvin)
        for name in _TEMPERATURE_FIELDS
    }
    in_milliseconds = {
        name: F.col(name).between(*_EPOCH_MILLIS_RANGE) for name in epoch_columns
    }
    repairs = {
        name: F.when(condition, F.col(name) - ZERO_CELSIUS_K).otherwise(F.col(name))
        for name, condition in in_kelvin.items()
    } | {
        name: F.when(condition, floor_div(name, 1_000))
        .otherwise(F.col(name))
        .try_cast("int")
        for name, condition in in_milliseconds.items()
    }
    flags = {
        "in_milliseconds": F.greatest(F.lit(False), *in_milliseconds.values()),
        "in_kelvin": F.greatest(F.lit(False), *in_kelvin.values()),
    }
    flagged = project_observations(exploded, fields).withColumns(flags)
    repaired = flagged.filter("was_cut OR in_milliseconds OR in_kelvin").withColumns(
        repairs
    )
    return to_stored_form(repaired.dropna(subset=["region", "dt"])).select(
        "feed_id",
        "msg_offset",
        "sent_at",
        "pos",
        *OBSERVATION_COLUMNS,
        "was_cut",
        *flags,
    )


def _close_truncated_array(text: Column) -> Column:
    """Trim a JSON array after its last complete top-level object and append a closing bracket."""

    def make_state(length: Column, depth: Column, cutoff: Column) -> Column:
        return F.struct(
            length.alias("length"), depth.alias("depth"), cutoff.alias("cut")
        )

    def scan_segment(acc: Column, segment: Column) -> Column:
        bracket = F.right(segment, F.lit(1))
        length = acc["length"] + F.length(segment)
        depth = acc["depth"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        cutoff = F.when((bracket == "}") & (depth == 1), length).otherwise(acc["cut"])
        return make_state(length, depth, cutoff)

    segments = F.regexp_extract_all(text, F.lit(_NEXT_BRACKET_PATTERN), 0)
    end = F.aggregate(segments, make_state(F.lit(0), F.lit(0), F.lit(0)), scan_segment)[
        "cut"
    ]
    return F.concat(F.left(text, end), F.lit("]"))
