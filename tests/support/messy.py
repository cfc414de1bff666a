"""Small versions of all eight input tables, with many ties, boundary values and corrupt records.

All names, coordinates and corrupted payloads are synthetic. Time intervals are sampled from the
jobs' thresholds and their adjacent values, so both sides of each threshold are covered.
"""

import json
import math
from itertools import accumulate, count
from pathlib import Path
from random import Random

from tests.support.tables import (
    T0,
    append_parquet_file,
    epoch_to_datetime,
    make_message,
    format_epoch,
)

N_FILES = 3

_NAN, _INF = math.nan, math.inf
_REGIONS = {
    "Port Ovanesse": (45.0, 0.1),
    "port ovanesse ": (45.0, 0.1),
    "Añil": (45.01, 0.11),
    "Añil": (45.2, -0.2),
    "東町": (45.3, 0.0004),
    "\U0001f327": (44.7, 0.0),
    "～": (44.7, -0.0),
    "East Reef": (-17.0, 179.99),
    "West Reef": (-17.0, -179.995),
    "Line Reef": (-17.1, 180.0),
    "Other Line Reef": (-17.1, -180.0),
    "Ice Camp": (89.9, 30.0),
    "": (91.0, 7.0),
    None: (_NAN, None),
}
_STEPS_S = (
    0,
    1,
    240,
    240,
    450,
    451,
    659,
    660,
    660,
    899,
    900,
    900,
    901,
    1800,
    1801,
    3600,
    3601,
)
_ARRIVAL_STEPS_S = (
    0,
    0.000001,
    900,
    900,
    1200,
    1200.000001,
    2400,
    3600,
    20_400,
    21_600,
    90_000,
)
_EDGE_CASE_TEMPS = (
    None,
    _NAN,
    _INF,
    -_INF,
    293.15,
    -90.0,
    -90.01,
    60.0,
    60.01,
    0.0,
    -0.0,
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-30T10:00:00",
    "2024-03-30 24:00:00",
    "2024-03-30 10:00:60",
    "2024-03-30 10:00:00\n",
    " 2024-03-30 10:00:00",
    "2024-03-30 10:00:00.0",
    "2024-3-30 1:00:00.5",
    "2024-03-30",
)
_WEATHER_CONDITIONS = (
    "Rain",
    "rain ",
    " Drizzle",
    "Thunderstorm",
    "Clear",
    "Clouds",
    "Rain\t",
    "",
    None,
)
_TIME_ZONES = (
    "Europe/Paris",
    "Asia/Kathmandu",
    "Pacific/Kiritimati",
    "Mars/Base",
    "+02:00",
    "",
    None,
)
_EPOCH_MILLIS = T0 * 1_000 + 999
_EDGE_CASE_JSON_VALUES = (
    None,
    "7",
    "NaN",
    "",
    1.5,
    2**31,
    -(2**31),
    _EPOCH_MILLIS,
    10**13,
    True,
    [1],
    {"a": 1},
)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate shuffled rows for each input table, keyed by table name."""
    rng = Random(seed)
    stations = _stations(rng)
    cycles = _generate_cycles(rng)
    tables = {
        "stations": stations,
        "poll_cycles": cycles,
        "api_responses": _generate_responses(rng, stations, cycles),
        "topic_messages": _generate_messages(rng),
        "archive_log": _generate_arrivals(rng),
        "weather_history": _generate_history(rng),
        "forecast_replies": _generate_replies(rng),
        "stored_predictions": _predictions(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], file_indices: range = range(N_FILES)
) -> None:
    """Split each table into `N_FILES` slices and write one Parquet file per selected slice."""
    for name, rows in tables.items():
        for file_index in file_indices:
            append_parquet_file(data_dir, name, rows[file_index::N_FILES])


def _maybe_replace(
    rng: Random, value: object, replacements: tuple, probability: float = 0.06
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _random_region(rng: Random) -> str | None:
    return _maybe_replace(rng, "Port Ovanesse", tuple(_REGIONS), 0.7)


def _numbered(rng: Random, id_column: str, rows: list[dict]) -> list[dict]:
    ids = rng.sample(range(-5, 3 * len(rows)), len(rows))
    return [row | {id_column: row_id} for row, row_id in zip(rows, ids)]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _corrupt_record(rng: Random, record: dict, probability: float) -> dict:
    retained_fields = {
        name: value for name, value in record.items() if rng.random() >= probability
    }
    return {
        name: _maybe_replace(rng, value, _EDGE_CASE_JSON_VALUES, probability)
        for name, value in retained_fields.items()
    }


def _stations(rng: Random) -> list[dict]:
    rows = []
    for feed_id, n_stations in {1: 13, 2: 14, 3: 13, 4: 3, 77: 2}.items():
        for name in rng.choices(list(_REGIONS), k=n_stations):
            lat, lon = _REGIONS[name]
            latitude = _maybe_replace(
                rng, round(lat + rng.randrange(6) * 0.015, 3), (None, _INF)
            )
            name = _maybe_replace(rng, name, ("  ", '"\\'))
            rows.append(
                {
                    "feed_id": feed_id,
                    "name": name,
                    "latitude": latitude,
                    "longitude": lon,
                }
            )
    return _numbered(rng, "station_id", rows)


def _generate_cycles(rng: Random) -> list[dict]:
    starts = [T0 + seconds for seconds in (0, 0.999999, 660.5, 1800, 3599.9)] + [-0.5]
    rows = [
        {"feed_id": feed_id, "started_at": epoch_to_datetime(start)}
        for feed_id in range(1, 6)
        for start in starts
    ]
    return _numbered(rng, "cycle_id", rows)


def _generate_response_body(rng: Random, dt: int) -> str:
    conditions = [
        {"id": 1, "main": "Rain", "icon": "r1"},
        {"id": 2, "icon": None},
        {"main": "Mist"},
    ]
    reading = {"dt": dt, "temp": rng.randrange(40) / 2, "humidity": 60}
    reading = _corrupt_record(rng, reading, 0.04) | {
        "weather": conditions[: rng.randrange(4)]
    }
    extra_fields = (
        {"tags": [1, "two", None]},
        {"tags": [{"a": 1}, False]},
        {"grid": [[1], [2.5, "x", {"k": []}]]},
        {"grid": [[]], "none": {}, "nothing": []},
        {"data_temp": -3},
        {"region_name": "Its Own"},
        {"note": 'né "quoted" \\ \n'},
    )
    data = _maybe_replace(rng, [reading], (reading, [], [{"uvi": 1}, reading]), 0.15)
    return json.dumps(
        {"lat": 1.5, "lon": 2, "data": data}
        | _maybe_replace(rng, {}, extra_fields, 0.3)
    )


def _generate_responses(
    rng: Random, stations: list[dict], cycles: list[dict]
) -> list[dict]:
    rows = []
    for cycle in cycles:
        started_s = math.floor(cycle["started_at"].timestamp())
        station_ids = [
            row["station_id"] for row in stations if row["feed_id"] == cycle["feed_id"]
        ]
        for station_id in [*station_ids, 9_999]:
            for dt in (started_s, started_s - 660):
                for _ in range(_maybe_replace(rng, 1, (0, 2, 2, 2), 0.04)):
                    body = _generate_response_body(rng, dt)
                    invalid_bodies = (
                        None,
                        "",
                        body[:-1],
                        body + "}",
                        f"[{body}]",
                        "<html>",
                        "{}",
                        "null",
                    )
                    delay_s = rng.choice((0, 0.1, 30, 59.999999, 60, 60.000001))
                    rows.append(
                        {
                            "station_id": station_id,
                            "dt": dt,
                            "called_at": epoch_to_datetime(started_s + delay_s),
                            "elapsed_ms": _maybe_replace(
                                rng, rng.randrange(9), (None, -1, 70_000)
                            ),
                            "status": _maybe_replace(
                                rng, 200, (None, 204, 429, 500), 0.01
                            ),
                            "body": _maybe_replace(rng, body, invalid_bodies, 0.015),
                        }
                    )
    return _add_duplicates(rng, _numbered(rng, "response_id", rows))


def _generate_flat_reading(
    rng: Random, sent_s: int, corruption_rate: float
) -> dict | None:
    age_s = rng.choice((0, 0, 660, 900, 1200, 1201, 3600, 3601, 10_800, 10_801, 90_000))
    record = {
        "region_name": rng.choice(list(_REGIONS)[:-1]),
        "data_dt": sent_s - age_s,
        "data_temp": _maybe_replace(
            rng, rng.randrange(8) / 2, (60, 60.01, -90, 293.15)
        ),
        "data_humidity": rng.randrange(100),
        "data_sunrise": -1,
        "data_weather_main": rng.choice(_WEATHER_CONDITIONS),
        "lat": rng.randrange(3),
        "lon": 2.5,
        "Data_Temp": 1,
    }
    return _maybe_replace(
        rng, _corrupt_record(rng, record, corruption_rate), (None, {}), corruption_rate
    )


def _generate_messages(rng: Random) -> list[dict]:
    rows = []
    for feed_id in (1, 2, 3, 8):
        for offset in rng.sample(range(4_085, 4_110), 18):
            sent_s = T0 + 900 * rng.randrange(-2, 6)
            corruption_rate = rng.choice((0, 0.05))
            n_readings = _maybe_replace(rng, 26, (1, 25, 27), 0.3)
            readings = [
                _generate_flat_reading(rng, sent_s, corruption_rate)
                for _ in range(n_readings)
            ]
            encoded = json.dumps(readings).encode()
            edge_case_payloads = (
                *(None, b"", b" ", b"[]", b"null", b"7", b"[null]", b"\xff\xfe"),
                *(
                    encoded[:-1],
                    encoded + b"]",
                    encoded + encoded,
                    b" \n" + encoded,
                    [readings],
                    [*readings, 5],
                ),
                *(readings[0], *(row["msg_value"] for row in rows[-5:])),
            )
            payload = _maybe_replace(rng, encoded, edge_case_payloads, 0.4)
            rows.append(
                make_message(feed_id, offset, sent_s + rng.choice((0, 0.9)), payload)
            )
    return rows


def _generate_arrivals(rng: Random) -> list[dict]:
    rows = []
    for feed_id, start, n_arrivals in (
        (1, T0, 90),
        (2, T0, 40),
        (3, T0, 50),
        (4, T0, 1),
        (9, -3_000, 9),
    ):
        steps_us = (
            round(step * 1e6) for step in rng.choices(_ARRIVAL_STEPS_S, k=n_arrivals)
        )
        for elapsed_us in accumulate(steps_us):
            arrived_s = start + elapsed_us / 1e6
            offset = _maybe_replace(
                rng, rng.randrange(4_040, 4_105), (None, -3, 70_000, 2**40)
            )
            rows.append(
                {
                    "feed_id": feed_id,
                    "msg_offset": None if feed_id == 4 else offset,
                    "sent_at": _maybe_replace(
                        rng,
                        epoch_to_datetime(arrived_s - rng.randrange(-2, 9)),
                        (None,),
                    ),
                    "arrived_at": epoch_to_datetime(arrived_s),
                }
            )
    return _numbered(rng, "log_id", rows)


def _generate_history(rng: Random) -> list[dict]:
    rows = []
    series = [(name, T0 - 3_600) for name in [*_REGIONS, *["Port Ovanesse"] * 5]]
    for region, start in [*series, ("Old Mill", -50_000)]:
        lat, lon = _REGIONS.get(region, (-0.2, -0.2))
        temp, condition = 10.1, "Rain"
        for dt in accumulate((rng.choice(_STEPS_S) for _ in count()), initial=start):
            if dt > start + 108_000:
                break
            temp = _maybe_replace(rng, temp, (10.1, 10.3, 12.0), 0.1)
            condition = _maybe_replace(rng, condition, _WEATHER_CONDITIONS, 0.3)
            spike_temps = tuple(
                round(temp + delta, 2) for delta in (5, 5.01, -5, -5.01) * 3
            )
            rows.append(
                {
                    "region": region,
                    "timestamp": _maybe_replace(
                        rng, format_epoch(dt), INVALID_TIMESTAMPS, 0.03
                    ),
                    "sunrise": _maybe_replace(
                        rng, format_epoch(T0), INVALID_TIMESTAMPS
                    ),
                    "temp": _maybe_replace(
                        rng, temp, _EDGE_CASE_TEMPS + spike_temps, 0.08
                    ),
                    "humidity": _maybe_replace(
                        rng, rng.randrange(101), (None, -1, 101)
                    ),
                    "dew_point": _maybe_replace(
                        rng, 4.0, (10.6, 10.61, *_EDGE_CASE_TEMPS), 0.2
                    ),
                    "wind_deg": rng.choice(
                        (None, -1, 0, 22, 23, 180, 337, 338, 360, 361)
                    ),
                    "wind_speed": _maybe_replace(
                        rng, rng.randrange(9) / 4, _EDGE_CASE_TEMPS
                    ),
                    "wind_gust": _maybe_replace(
                        rng, rng.randrange(9) / 2, _EDGE_CASE_TEMPS, 0.5
                    ),
                    "main": condition,
                    "timezone": _maybe_replace(rng, "Europe/Paris", _TIME_ZONES, 0.2),
                    "lat": _maybe_replace(rng, lat, (None, _NAN, 90.0, 90.01), 0.02),
                    "lon": _maybe_replace(rng, lon, (None, _INF, 180.01), 0.02),
                }
            )
    return _numbered(rng, "doc_id", _add_duplicates(rng, rows))


def _random_forecast_time(rng: Random) -> str | None:
    return _maybe_replace(
        rng, format_epoch(T0 + 450 * rng.randrange(-4, 14)), INVALID_TIMESTAMPS, 0.1
    )


def _generate_replies(rng: Random) -> list[dict]:
    rows = []
    for _ in range(150):
        predictions = [
            {
                "timestamp": _random_forecast_time(rng),
                "temperature": rng.choice((9, 9.0, 10.5, 11.25, None, "9")),
                "model": rng.choice(("a", "b", None, 3)),
                "region": "Its Own",
            }
            for _ in range(rng.randrange(6))
        ]
        body = json.dumps({"predictions": predictions})
        invalid_payloads = (
            {"predictions": [*predictions, None]},
            {"predictions": [1]},
            {"predictions": {}},
            predictions,
        )
        rows.append(
            {
                "region": _random_region(rng) or "Nowhere",
                "requested_at": epoch_to_datetime(
                    T0 + rng.choice((0, 0.000001, 900, 1350, 90_000))
                ),
                "status": _maybe_replace(rng, 200, (None, 201, 500), 0.2),
                "body": _maybe_replace(
                    rng,
                    body,
                    (None, body[:-1], *map(json.dumps, invalid_payloads)),
                    0.15,
                ),
            }
        )
    return _add_duplicates(rng, _numbered(rng, "reply_id", rows))


def _predictions(rng: Random) -> list[dict]:
    rows = [
        {
            "region": _random_region(rng) or "Nowhere",
            "timestamp": _maybe_replace(
                rng, _random_forecast_time(rng), (format_epoch(T0 + 200_000),), 0.2
            ),
            "temperature": rng.choice((9.0, 10.5, None, _NAN)),
            "model": rng.choice(("old", None)),
        }
        for _ in range(160)
    ]
    return _numbered(rng, "prediction_id", rows)
