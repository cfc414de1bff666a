"""Test that maintenance jobs are idempotent and recover from a crash between any two writes."""

import json

import pytest
from pyspark.sql import functions as F

from gustline.maintenance.daily_totals import DailyTotals
from gustline.maintenance.predictions import expire
from gustline.maintenance.recovery import repaired_readings
from gustline.maintenance.weather import history_messages, republish
from gustline.operators.decoding import decode_readings, to_stored_form
from gustline.plans.catalog import PLANS
from gustline.plans.sql import load_equivalent_sql
from gustline.schemas import OBSERVATION_COLUMNS, STORED_FIELDS
from gustline.sources.outputs import read_output
from gustline.sources.stores import PredictionStore, WeatherStore
from gustline.sources.tables import Batch
from tests.support.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.support.crashes import stopping_before
from tests.support.tables import (
    RANKED_SCHEMA,
    T0,
    append_parquet_file,
    epoch_to_datetime,
    create_df,
    make_history_rows,
    make_message,
    make_reading,
    format_epoch,
)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("replay_topic_into_store", "weather"),
        ("compact_weather_store", "compact_weather"),
        ("refresh_daily_totals", "daily_totals"),
        ("republish_history", "history_messages"),
        ("expire_predictions", "removed_predictions"),
    ],
)
def test_reruns_after_crash_are_idempotent(spark, messy_dir, tmp_path, name, table):
    def run():
        return PLANS[name](spark, messy_dir, str(tmp_path))

    with stopping_before(table):
        run()
    run()
    assert_matches_sql(run(), load_equivalent_sql()[name], messy_dir)


def test_retried_merge_does_not_double_count_or_rewrite_other_partitions(
    spark, tmp_path
):
    totals = DailyTotals(spark, str(tmp_path))
    history_rows = make_history_rows([("a", T0 - 1, 1.0), ("a", T0, 2.0)])
    totals.rebuild(create_df(spark, "weather_history", history_rows))
    original_files = totals.table.read({"2024-03-29"}).inputFiles()
    messages = [
        make_message(
            1, 0, T0, [make_reading("a", T0 - 1, 9.0), make_reading("a", T0 + 1, 4.0)]
        )
    ]
    with stopping_before("_points"):
        totals.merge(create_df(spark, "topic_messages", messages))
    totals.merge(create_df(spark, "topic_messages", messages))
    merged_df = totals.table.read().select("n_points", "n_new", "mean_temp")
    assert_rows_equal(merged_df, [(1, 0, 1.0), (2, 1, 3.0)])
    assert totals.table.read({"2024-03-29"}).inputFiles() == original_files


def test_republished_history_round_trips_all_observation_columns(spark):
    samples = {"int": 7, "double": -0.25, "string": 'é "q"\n'}
    values = {
        name: samples[field.type] * position
        for position, (name, field) in enumerate(STORED_FIELDS.items(), 1)
    }
    times = {"sunrise": format_epoch(-5), "sunset": None}
    rows = [
        values | times | {"doc_id": i, "timestamp": format_epoch(T0 + i // 2)}
        for i in range(30)
    ]
    history_df = create_df(spark, "weather_history", rows)
    envelope = {
        "feed_id": F.lit(1),
        "msg_offset": F.col("chunk"),
        "sent_at": F.lit(epoch_to_datetime(T0)),
    }
    decoded_df = to_stored_form(
        decode_readings(history_messages(history_df).withColumns(envelope))
    )
    assert_rows_equal(
        decoded_df.select(*OBSERVATION_COLUMNS), collect_rows(history_df.drop("doc_id"))
    )


def test_combines_repairs_and_excludes_valid_readings(spark):
    # Synthetic bad data: wrong units in the second reading, and a message truncated inside the third.
    readings = [
        make_reading("a", T0, 20.0),
        make_reading("b", T0 * 1_000 + 7, 294.15),
        make_reading("c", T0, 1.0),
    ]
    messages = [
        make_message(1, 0, T0, readings),
        make_message(1, 1, T0, json.dumps(readings).encode()[:-9]),
    ]
    repaired_df = repaired_readings(create_df(spark, "topic_messages", messages))
    assert_rows_equal(
        repaired_df.select(
            "msg_offset",
            "pos",
            "region",
            "timestamp",
            "temp",
            *repaired_df.columns[-3:],
        ),
        [
            (0, 1, "b", format_epoch(T0), 21.0, False, True, True),
            (1, 0, "a", format_epoch(T0), 20.0, True, False, False),
            (1, 1, "b", format_epoch(T0), 21.0, True, True, True),
        ],
    )


def test_stores_complete_readings_from_message_truncated_at_any_byte(spark, tmp_path):
    # Synthetic bad data: brackets and quotes inside a string, a nested object, and two wrong units.
    overrides = {
        "data_weather_main": 'é "}]\\',
        "extra": {"a": [{}]},
        "data_humidity": 40,
    }
    overrides |= {"data_sunrise": T0 * 1_000, "data_dew_point": 283.15}
    reading = json.dumps(
        make_reading("a", T0, 20.0, **overrides), ensure_ascii=False
    ).encode()
    payload = b"[" + b",".join([reading] * 3)
    messages = [
        make_message(1, length, T0, payload[:length]) for length in range(len(payload))
    ]
    messages.append(make_message(1, len(payload), T0, payload + bytes(9) + b"},{}]"))
    store = WeatherStore(spark, str(tmp_path))
    repaired_df = repaired_readings(create_df(spark, "topic_messages", messages))
    store.append_observations(repaired_df, Batch.one_off())
    columns = "main", "humidity", "sunrise", "dew_point", "temp", "lat"
    values = 'é "}]\\', 40, format_epoch(T0), 10.0, 20.0, 1.5
    assert_rows_equal(
        store.read().select("msg_offset", *columns),
        [
            (length, *values)
            for length in range(len(payload) + 1)
            for _ in range(length // (len(reading) + 1))
        ],
    )


def test_incremental_republish_sends_each_row_exactly_once(spark, tmp_path):
    initial_points = [("a", T0 + 100 + n // 2, 1.0) for n in range(10)]
    all_points = [
        *initial_points,
        initial_points[0],
        *(("a", T0 + 9 * n, 2.0) for n in range(29)),
    ]
    for points in (initial_points, all_points[::-1], all_points):
        messages_df = republish(
            create_df(spark, "weather_history", make_history_rows(points)),
            str(tmp_path),
        )
    chunks = {
        n: json.loads(value)
        for n, value in collect_rows(messages_df.select("chunk", "msg_value"))
    }
    assert {chunk: len(readings) for chunk, readings in chunks.items()} == {
        0: 10,
        1: 26,
        2: 4,
    }
    published = [
        ("a", reading["data_dt"], reading["data_temp"])
        for readings in chunks.values()
        for reading in readings
    ]
    assert sorted(published) == sorted(all_points)


def test_expired_prediction_preserves_other_fields(spark, tmp_path):
    store = PredictionStore(spark, f"{tmp_path}/store")
    store.upsert_predictions(
        create_df(
            spark, RANKED_SCHEMA, [("a", format_epoch(T0), 1.0, "m", '{"low":0}', [1])]
        )
    )
    history_df = create_df(
        spark, "weather_history", make_history_rows([("a", T0 + 86_400, 2.0)])
    )
    removed_df = expire(store, history_df, f"{tmp_path}/removed")
    assert_rows_equal(
        removed_df.select("other_fields", "fate"), [('{"low":0}', "expired")]
    )
    assert_rows_equal(store.read(), [])


def test_equivalent_timestamp_formats_merge_into_one_forecast(spark, tmp_path):
    equivalent_times = [
        "2024-03-30 00:00:00",
        " 2024-03-30T00:00Z ",
        "2024-03-29T20:30:00.000-03:30",
    ]
    invalid_times = [
        "2024-03-30",
        "2024-02-30 00:00",
        "2024-03-30 00:00+18:01",
        "2024-03-30 24:00",
        None,
    ]
    stored_rows = [
        (n, "a", text, 1.0, f"m{n}")
        for n, text in enumerate([*equivalent_times, *invalid_times])
    ]
    append_parquet_file(tmp_path, "stored_predictions", stored_rows)
    body = json.dumps(
        {"predictions": [{"timestamp": equivalent_times[0], "temperature": 7.0}]}
    )
    append_parquet_file(
        tmp_path, "forecast_replies", [(1, "a", epoch_to_datetime(0), 200, body)] * 2
    )
    merged_df = PLANS["normalize_forecast_times"](
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert_rows_equal(
        merged_df,
        [("a", epoch_to_datetime(T0), epoch_to_datetime(T0).date(), 7.0, "m0", 4, 3)],
    )
    quarantine_df = read_output(spark, f"{tmp_path}/out/forecast_quarantine")
    assert_rows_equal(quarantine_df.select("timestamp"), zip(invalid_times))
