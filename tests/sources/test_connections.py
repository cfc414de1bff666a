"""Offline tests for services, brokers and the polling clock. The secret is a dummy value."""

import io
import urllib.error
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from gustline.sources.clock import cycles_between
from gustline.sources.http_client import HttpClient, send_with_urllib
from gustline.sources.inputs import read_table
from gustline.sources.station_lists import read_stations
from gustline.sources.tables import Batch
from gustline.sources.topics import KafkaTopics
from gustline.sources.weather_service import RecordedWeatherService
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.tables import (
    T0,
    epoch_to_datetime,
    create_df,
    make_message,
    physical_plan,
)

SECRET = "made up/secret"


def test_http_client_returns_one_row_per_request_and_redacts_secret(spark):
    def fake_send(url, payload, timeout_s):
        if "slow" in url:
            raise TimeoutError(url)
        return (
            (200, "fine")
            if url == "ok?a=1&key=made+up%2Fsecret"
            else (401, f"refused {url}")
        )

    client = HttpClient(SECRET, "key", send=fake_send)
    urls_df = create_df(
        spark, "url string", [("ok?a=1",), ("other",), ("slow",), (None,)]
    )
    responses_df = client.call(urls_df, F.col("url"))
    timing_checks = {
        "called_at": F.abs(F.unix_seconds("called_at") - F.unix_timestamp()) < 600,
        "elapsed_ms": F.col("elapsed_ms") >= 0,
    }
    assert_rows_equal(
        responses_df.withColumns(timing_checks),
        [
            ("ok?a=1", 200, "fine", None, True, True),
            ("other", 401, "refused other?key=***", None, True, True),
            ("slow", None, None, "TimeoutError", True, None),
            (None, None, None, "NotSent", None, None),
        ],
    )
    assert SECRET not in repr(client) + physical_plan(responses_df)


def test_sends_payload_with_get_and_returns_http_error_as_response():
    http_error = urllib.error.HTTPError(
        "https://f.example", 429, "", {}, io.BytesIO(b"slow down")
    )
    with patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        assert send_with_urllib("https://f.example", "{}", 3.0) == (429, "slow down")
    (request,), kwargs = urlopen.call_args
    assert (request.method, request.data, kwargs) == ("GET", b"{}", {"timeout": 3.0})


def test_committed_batch_is_published_once_and_feed_0_uses_base_topic(spark, tmp_path):
    messages_df = create_df(
        spark,
        "topic_messages",
        [make_message(0, 1, T0, b"a"), make_message(7, 1, T0, b"b")],
    )

    def publish(side_effect):
        topics = KafkaTopics(spark, "broker.example:9092", "weather", str(tmp_path))
        with patch.object(topics, "send", side_effect=side_effect):
            topics.publish_messages(messages_df, Batch("poller", 3))

    with pytest.raises(ConnectionError):
        publish(ConnectionError)
    sent_records = []
    for _ in range(2):
        publish(lambda records_df: sent_records.extend(collect_rows(records_df)))
    assert sent_records == [("weather", b"a"), ("weather7", b"b")]


def test_recorded_service_pushes_down_requested_time_range(spark, messy_dir):
    service = RecordedWeatherService(read_table(spark, messy_dir, "api_responses"))
    responses_df = service(
        create_df(spark, "station_id bigint, dt bigint", [(1, 50), (2, 70)])
    )
    assert "GreaterThanOrEqual(dt,50), LessThanOrEqual(dt,70)" in physical_plan(
        responses_df
    )


def test_kafka_records_preserve_feed_order_and_bytes(spark, tmp_path):
    topics = KafkaTopics(spark, "broker.example:9092", "weather.", str(tmp_path))
    messages = [make_message(7, offset, T0, bytes([offset])) for offset in (3, 1, 2)]
    records_df = topics.to_records(create_df(spark, "topic_messages", messages))
    assert [tuple(row) for row in records_df.collect()] == [
        ("weather.7", bytes([offset])) for offset in (1, 2, 3)
    ]

    schema = (
        "topic string, offset bigint, timestamp timestamp, key binary, value binary"
    )
    received_records = [
        (topic, 5, epoch_to_datetime(T0), None, b"[]")
        for topic in ("weather.7", "weather.")
    ]
    assert_rows_equal(
        topics.to_messages(create_df(spark, schema, received_records)),
        [(feed_id, 5, epoch_to_datetime(T0), None, b"[]") for feed_id in (7, 0)],
    )


def test_clock_schedules_each_feed_once_per_interval(spark):
    stations_df = create_df(spark, "feed_id bigint", [(1,), (1,), (2,)])
    cycles = collect_rows(
        cycles_between(
            stations_df, epoch_to_datetime(T0), epoch_to_datetime(T0 + 3_600)
        )
    )
    first_cycle_id = T0 // 900
    assert [row[:2] for row in cycles] == [
        (first_cycle_id + i, feed_id) for i in range(4) for feed_id in (1, 2)
    ]
    assert (
        len(
            {
                (feed_id, started_at.timestamp() % 900)
                for _, feed_id, started_at in cycles
            }
        )
        == 2
    )


def test_malformed_station_list_raises_error_with_file_path(spark, tmp_path):
    (tmp_path / "feed_id=4").mkdir()
    # Simulate a station list saved mid-edit, leaving incomplete JSON.
    (tmp_path / "feed_id=4" / "list.json").write_text('[\n  {"name": "Ice Camp",\n')
    with pytest.raises(Exception, match="Not a station list: .*feed_id=4/list.json"):
        read_stations(spark, str(tmp_path)).collect()
