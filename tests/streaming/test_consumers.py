import pytest

from gustline.forecasting.models import LinearTrend, SeriesModel
from gustline.operators.observations import temperature_points
from gustline.session import BATCH_SIZE_SETTING
from gustline.sources.inputs import stream_table
from gustline.sources.stores import PredictionStore, WeatherStore
from gustline.sources.tables import Batch
from gustline.streaming.arrivals import LateFeedAlerts
from gustline.streaming.consumers import ForecastConsumer, WeatherConsumer
from tests.support.comparison import assert_rows_equal
from tests.support.crashes import stopping_before
from tests.support.tables import (
    T0,
    append_parquet_file,
    epoch_to_datetime,
    create_df,
    make_message,
    make_reading,
    format_epoch,
)

MESSAGES = [
    make_message(
        1,
        0,
        T0,
        [
            make_reading("a", T0, 1.0),
            make_reading("b", T0, -1.0),
            make_reading(None, T0, 5.0),
        ],
    ),
    make_message(1, 1, T0 + 900, [make_reading("a", T0 + 900, 2.0)]),
]


def consume(spark, root, **options):
    stores = WeatherStore(spark, f"{root}/weather"), PredictionStore(
        spark, f"{root}/predictions"
    )
    consumer = ForecastConsumer(spark, *stores, f"{root}/log", **options)
    consumer.process(create_df(spark, "topic_messages", MESSAGES), Batch("test", 0))
    return consumer


def test_failed_forecast_does_not_drop_observations_or_other_forecasts(spark, tmp_path):
    def echo_or_raise_on_frost(latitude, longitude, series):
        if series.y.min() < 0:
            raise ValueError("frost")
        return series.set_axis(["timestamp", "temperature"], axis="columns")

    consumer = consume(spark, tmp_path, model=SeriesModel(echo_or_raise_on_frost))
    assert consumer.weather.read().count() == 4
    assert_rows_equal(
        consumer.failures().select("region", "error"), [("b", "ValueError: frost")]
    )
    predictions_df = consumer.predictions.read().select("region", "temperature")
    assert_rows_equal(predictions_df, [("a", 1.0), ("a", 2.0)])


def test_per_batch_mode_builds_series_across_feed_messages(spark, tmp_path):
    consumer = consume(spark, tmp_path, model=LinearTrend(steps=1), per_batch=True)
    assert_rows_equal(
        consumer.predictions.read().select("region", "timestamp", "temperature"),
        [("a", format_epoch(T0 + 1_800), 3.0), ("b", format_epoch(T0 + 900), -1.0)],
    )


def test_restart_replays_logged_forecasts_without_rerunning_model(spark, tmp_path):
    def fail_if_called(points, keys):
        pytest.fail("The model ran again.")

    with stopping_before("predictions"):
        consume(spark, tmp_path, model=LinearTrend(steps=1))
    assert (
        consume(spark, tmp_path, model=fail_if_called).predictions.read().count() == 3
    )


def test_backlog_is_read_in_bounded_batches_and_deduplicated_by_latest_send_time(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(BATCH_SIZE_SETTING, "1")
    later_message = make_message(
        1, 0, T0 + 1, [make_reading("a", T0, 2.0), make_reading("a", T0, 3.0)]
    )
    for message in (
        later_message,
        make_message(2, 0, T0, [make_reading("a", T0, 9.0)]),
    ):
        append_parquet_file(tmp_path, "topic_messages", [message])
    weather_store = WeatherStore(session, f"{tmp_path}/weather")
    messages_df = stream_table(session, tmp_path, "topic_messages")
    WeatherConsumer(weather_store).catch_up(messages_df, f"{tmp_path}/restart")
    assert len(list(tmp_path.glob("weather/batch=*"))) == 2
    assert_rows_equal(temperature_points(weather_store.history()), [("a", T0, 3.0)])


def test_alert_is_raised_during_gap_and_retracted_when_late_data_fills_it(
    spark, tmp_path
):
    job = LateFeedAlerts(
        create_df(spark, "feed_id bigint", [(1,), (2,)]), str(tmp_path)
    )

    def process_arrival(batch_id, feed_id, elapsed_s):
        arrival = {"feed_id": feed_id, "arrived_at": epoch_to_datetime(T0 + elapsed_s)}
        job.process(create_df(spark, "archive_log", [arrival]), Batch("test", batch_id))
        return job.table.read().drop("resumed_date")

    assert_rows_equal(process_arrival(0, 1, 0), [(2, None, None, None)])
    assert_rows_equal(
        process_arrival(1, 2, 1_201),
        [(1, epoch_to_datetime(T0), epoch_to_datetime(T0 + 1_200), None)],
    )
    assert_rows_equal(
        process_arrival(2, 1, 2_000),
        [
            (
                1,
                epoch_to_datetime(T0),
                epoch_to_datetime(T0 + 1_200),
                epoch_to_datetime(T0 + 2_000),
            )
        ],
    )
    assert_rows_equal(process_arrival(3, 1, 1_200), [])
