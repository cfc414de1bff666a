"""Tests for the live pipeline built from a config file, using a dummy secret and stub responses."""

import json
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from gustline.deployment import DeploymentConfig
from gustline.maintenance.snapshot import write_snapshot
from gustline.plans.catalog import PLANS
from gustline.sources.inputs import read_table
from gustline.sources.outputs import read_output
from gustline.sources.station_lists import write_stations
from gustline.sources.topics import KafkaTopics
from gustline.streaming.live_tables import LIVE_TABLES
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.parallel import wait_until
from tests.support.tables import T0, epoch_to_datetime, create_df

SETTINGS = """
root = "{folder}/root"
station_lists = "{folder}/stations"
readings_per_message = 2

[weather_service]
endpoint = "https://weather.example/history"
secret_variable = "TEST_WEATHER_SECRET"
"""


@pytest.fixture
def deploy(spark, tmp_path, monkeypatch):
    """Set up two single-station feeds. The second has no coordinates, so it emits no messages."""
    monkeypatch.setenv("TEST_WEATHER_SECRET", "made-up-secret")
    stations = [(1, 1, "Ice Camp", 89.0, 30.0), (2, 2, "Nowhere", None, None)]
    write_stations(create_df(spark, "stations", stations), f"{tmp_path}/stations")
    (tmp_path / "pipeline.toml").write_text(SETTINGS.format(folder=tmp_path))

    def send(url, payload, timeout_s):
        query_params = dict(parse_qsl(urlsplit(url).query))
        status = 200 if query_params["appid"] == "made-up-secret" else 401
        return status, json.dumps(
            {"asked": url, "data": [{"dt": int(query_params["dt"]), "temp": -8}]}
        )

    return lambda **overrides: DeploymentConfig.from_file(
        tmp_path / "pipeline.toml", send=send, **overrides
    )


def test_backfill_populates_stores_idempotently_and_updates_monitor(spark, deploy):
    deployment = deploy()
    pipeline = deployment.pipeline(spark)
    for _ in range(2):
        pipeline.backfill(epoch_to_datetime(T0), epoch_to_datetime(T0 + 3_600))
        pipeline.drain_topics()
    summary_df = pipeline.region_account().drop("first_at", "last_at")
    assert_rows_equal(summary_df, [("Ice Camp", 4, 8, -8.0, 7)])
    assert pipeline.archiver.read().filter("message LIKE '%made-up-secret%'").isEmpty()

    monitor = deployment.monitor(pipeline)
    monitor.catch_up()
    assert_rows_equal(
        monitor.counts.table.read().select("n_arrivals", "n_feeds"), [(4, 1)]
    )
    assert_rows_equal(
        monitor.delays.table.read().select("feed_id", "last_seen"), [(2, None)]
    )
    assert_rows_equal(
        monitor.silences.read().select("feed_id", "event"), [(1, "silent")]
    )


def test_plans_run_on_store_snapshot(spark, deploy, tmp_path):
    pipeline = deploy().pipeline(spark)
    pipeline.backfill(epoch_to_datetime(T0), epoch_to_datetime(T0 + 3_600))
    pipeline.drain_topics()
    data_dir = f"{tmp_path}/snapshot"
    write_snapshot(pipeline, data_dir)

    def run_plan(name, **options):
        return PLANS[name](spark, data_dir, **options)

    replayed_df = run_plan("poll_to_store_end_to_end", readings_per_message=2)
    assert_rows_equal(replayed_df, collect_rows(pipeline.region_account()))
    assert_rows_equal(
        run_plan("prediction_changes").groupBy("action").count(), [("unchanged", 7)]
    )
    assert_rows_equal(
        run_plan("reconcile_topic_with_archive").select("n_messages", "n_once"),
        [(4, 4)],
    )
    health_df = (
        run_plan("api_health_hourly").groupBy("feed_id").sum("n_ok", "n_timeouts")
    )
    assert_rows_equal(health_df, [(1, 8, 0), (2, 0, 8)])
    history_rows = collect_rows(
        read_table(spark, data_dir, "weather_history").select("doc_id", "timestamp")
    )
    doc_ids, timestamps = zip(*history_rows)
    assert len(set(doc_ids)) == 8 and list(timestamps[::2]) == sorted(timestamps[::2])


def test_mirrors_and_live_tables_stay_in_sync_with_stores(
    spark, deploy, tmp_path, monkeypatch
):
    monkeypatch.setenv("TEST_ARCHIVE_PATH", f"{tmp_path}/archive")
    mirrors = {
        "weather": {"format": "parquet", "options": {"path": f"{tmp_path}/weather"}},
        "predictions": {
            "format": "parquet",
            "options": {"path": f"{tmp_path}/predictions"},
        },
        "archive": {
            "format": "parquet",
            "secret_variables": {"path": "TEST_ARCHIVE_PATH"},
        },
    }
    pipeline = deploy(mirrors=mirrors, live_tables=list(LIVE_TABLES)).pipeline(spark)
    pipeline.backfill(epoch_to_datetime(T0), epoch_to_datetime(T0 + 4 * 3_600))
    pipeline.drain_topics()
    stores = (pipeline.weather, pipeline.predictions, pipeline.archiver)
    for name, store in zip(mirrors, stores):
        mirror_df = spark.read.parquet(f"{tmp_path}/{name}").dropDuplicates(["_id"])
        mirror_df = mirror_df.drop("_id", "arrived_at")
        assert_rows_equal(
            mirror_df, collect_rows(store.read().select(*mirror_df.columns))
        )
    for name in LIVE_TABLES:
        regions_df = read_output(spark, f"{tmp_path}/root/{name}").select("region")
        assert_rows_equal(regions_df.distinct(), [("Ice Camp",)])


def test_reports_malformed_station_list_and_ignores_edits_after_startup(
    spark, deploy, tmp_path
):
    # Simulate partially written station lists, one before startup and one after.
    (tmp_path / "stations" / "feed_id=3").mkdir()
    (tmp_path / "stations" / "feed_id=3" / "list.json").write_text('[{"name": "Ice')
    pipeline = deploy(per_batch=True).pipeline(spark)
    for file in tmp_path.glob("stations/feed_id=1/part-*"):
        file.write_text("[{")
    pipeline.backfill(epoch_to_datetime(T0), epoch_to_datetime(T0 + 3_600))
    pipeline.drain_topics()
    malformed_df = read_output(spark, f"{tmp_path}/root/broken_station_lists")
    assert_rows_equal(malformed_df.select("feed_id", "value"), [(3, '[{"name": "Ice')])
    assert_rows_equal(
        pipeline.consumer.outcomes.read().select("region", "n_points"),
        [("Ice Camp", 8)],
    )


def test_repeated_backfill_does_not_resend_to_kafka(spark, deploy, monkeypatch):
    sent_records = []
    monkeypatch.setattr(
        KafkaTopics, "send", lambda self, df: sent_records.extend(collect_rows(df))
    )
    deployment = deploy(kafka={"servers": "broker.example:9092", "prefix": "weather-"})
    for _ in range(2):
        deployment.pipeline(spark).backfill(
            epoch_to_datetime(T0), epoch_to_datetime(T0 + 3_600)
        )
    assert [topic for topic, _ in sent_records] == ["weather-1"] * 4


def test_rejects_unknown_live_table(spark, deploy):
    with pytest.raises(ValueError, match="latest_conditions"):
        deploy(live_tables=["latest"]).pipeline(spark)


def test_processing_time_triggers_run_all_stages(spark, deploy):
    deployment = deploy(poll_interval_s=2, batch_every="2 seconds")
    pipeline = deployment.pipeline(spark)
    tables = (pipeline.predictions, deployment.monitor(pipeline).counts.table)
    wait_until(lambda: all(table.dates() for table in tables), deployment.start(spark))


def test_example_config_is_valid():
    config = DeploymentConfig.from_file(
        Path(__file__).parents[1] / "examples" / "pipeline.toml"
    )
    assert config.kafka and config.forecast_service
