"""Write amplification tests: a one-row batch writes few rows regardless of date partition size."""

import json

import pyarrow.parquet as pq
import pytest

from gustline.plans.catalog import PLANS
from tests.support.parallel import run_selected
from tests.support.services import counting_service
from tests.support.tables import (
    T0,
    append_parquet_file,
    epoch_to_datetime,
    make_history_rows,
    make_message,
    make_reading,
    format_epoch,
)

N_REGIONS = 300
NOON = T0 + 43_200

OPTIONS = {
    "poll_to_store_end_to_end": {"readings_per_message": 2},
    "forecast_with_external_service": {"client": counting_service()},
    "consume_forecast_and_store": {},
    "upsert_forecast_replies": {},
    "stream_distinct_observations": {},
    "stream_latest_conditions": {},
    "stream_sliding_temperature": {},
    "stream_forecast_with_memory": {},
    "stream_forecast_verification": {},
    "stream_arrival_counts": {},
    "stream_hourly_extremes": {},
}


def add_batch(data_dir, feed_ids, dt):
    """Append one row per feed to every streaming input table. Each feed has its own region."""
    timestamps = format_epoch(NOON), format_epoch(NOON).replace(" ", "T"), "noon"
    body = json.dumps(
        {
            "predictions": [
                {"timestamp": timestamp, "temperature": 1.0} for timestamp in timestamps
            ]
        }
    )
    tables = {
        "poll_cycles": [(dt, n, epoch_to_datetime(dt)) for n in feed_ids],
        "topic_messages": [
            make_message(n, dt, dt, [make_reading(f"r{n}", dt, 5.0)]) for n in feed_ids
        ],
        "archive_log": [
            (dt * N_REGIONS + n, n, dt, epoch_to_datetime(dt), epoch_to_datetime(dt))
            for n in feed_ids
        ],
        "forecast_replies": [
            (dt * N_REGIONS + n, f"r{n}", epoch_to_datetime(dt), 200, body)
            for n in feed_ids
        ],
        "weather_history": make_history_rows((f"r{n}", dt, 5.0) for n in feed_ids),
    }
    for name, rows in tables.items():
        append_parquet_file(data_dir, name, rows)


@pytest.fixture(scope="module")
def rows_written(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cost")
    feed_ids = range(N_REGIONS)
    responses = [
        (
            0,
            n,
            dt,
            epoch_to_datetime(dt),
            1,
            200,
            json.dumps({"data": [{"dt": dt, "temp": 5.0}]}),
        )
        for n in feed_ids
        for dt in (NOON, NOON - 660, NOON + 60, NOON - 600)
    ]

    def run_plan(name):
        data_dir = root / name / "data"
        out_dir = root / name / "out"
        append_parquet_file(
            data_dir, "stations", [(n, n, f"r{n}", 1.0, 2.0) for n in feed_ids]
        )
        append_parquet_file(data_dir, "api_responses", responses)
        append_parquet_file(
            data_dir,
            "stored_predictions",
            [(n, f"r{n}", format_epoch(NOON)) for n in feed_ids],
        )
        row_counts = []
        for batch_feed_ids, dt in ((feed_ids, NOON), ([7], NOON + 60)):
            add_batch(data_dir, batch_feed_ids, dt)
            PLANS[name](spark, str(data_dir), str(out_dir), **OPTIONS[name])
            row_counts.append(
                sum(pq.read_metadata(f).num_rows for f in out_dir.rglob("*.parquet"))
            )
        return row_counts[0], row_counts[1] - row_counts[0]

    return run_selected(request, run_plan)


@pytest.mark.parametrize("name", OPTIONS)
def test_small_batch_does_not_rewrite_date_partition(name, rows_written):
    initial_count, incremental_count = rows_written[name].result()
    assert initial_count >= N_REGIONS
    assert 0 < incremental_count <= 12
