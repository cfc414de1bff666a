"""Tests that results are independent of the micro-batch size limit."""

import os

import pytest

from gustline.plans.catalog import PLANS
from gustline.plans.consuming import merge_feed_topics
from gustline.session import BATCH_SIZE_SETTING
from tests.support.comparison import assert_rows_equal, collect_rows
from tests.support.crashes import stopping_before
from tests.support.parallel import run_selected
from tests.support.services import counting_service
from tests.support.tables import (
    T0,
    append_parquet_file,
    epoch_to_datetime,
    make_message,
    make_reading,
)

OPTIONS = {
    "stream_hourly_extremes": {},
    "forecast_with_external_service": {
        "client": counting_service(),
        "endpoint": "service",
    },
    "merge_feed_topics": {},
}
MESSAGES = [
    make_message(
        feed,
        hour,
        dt,
        [make_reading("shared", dt, feed + hour), make_reading(f"own {feed}", dt, 1.0)],
    )
    for feed in range(3)
    for hour, dt in enumerate(range(T0 + feed, T0 + 9 * 3_600, 3_600))
]
BATCH_SPLITS = {
    "whole": lambda message: 0,
    "by_feed": lambda message: message["feed_id"],
    "newest_first": lambda message: 2 - message["msg_offset"] // 3,
}


@pytest.fixture(scope="module")
def by_split(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("backlogs")
    session = spark.newSession()
    session.conf.set(BATCH_SIZE_SETTING, "1")

    def run_plan(name):
        results = {}
        for split, get_file_index in BATCH_SPLITS.items():
            data_dir = root / name / split
            append_parquet_file(data_dir, "stored_predictions", [])
            for file_index in sorted(set(map(get_file_index, MESSAGES))):
                append_parquet_file(
                    data_dir,
                    "topic_messages",
                    [m for m in MESSAGES if get_file_index(m) == file_index],
                )
                file = (
                    data_dir / "topic_messages.parquet" / f"part-{file_index}.parquet"
                )
                os.utime(file, (T0 + file_index, T0 + file_index))
            rows = collect_rows(
                PLANS[name](session, str(data_dir), f"{data_dir}/out", **OPTIONS[name])
            )
            results[split] = rows, len(
                list(data_dir.glob("out/restart/**/commits/[0-9]"))
            )
        return results

    return run_selected(request, run_plan)


@pytest.mark.parametrize("name", OPTIONS)
def test_single_and_multiple_batches_produce_same_rows(name, by_split):
    results = by_split[name].result()
    rows, _ = results["whole"]
    assert rows and results == {
        "whole": (rows, 1),
        "by_feed": (rows, 3),
        "newest_first": (rows, 3),
    }


@pytest.mark.parametrize("name", ["forecast_with_external_service"])
def test_configured_endpoint_receives_complete_series(name, by_split):
    rows, _ = by_split[name].result()["newest_first"]
    assert [(n_points, endpoint) for *_, n_points, endpoint in rows] == [
        (9.0, "service")
    ] * 6


def test_relay_preserves_feed_order_and_offsets_after_crash(spark, tmp_path):
    def append_and_relay(*envelopes):
        append_parquet_file(
            tmp_path,
            "topic_messages",
            [make_message(*envelope, b"x") for envelope in envelopes],
        )
        merged_df = merge_feed_topics(
            spark, str(tmp_path), f"{tmp_path}/out", topic="all.feeds"
        )
        return merged_df.select("topic_offset", "feed_id", "msg_offset", "due_at")

    with stopping_before("_progress"):
        append_and_relay((1, 5, T0 + 9), (1, 6, T0), (2, 0, T0 + 1))
    assert_rows_equal(
        append_and_relay((1, 7, T0 + 2), (2, 1, T0 + 3)),
        [
            (0, 2, 0, epoch_to_datetime(T0 + 1)),
            (1, 1, 5, epoch_to_datetime(T0 + 9)),
            (2, 1, 6, epoch_to_datetime(T0 + 9)),
            (3, 2, 1, epoch_to_datetime(T0 + 3)),
            (4, 1, 7, epoch_to_datetime(T0 + 9)),
        ],
    )
    assert (tmp_path / "out" / "merged_topics" / "all.feeds").is_dir()
