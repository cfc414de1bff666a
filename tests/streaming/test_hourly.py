from gustline.plans.live import stream_hourly_extremes
from gustline.sources.outputs import read_output
from tests.support.comparison import assert_rows_equal
from tests.support.tables import (
    T0,
    append_parquet_file,
    epoch_to_datetime,
    make_message,
    make_reading,
)


def test_hourly_window_is_emitted_once_after_closing(spark, tmp_path):
    def process_message(offset, sent_s, *readings):
        append_parquet_file(
            tmp_path, "topic_messages", [make_message(1, offset, T0 + sent_s, readings)]
        )
        hourly_df = stream_hourly_extremes(
            spark, str(tmp_path), f"{tmp_path}/out", close_after_s=600
        )
        return hourly_df.drop("max_gust")

    future_reading = make_reading("a", T0 + 90_000, 7.0)
    assert_rows_equal(
        process_message(0, 0, make_reading("a", T0, 5.0), future_reading), []
    )
    assert_rows_equal(
        process_message(
            1, 4_199, make_reading("a", T0 + 60, 3.0), make_reading("b", T0 + 4_199, 0)
        ),
        [],
    )
    closed_windows = [("a", epoch_to_datetime(T0), 3.0, 5.0, 3.0)]
    assert_rows_equal(
        process_message(2, 4_200, make_reading("b", T0 + 4_200, 0.0)), closed_windows
    )
    assert_rows_equal(
        process_message(3, 4_300, make_reading("a", T0 + 120, -9.0)), closed_windows
    )
    late_readings_df = read_output(spark, f"{tmp_path}/out/hourly_extremes_too_late")
    assert_rows_equal(
        late_readings_df.select("region", "dt", "temp", "msg_offset"),
        [("a", T0 + 120, -9.0, 3)],
    )
