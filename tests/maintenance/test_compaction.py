"""Test that compaction never sorts a whole input file or all duplicates of a hot key in one task."""

import re

import pytest

from gustline.maintenance.weather import compact_history
from gustline.sources.inputs import read_table
from tests.support.comparison import assert_rows_equal
from tests.support.tables import (
    T0,
    append_parquet_file,
    make_history_rows,
    physical_plan,
)


@pytest.fixture
def data_dir(spark, tmp_path):
    points = [("a", T0, 1.0), ("a", T0, None), ("a", T0 + 1, 3.0)]
    points += [("b", T0, float(i)) for i in range(40)]
    append_parquet_file(tmp_path, "weather_history", make_history_rows(points))
    return str(tmp_path)


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_rows_are_shuffled_before_sorting(request, session, data_dir):
    compacted_df = compact_history(
        read_table(request.getfixturevalue(session), data_dir, "weather_history")
    )
    plan_nodes = " ".join(
        re.findall("Sort|Exchange|FileScan", physical_plan(compacted_df))
    )
    assert set(re.findall(r"(\w+) FileScan", plan_nodes)) == {"Exchange"}
    assert_rows_equal(
        compacted_df.select("region", "doc_id", "n_copies", "temp"),
        [("a", 1, 2, None), ("a", 2, 1, 3.0), ("b", 42, 40, 39.0)],
    )


def test_duplicates_are_spread_across_partitions_only_when_skewed(
    spark, as_if_large, data_dir
):
    def is_partitioned_by_doc_id(session):
        plan = physical_plan(
            compact_history(read_table(session, data_dir, "weather_history"))
        )
        return bool(re.search(r"hashpartitioning\([^)]*doc_id", plan))

    assert is_partitioned_by_doc_id(as_if_large) and not is_partitioned_by_doc_id(spark)
