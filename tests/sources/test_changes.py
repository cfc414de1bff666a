from datetime import date

import pytest

from gustline.sources import changes
from gustline.sources.changes import ChangeTable, MergeSpec
from gustline.sources.outputs import read_output
from gustline.sources.tables import Batch
from tests.support.comparison import assert_rows_equal
from tests.support.crashes import restart_until_done, stopping_after_each_write
from tests.support.tables import create_df, physical_plan

SCHEMA = "key int, total bigint, day date"
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
MANY_ROWS = [(key, key**3, MONDAY) for key in range(1, 3_000)]


@pytest.fixture
def table(spark, tmp_path):
    merge_spec = MergeSpec(["day", "key"], {"total": "sum(total)"})
    table = ChangeTable(spark, str(tmp_path), SCHEMA, merge_spec, "day")
    table.add(create_df(spark, SCHEMA, MANY_ROWS))
    return table


def test_compacts_small_writes_without_rewriting_large_write(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(changes, "MAX_WRITES_PER_DATE", 3)
    large_write_files = table.log.read().inputFiles()
    single_row_df = create_df(spark, SCHEMA, [(0, 1, MONDAY)])
    with stopping_after_each_write(lambda path: True):
        for batch_id in range(6):
            restart_until_done(
                lambda: table.add(single_row_df, Batch("test", batch_id))
            )
    assert len(table.log.writes()["2024-04-01"]) <= 3
    assert set(large_write_files) < set(table.log.read().inputFiles())
    assert_rows_equal(read_output(spark, str(tmp_path)), [(0, 6, MONDAY), *MANY_ROWS])


def test_only_partitions_with_multiple_writes_are_shuffled(spark, table):
    for _ in range(2):
        table.add(create_df(spark, SCHEMA, [(1, 2, TUESDAY)]))
    assert "Exchange" not in physical_plan(table.read({"2024-04-01"}))
    assert_rows_equal(table.read({"2024-04-02"}), [(1, 4, TUESDAY)])


def test_batch_lookup_pushes_down_key_range_filter(spark, table):
    in_range_df = table.logged_around(
        create_df(spark, SCHEMA, [MANY_ROWS[4], MANY_ROWS[6]]), "key"
    )
    assert_rows_equal(in_range_df, MANY_ROWS[4:7])
    assert "GreaterThanOrEqual(key,5)" in physical_plan(in_range_df)
