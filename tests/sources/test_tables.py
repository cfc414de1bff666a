from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from gustline.sources.files import Folder
from gustline.sources.tables import (
    NULL_DATE_PARTITION,
    AppendLog,
    Batch,
    VersionedTable,
    publish_table,
)
from tests.support.comparison import assert_rows_equal
from tests.support.crashes import stopping_before
from tests.support.tables import create_df

SCHEMA = "value int, day date"
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
ROWS = [(1, MONDAY), (2, TUESDAY), (3, None)]


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", SCHEMA, "day")
    table.replace(create_df(spark, SCHEMA, ROWS))
    return table


@pytest.mark.parametrize("kind", [AppendLog, VersionedTable])
def test_batch_append_is_idempotent_after_crash(spark, tmp_path, kind):
    store = kind(spark, f"{tmp_path}/table", SCHEMA, "day")
    df = create_df(spark, SCHEMA, ROWS)
    with stopping_before("table"):
        store.append(df, Batch("first", 0))
    assert_rows_equal(store.read(), [])
    for batch in (Batch("first", 0), Batch("first", 0), Batch("second", 0)):
        store.append(df, batch)
    assert_rows_equal(store.read(), ROWS * 2)


def test_append_log_is_readable_as_plain_parquet(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), SCHEMA, "day")
    log.append(create_df(spark, SCHEMA, ROWS), Batch("writer", 0))
    log.append(create_df(spark, SCHEMA, ROWS[:1]), Batch("writer", 1))
    assert_rows_equal(spark.read.parquet(str(tmp_path)).drop("batch"), [*ROWS, ROWS[0]])
    assert_rows_equal(log.read(Batch("writer", 1)), ROWS[:1])


def test_replace_rewrites_only_specified_partitions(spark, table):
    snapshot_df = table.read()
    untouched_files = table.read({"2024-04-02", NULL_DATE_PARTITION}).inputFiles()
    new_df = create_df(spark, SCHEMA, [(9, MONDAY)])
    dates = table.dates_of(new_df)
    table.replace(table.read(dates).union(new_df), dates)
    assert dates == {"2024-04-01"}
    assert_rows_equal(table.read(), [*ROWS, (9, MONDAY)])
    assert set(untouched_files) < set(table.read().inputFiles())
    assert_rows_equal(snapshot_df, ROWS)
    (superseded_path,) = table.superseded_folders()
    assert_rows_equal(spark.read.parquet(superseded_path), [(1,)])


def test_interrupted_replace_preserves_existing_data(spark, tmp_path, table):
    with stopping_before("table"):
        table.replace(create_df(spark, SCHEMA, [(7, MONDAY)]))
    assert_rows_equal(VersionedTable(spark, f"{tmp_path}/table").read(), ROWS)
    assert table.superseded_folders() == []


def test_publish_table_overwrites_all_partitions(spark, tmp_path, table):
    df = create_df(spark, SCHEMA, [(7, MONDAY)])
    assert_rows_equal(publish_table(df, f"{tmp_path}/table", "day"), [(7, MONDAY)])


def test_reader_sees_commits_from_another_writer(spark, tmp_path, table):
    reader = VersionedTable(spark, f"{tmp_path}/table")
    for value in (4, 5):
        table.append(create_df(spark, SCHEMA, [(value, MONDAY)]))
    assert_rows_equal(reader.read(), [*ROWS, (4, MONDAY), (5, MONDAY)])


def test_active_writer_does_not_list_old_versions(spark, table):
    with patch.object(Folder, "last_match", side_effect=AssertionError):
        table.replace(create_df(spark, SCHEMA, [(9, MONDAY)]), {"2024-04-01"})
        assert table.version() == 2


def test_sort_by_sorts_rows_within_each_file(spark, tmp_path):
    df = create_df(spark, SCHEMA, [(value * 7 % 50, MONDAY) for value in range(50)])
    for file in publish_table(df, str(tmp_path), "day", sort_by=["value"]).inputFiles():
        values = pq.read_table(file, columns=["value"])["value"].to_pylist()
        assert len(values) > 1 and values == sorted(values)


def test_opening_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path))


def test_promote_fails_if_destination_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for staged_name in ("first", "second"):
        folder.write_text(staged_name, staged_name)
    folder.promote("first", "final")
    with pytest.raises(FileExistsError):
        folder.promote("second", "final")
    assert folder.read_text("final") == "first"
