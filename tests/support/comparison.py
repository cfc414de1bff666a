"""Helpers for comparing a DataFrame with expected rows or SQL results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.plans.sql import prepend_shared_ctes

TOLERANCE = 1e-8


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order, with timestamps in UTC."""
    return _sort_rows(_to_tuples(_to_arrow(result)))


def collect_records(result: DataFrame) -> list[dict]:
    """Return the rows from `collect_rows` as dictionaries keyed by column name."""
    return [dict(zip(result.columns, row)) for row in collect_rows(result)]


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def query_shared_table(name: str, data_dir: Path | str) -> pd.DataFrame:
    """Return one of the plans' shared CTEs, such as `points`, as a pandas DataFrame."""
    return run_sql(
        prepend_shared_ctes(f"-- uses: {name}\nSELECT * FROM {name}"), data_dir
    ).to_pandas()


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicate counts. Floats are compared within `TOLERANCE`."""
    actual_rows = collect_rows(result)
    expected_rows = _sort_rows(map(tuple, expected))
    for index, (actual_row, expected_row) in enumerate(zip(actual_rows, expected_rows)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"row {index} of {len(actual_rows)} is {actual_row}, but of {len(expected_rows)} expected it is {expected_row}"
    n_compared = min(len(actual_rows), len(expected_rows))
    assert (
        actual_rows[n_compared:] == expected_rows[n_compared:]
    ), f"{len(actual_rows)} rows, but {len(expected_rows)} expected"


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, data_dir: Path | str
) -> None:
    """Assert that `result` has the same columns and rows as the output of `query`."""
    actual = _to_arrow(result)
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, _to_tuples(expected))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    normalized_columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return zip(*(column.to_pylist() for column in normalized_columns))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error can't reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [_format_value(value) for value in row]
        return exact_key, [
            (math.isnan(v), round(v, 6)) for v in row if isinstance(v, float)
        ]

    return sorted(rows, key=sort_key)


def _format_value(value: object) -> str:
    if isinstance(value, float):
        return "float"
    if isinstance(value, int) and not isinstance(value, bool):
        return f"{value + 2**63:020d}"
    return value.isoformat() if isinstance(value, datetime) else repr(value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(
            found, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return found == wanted
