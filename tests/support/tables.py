"""Build small input tables from dictionaries. Columns omitted from a row default to null."""

import json
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.schemas import INPUT_TABLES

# Midnight UTC on 30 March 2024, the day before daylight saving time starts in Europe.
T0 = 1_711_756_800

# Input schema of the prediction store.
RANKED_SCHEMA = """
    region string, timestamp string, temperature double, model string, other_fields string,
    rank array<bigint>"""

_EPOCH = datetime.fromtimestamp(0, UTC)


def epoch_to_datetime(epoch_s: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return _EPOCH + timedelta(seconds=epoch_s)


def format_epoch(epoch_s: int) -> str:
    """Format epoch seconds as the timestamp string used by the stores."""
    return epoch_to_datetime(epoch_s).strftime("%Y-%m-%d %H:%M:%S")


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples. `schema` is DDL or an input table name."""
    return spark.createDataFrame(
        _create_arrow_table(schema, rows), INPUT_TABLES.get(schema, schema)
    )


def apply_column_function(
    spark: SparkSession, function: Callable, data_type: str, values: Iterable
) -> list:
    """Apply a column function to `values` and return the results in input order."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    results = df.select("place", function(F.col("value")).alias("result")).toArrow()
    return results.sort_by("place")["result"].to_pylist()


def physical_plan(df: DataFrame) -> str:
    """Return the plan that `explain` prints, bypassing stdout, where threads would interleave."""
    return df._jdf.queryExecution().executedPlan().toString()


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Append one Parquet file to an input table, simulating new source data between batches."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _create_arrow_table(table_name, rows), table_dir / f"part-{file_index}.parquet"
    )


def make_reading(
    region: str | None, dt: int, temp: float | None, **overrides: object
) -> dict:
    """Build a flattened reading with the fields required for a forecast, plus any overrides."""
    required_fields = {
        "region_name": region,
        "data_dt": dt,
        "data_temp": temp,
        "lat": 1.5,
        "lon": 2.5,
    }
    return required_fields | overrides


def make_message(feed_id: int, offset: int, sent_s: float, payload: object) -> dict:
    """Build a topic message, JSON-encoding `payload` unless it is bytes or None."""
    value = (
        payload if isinstance(payload, bytes | None) else json.dumps(payload).encode()
    )
    return {
        "feed_id": feed_id,
        "msg_offset": offset,
        "sent_at": epoch_to_datetime(sent_s),
        "msg_value": value,
    }


def make_history_rows(points: Iterable[tuple], **common_fields: object) -> list[dict]:
    """Build weather history rows with sequential IDs from `(region, epoch seconds, temp)` tuples."""
    return [
        {
            "doc_id": doc_id,
            "region": region,
            "timestamp": format_epoch(dt),
            "temp": temp,
        }
        | common_fields
        for doc_id, (region, dt, temp) in enumerate(points)
    ]


def _create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    records = [
        dict(zip(arrow_schema.names, row)) if isinstance(row, tuple) else row
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
