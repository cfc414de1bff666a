"""Helpers for adding computed columns to document DataFrames with arbitrary extra columns."""

from collections.abc import Callable, Iterator
from itertools import count, pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ids may not be unique, so documents use a composite key of id and text hash.
DOC_KEY = ("doc_id", "text_hash")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2**20

T = TypeVar("T")


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and `text`."""
    return docs.select("doc_id", text_hash(), "text")


def sanitize_text() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def find_unused_prefix(docs: DataFrame) -> str:
    """Return a prefix for temporary columns that no column of `docs` starts with."""
    prefixes = (f"_{index}_" for index in count())
    return next(
        p for p in prefixes if not any(name.startswith(p) for name in docs.columns)
    )


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, overwriting any with the same names."""
    temp_col = find_unused_prefix(docs) + "values"
    # Use a generator because Spark would inline a plain projection into downstream filters.
    exploded = docs.withColumn(temp_col, F.explode(F.array(struct_expr)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_on_doc_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `docs` to `lookup_df`, which must have one row per `DOC_KEY`. The join is null-safe.

    Within a query plan, all such joins on the same `docs` reuse a single shuffle of the texts.
    """
    prefix = find_unused_prefix(docs) + "joined_"
    right_df = lookup_df.toDF(*(prefix + name for name in lookup_df.columns))
    left_hash_col = prefix + "own_hash"
    # Nulls compare equal inside arrays, and Spark infers no filter that would prevent shuffle reuse.
    join_conditions = [
        F.col(left_hash_col) == F.col(prefix + "text_hash"),
        F.array("doc_id") == F.array(prefix + "doc_id"),
    ]
    joined = docs.withColumn(left_hash_col, text_hash()).join(
        right_df, join_conditions, how
    )
    new_cols = {
        name: F.col(prefix + name) for name in lookup_df.columns if name not in DOC_KEY
    }
    return joined.withColumns(new_cols).drop(left_hash_col, *right_df.columns)


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length.

    `func` is called on slices holding about a million bytes or list elements of the first
    argument, which keeps its intermediate arrays small regardless of Spark's batch size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            args = batch.flatten()
            for start, end in iter_slice_bounds(args[0]):
                yield func(*(arg[start:end] for arg in args))

    udf = F.arrow_udf(apply, return_type)
    return lambda *columns: udf(F.struct(*columns))


def iter_slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Split an array of texts or lists into row ranges of roughly equal, bounded size."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cumulative_sizes // _SLICE_BYTES, prepend=-1))
    return pairwise([*starts.tolist(), len(values)])


class WorkerCachedModel(Generic[T]):
    """A bounded-size broadcast model, deserialized once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def get(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]
