"""Capture the physical plans of a job's writes, checkpoints and final result."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import physical_plan

# Streaming queries inherit the Spark local properties of the thread that starts them.
_RUN_PROPERTY = "tests.run"


class RecordedRun(NamedTuple):
    rows: pa.Table
    plans: str


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[Callable[..., RecordedRun]]:
    """Yield a thread-safe function that runs `job(spark, ...)` and returns its rows and plans."""
    plans_by_run = defaultdict(list)
    df_class = type(spark.range(0))

    def with_plan_capture(method: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            plans_by_run[spark.sparkContext.getLocalProperty(_RUN_PROPERTY)].append(
                physical_plan(df)
            )
            return method(df)

        return wrapper

    def run_job(
        job: Callable[..., DataFrame], *args: object, **kwargs: object
    ) -> RecordedRun:
        run_id = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty(_RUN_PROPERTY, run_id)
        result_df = job(spark, *args, **kwargs)
        return RecordedRun(
            result_df.toArrow(),
            "\n".join([*plans_by_run[run_id], physical_plan(result_df)]),
        )

    write = property(with_plan_capture(df_class.write.fget))
    checkpoint = with_plan_capture(df_class.checkpoint)
    with patch.multiple(df_class, write=write, checkpoint=checkpoint):
        yield run_job
