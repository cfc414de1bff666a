"""Test every plan for SQL equivalence on sample and messy tables, empty input, and a scalable physical plan."""

import re
from collections import defaultdict
from concurrent.futures import Future

import pytest
from pyspark.sql import SparkSession

from gustline.operators.ordered import BLOCK
from gustline.plans.catalog import PLANS
from gustline.plans.sql import load_equivalent_sql
from tests.support.comparison import assert_matches_sql
from tests.support.parallel import run_selected
from tests.support.plans import recorded_plans
from tests.support.services import counting_service

SQL = load_equivalent_sql()
OPTIONS = defaultdict(
    dict, forecast_with_external_service={"client": counting_service()}
)


def _run_futures(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    with recorded_plans(spark) as run:
        return run_selected(
            request, lambda name: run(PLANS[name], data_dir, **OPTIONS[name])
        )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return _run_futures(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_messy(request, as_if_large, messy_dir):
    return _run_futures(request, as_if_large, messy_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return _run_futures(request, spark, empty_dir)


def test_every_sql_statement_has_matching_plan():
    assert set(SQL) <= set(PLANS)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_tables(name, on_sample, sample_dir):
    rows = on_sample[name].result().rows
    assert rows.num_rows > 0
    assert_matches_sql(rows, SQL[name], sample_dir)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_messy_tables_with_groups_split(name, on_messy, messy_dir):
    rows = on_messy[name].result().rows
    assert rows.num_rows > 0
    assert_matches_sql(rows, SQL[name], messy_dir)


@pytest.mark.parametrize("name", PLANS)
def test_physical_plan_is_scalable(name, on_messy):
    """Reject cross joins and row-at-a-time Python UDFs; allow global windows only over per-block totals."""
    plan = on_messy[name].result().plans
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    global_windows = re.findall(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition.*\n(.*)", plan
    )
    assert all(f"HashAggregate(keys=[{BLOCK}#" in source for source in global_windows)


@pytest.mark.parametrize(
    "name", ["compact_weather_store", "stream_sliding_temperature"]
)
def test_physical_plans_are_recorded_for_writes_and_streaming_queries(name, on_messy):
    assert "Aggregate" in on_messy[name].result().plans


@pytest.mark.parametrize("name", PLANS)
def test_empty_tables_produce_no_rows(name, on_empty):
    assert on_empty[name].result().rows.num_rows == 0
