import os
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from gustline.operators.skew import GROUP_LIMIT_SETTING
from gustline.schemas import INPUT_TABLES
from gustline.session import build_session
from tests.support.messy import generate_messy_tables, write_tables
from tests.support.tables import append_parquet_file

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a non-UTC time zone to catch time-zone-dependent results."""
    overrides = {
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with build_session("local[*]", overrides) as session:
        yield session


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Provide a session that forces large-table code paths: group splitting and shuffle joins."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "7")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(
    spark: SparkSession, messy: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    write_tables(data_dir, messy)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        append_parquet_file(data_dir, table, [])
    return str(data_dir)


class Dataset(NamedTuple):
    spark: SparkSession
    data_dir: str


@pytest.fixture(
    params=[("spark", "sample_dir"), ("as_if_large", "messy_dir")], ids=itemgetter(1)
)
def dataset(request: pytest.FixtureRequest) -> Dataset:
    """Provide plan arguments for the sample tables, then the messy tables with group splitting."""
    return Dataset(*map(request.getfixturevalue, request.param))
