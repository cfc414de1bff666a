"""A reader for job outputs of any table type."""

from pyspark.sql import DataFrame, SparkSession

from gustline.sources.changes import read_merged
from gustline.sources.files import Folder
from gustline.sources.stores import PredictionStore
from gustline.sources.tables import VersionedTable


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Detect the type of the table at `path` and read its current contents."""
    if not Folder(spark, path).exists("_versions"):
        return spark.read.parquet(path).drop("batch")
    table = VersionedTable(spark, path)
    if table.properties.get("kind") == PredictionStore.__name__:
        return PredictionStore(spark, path).read()
    return read_merged(table) if "fold" in table.properties else table.read()
