"""Replication of the stores to external systems, such as a front-end database or search index."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mirror:
    """Writes new and changed rows through the Spark connector given by `format` and `options`.

    Interrupted batches are retried, so every row gets a deterministic id derived from its key.
    Configure the connector to upsert by that id to make the writes idempotent.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    id_column: str = "_id"

    def send(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Write `df`, using a hash of `key_columns` as each row's id."""
        with_id = df.withColumn(
            self.id_column, F.sha2(F.to_json(F.struct(*key_columns)), 256)
        )
        with_id.write.format(self.format).options(**self.options).mode("append").save()


@dataclass(frozen=True)
class Mirrors:
    """An optional mirror for each of the three stores."""

    weather: Mirror | None = None
    predictions: Mirror | None = None
    archive: Mirror | None = None
