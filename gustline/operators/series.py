"""Build model input: temperature time series as `ds` and `y`, and their forecast requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline import schemas
from gustline.functions.numeric import finite_or_null, floor_div
from gustline.functions.strict_json import parse_json
from gustline.functions.times import format_epoch
from gustline.functions.wire import build_forecast_payload
from gustline.operators.observations import filter_valid_keys
from gustline.operators.ordered import Ordered, series_aggregate, running_aggregate
from gustline.operators.skew import group_limit, lookup_join

_REQUEST_SUFFIX = "]}"


def filter_by_region(observations: DataFrame, region: str) -> DataFrame:
    """Return the rows that match `region` exactly."""
    return observations.filter(F.col("region") == region)


def to_series(history: DataFrame, value_col: str = "temp") -> DataFrame:
    """Convert stored rows to `ds` and `y`, with a 1-based `seq` per region. Duplicates are kept."""
    points = filter_valid_keys(history).select(
        "region", "dt", "doc_id", finite_or_null(value_col).alias("y")
    )
    numbered = Ordered.by_range(points, ["region"], ["dt", "doc_id"]).numbered("seq")
    return numbered.select(
        "region", "doc_id", "seq", format_epoch("dt").alias("ds"), "y"
    )


def build_request_fragments(
    points: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Serialize each series of `dt`, `temp`, `lat` and `lon` into fragments of one JSON request.

    Concatenating a series' `fragment`s in `first_pos` order gives its request. Most series have one
    fragment; long ones are split across tasks. Coordinates come from the first point that has them.
    If no point does, the fragments are null.
    """
    has_position = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    numbered = Ordered.balanced(points, keys, order_by).running(
        seq=running_aggregate(F.sum, F.lit(1)),
        n_points=series_aggregate(F.sum, F.lit(1)),
        origin=series_aggregate(
            F.min, F.when(has_position, F.struct(F.struct(*order_by), "lat", "lon"))
        ),
    )
    chunk_id = floor_div(F.col("seq") - 1, group_limit(points.sparkSession))
    chunks = numbered.groupBy(*keys, "n_points", chunk_id).agg(
        (F.min("seq") - 1).alias("first_pos"),
        (F.max("seq") == F.col("n_points")).alias("is_last"),
        F.first("origin").alias("origin"),
        F.sort_array(F.collect_list(F.struct("seq", "dt", "temp"))).alias("points"),
    )
    data = F.transform(
        "points",
        lambda p: F.struct(format_epoch(p["dt"]).alias("ds"), p["temp"].alias("y")),
    )
    origin = F.col("origin")
    payload = F.when(
        origin.isNotNull(), build_forecast_payload(origin["lat"], origin["lon"], data)
    )
    fragments = chunks.withColumn("fragment", payload)
    text = F.col("fragment")
    prefix_trimmed = F.when(F.col("first_pos") == 0, text).otherwise(
        F.regexp_replace(text, r"^.*?\[", ",")
    )
    suffix_trimmed = F.when(F.col("is_last"), text).otherwise(
        F.left(text, F.length(text) - len(_REQUEST_SUFFIX))
    )
    fragments = fragments.withColumn("fragment", prefix_trimmed).withColumn(
        "fragment", suffix_trimmed
    )
    return fragments.select(*keys, "n_points", "first_pos", "is_last", "fragment")


def collect_series(
    points: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per series with `n_points` and the full `request` (null without coordinates)."""
    sorted_fragments = F.sort_array(F.collect_list(F.struct("first_pos", "fragment")))[
        "fragment"
    ]
    request = F.when(F.count("fragment") > 0, F.array_join(sorted_fragments, "")).alias(
        "request"
    )
    return (
        build_request_fragments(points, keys, order_by)
        .groupBy(*keys, "n_points")
        .agg(request)
    )


def unpack_requests(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse `build_request_fragments` output into the points the service would read, with `pos`."""
    text = F.col("fragment")
    is_first = F.col("first_pos") == 0
    prefix = F.concat(F.substring_index(text, "[", 1), F.lit("["))
    prefixes = fragments.filter(is_first & ~F.col("is_last")).select(
        *keys, prefix.alias("opening")
    )
    with_prefix = F.when(is_first, text).otherwise(
        F.concat("opening", F.substr(text, F.lit(2)))
    )
    payload = F.concat(
        with_prefix, F.when(F.col("is_last"), "").otherwise(_REQUEST_SUFFIX)
    )
    request = parse_json(payload, schemas.FORECAST_REQUEST)
    parsed = lookup_join(fragments, prefixes, keys).select(
        *keys, "first_pos", F.inline(F.array(request))
    )
    points = parsed.select("*", F.posexplode("data").alias("pos", "point"))
    pos = (F.col("first_pos") + F.col("pos")).cast("int")
    return points.select(*keys, pos.alias("pos"), "latitude", "longitude", "point.*")
