"""Clock-driven polling cycles for feeds that have no cycles table.

Each feed fires once per interval at a hash-based offset, which spreads the load on the weather
service. A cycle's id is its interval index since the epoch, so a feed's ids have no gaps.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numeric import floor_div
from gustline.schemas import POLL_INTERVAL_S


def live_cycles(stations: DataFrame, interval_s: int = POLL_INTERVAL_S) -> DataFrame:
    """Stream polling cycles for every feed in `stations`, backfilling missed ones on restart."""
    ticks = (
        stations.sparkSession.readStream.format("rate")
        .option("rowsPerSecond", 1)
        .load()
    )
    return _ticks_to_cycles(
        ticks.select(F.unix_seconds("timestamp").alias("at")), stations, interval_s
    )


def cycles_between(
    stations: DataFrame,
    start: datetime,
    end: datetime,
    interval_s: int = POLL_INTERVAL_S,
) -> DataFrame:
    """Return the cycles `live_cycles` would emit from `start` (inclusive) to `end` (exclusive)."""
    ticks = stations.sparkSession.range(int(start.timestamp()), int(end.timestamp()))
    return _ticks_to_cycles(ticks.toDF("at"), stations, interval_s)


def _ticks_to_cycles(
    ticks: DataFrame, stations: DataFrame, interval_s: int
) -> DataFrame:
    interval = F.lit(interval_s)
    feeds = stations.select(
        "feed_id", F.pmod(F.xxhash64("feed_id"), interval).alias("phase")
    )
    scheduled = ticks.withColumn("phase", F.pmod("at", interval)).join(
        feeds.distinct(), "phase"
    )
    return scheduled.select(
        floor_div("at", interval_s).alias("cycle_id"),
        "feed_id",
        F.timestamp_seconds("at").alias("started_at"),
    )
