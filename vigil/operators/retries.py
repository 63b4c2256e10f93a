"""Messages of a retry topic and the readings they repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

POSITION = ("msg_partition", "msg_offset")


def originals_of(retries: DataFrame, originals: DataFrame, apart_us: int) -> DataFrame:
    """``retries``, each position once, with ``original_partition`` and ``original_offset`` of the reading it repeats, or nulls.

    Both hold decoded readings with position and ``broker_ts``. A retry repeats a
    reading with equal tag, time and value (null equals null, NaN equals NaN) that
    arrived at most ``apart_us`` before or after it; of several, the one that
    arrived first, then the one with the smallest position.

    Equal readings are put in order of arrival, each retry ``apart_us`` early; the
    next reading after it is then the one. So a reading that is repeated very often
    makes no pairs.
    """
    reading = ("tagName", "dataTime", "value")
    at = F.unix_micros("broker_ts")
    late = retries.dropDuplicates(POSITION).select(*reading, *POSITION, "broker_ts", (at - apart_us).alias("at"), F.lit(0).alias("kind"))
    own = originals.select(*reading, *POSITION, "broker_ts", at.alias("at"), F.lit(1).alias("kind"))
    order = Window.partitionBy(*reading).orderBy("at", "kind", *POSITION).rowsBetween(0, Window.unboundedFollowing)
    following = F.first(F.when(F.col("kind") == 1, F.struct("at", *POSITION)), ignorenulls=True).over(order)
    found = late.unionByName(own).withColumn("next", following).where("kind = 0")
    repeats = F.col("next.at") <= at + apart_us
    return found.select(
        *POSITION,
        "broker_ts",
        *reading,
        F.when(repeats, F.col("next.msg_partition")).alias("original_partition"),
        F.when(repeats, F.col("next.msg_offset")).alias("original_offset"),
    )
