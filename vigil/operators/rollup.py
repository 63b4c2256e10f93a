"""Hourly figures of tags, with readings that arrived too late counted apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.episodes import HOUR_MS

FIGURES = {
    "readings": ("bigint", "sum"),
    "usable": ("bigint", "sum"),
    "min_value": ("double", "min"),
    "max_value": ("double", "max"),
    "total": ("double", "sum"),
    "late_readings": ("bigint", "sum"),
    "arrived": ("timestamp", "max"),
}


def hourly_figures(decoded: DataFrame, grace_ms: int) -> DataFrame:
    """Mergeable figures of decoded messages by ``tagName`` and ``hour_start``.

    A reading is late if it arrived more than ``grace_ms`` after the end of its
    hour, whatever arrived before it. Messages without a reading or a time above 0
    only count for ``arrived``, under null keys.
    """
    timed = F.col("reason").isNull() & (F.col("dataTime") > 0)
    hour = F.when(timed, (F.floor(F.col("dataTime") / HOUR_MS) * HOUR_MS).cast("bigint"))
    rows = decoded.select(F.when(timed, F.col("tagName")).alias("tagName"), hour.alias("hour_start"), "value", "broker_ts")
    late = F.coalesce(F.unix_micros("broker_ts") > (F.col("hour_start") + HOUR_MS + grace_ms) * 1000, F.lit(False))
    usable = F.when(~late & (F.abs("value") < float("inf")), F.col("value"))
    return rows.groupBy("tagName", "hour_start").agg(
        F.count_if(~late).alias("readings"),
        F.count(usable).alias("usable"),
        F.min(usable).alias("min_value"),
        F.max(usable).alias("max_value"),
        F.sum(usable).alias("total"),
        F.count_if(late).alias("late_readings"),
        F.max("broker_ts").alias("arrived"),
    )


def hours(figures: DataFrame) -> DataFrame:
    """Merged figures as hours for charts."""
    mean = F.when(F.col("usable") > 0, F.col("total") / F.col("usable")).alias("mean_value")
    return figures.where("tagName IS NOT NULL").select(
        "tagName", "hour_start", "readings", "usable", "min_value", "max_value", mean, "late_readings"
    )
