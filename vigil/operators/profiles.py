"""Profiles of tags' values from one stored summary per tag and day."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY_MS = 86_400_000
DAILY = "daily_values"
DAILY_SCHEMA = "tagName string, usable bigint, min_value double, max_value double, sketch binary, day_start bigint"
#: Size of a quantile sketch: percentiles are then off by about 0.3 % of the values in rank, and exact for up to so many.
SKETCH_SIZE = 1024


def add_days(readings: DataFrame, root: str) -> None:
    """Summarise the days that ``readings`` hold and store them under ``root``, in place of earlier summaries of these days.

    Pass all readings of a day together. Only finite values of named tags with a
    time above 0 count. A summary holds counts, extremes and a sketch of the
    value's distribution, built where the readings are.
    """
    usable = readings.where((F.col("tagName") != "") & (F.abs("value") < float("inf")) & (F.col("dataTime") > 0))
    day = (F.floor(F.col("dataTime") / DAY_MS) * DAY_MS).cast("bigint").alias("day_start")
    daily = usable.groupBy("tagName", day).agg(
        F.count("*").alias("usable"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    # Each day's summaries go to few files, and a day added again replaces its own folder only.
    daily = daily.hint("rebalance", "day_start")
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day_start").parquet(os.path.join(root, DAILY))


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries; none before the first day was added."""
    try:
        return spark.read.schema(DAILY_SCHEMA).parquet(os.path.join(root, DAILY))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], DAILY_SCHEMA)


def profile_by_day(daily: DataFrame, days: int = 7) -> DataFrame:
    """For each tag and day, its values of that day and the ``days`` - 1 before it, from summaries alone."""
    latest = Window.partitionBy("tagName").orderBy("day_start").rangeBetween(-(days - 1) * DAY_MS, 0)
    merged = daily.select(
        "tagName",
        "day_start",
        F.sum("usable").over(latest).alias("usable"),
        F.min("min_value").over(latest).alias("min_value"),
        F.max("max_value").over(latest).alias("max_value"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(latest).alias("sketch"),
    )
    at = lambda q, name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
    return merged.select("tagName", "day_start", "usable", "min_value", "max_value", at(0.01, "p01"), at(0.5, "p50"), at(0.99, "p99"))
