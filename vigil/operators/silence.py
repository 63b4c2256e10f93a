"""Silences: times when a tag did not report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOUR_US = 3_600_000_000


def reports(decoded: DataFrame, longest_us: int) -> DataFrame:
    """The first and last arrival of each tag's readings in each span of ``longest_us``.

    No silence of over ``longest_us`` fits into a span, so these tell all silences.
    Messages without a reading count for the null tag.
    """
    span = F.floor(F.unix_micros("broker_ts") / longest_us).alias("span")
    return decoded.groupBy("tagName", span).agg(F.min("broker_ts").alias("first"), F.max("broker_ts").alias("last"))


def silences(reported: DataFrame, longest_us: int) -> DataFrame:
    """Each tag's silences of over ``longest_us``, from what :func:`reports` gives.

    ``silent_until`` is null for a silence that lasts: the tag's last report lies
    that long before the latest arrival of any message.
    """
    latest = reported.agg(F.max("last").alias("latest"))
    following = F.lead("first").over(Window.partitionBy("tagName").orderBy("span"))
    gaps = reported.where("tagName IS NOT NULL").select("tagName", F.col("last").alias("silent_from"), following.alias("silent_until"))
    # ``latest`` is one row.
    until = F.coalesce("silent_until", "latest")
    return gaps.join(F.broadcast(latest)).where(F.unix_micros(until) - F.unix_micros("silent_from") > longest_us).drop("latest")
