"""Alarm floods: times when unusually many tags are in alarm together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.operators.episodes import HOUR_MS
from vigil.workspace import stored


def running_total(rows: DataFrame, value: str, at: str, name: str, span_ms: int = HOUR_MS) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows up to each one's ``at``, which no two rows share.

    Sums run within spans of time. Only the totals of the spans, one row each, are
    put in order together.
    """
    spans = rows.withColumn("_span", F.floor(F.col(at) / span_ms))
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    totals = spans.groupBy("_span").agg(F.sum(value).alias("_total"))
    before = totals.select("_span", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_span").orderBy(at))
    return spans.withColumn(name, within).join(before, "_span").withColumn(name, F.col(name) + F.col("_before")).drop("_span", "_before")


def alarm_floods(episodes: DataFrame, tags: int, percent: float, span_ms: int = HOUR_MS) -> DataFrame:
    """One row per longest span of time in which at least ``percent`` of ``tags`` tags are in alarm at every instant.

    ``episodes`` are those of :func:`vigil.operators.episodes.alarm_episodes`; a
    tag is in alarm from ``started_at`` up to but not including ``cleared_at``, or
    for good if that is null. Returns ``started_at``, ``ended_at`` (the first
    instant after the flood, null if it never ends), ``peak_tags`` (most tags in
    alarm at one instant) and ``tags`` (all that were in alarm during it).

    The sweep over starts and ends of episodes runs within spans of ``span_ms``.
    """
    turn = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    turns = episodes.select("tagName", F.explode(F.array(turn("started_at", 1), turn("cleared_at", -1))).alias("t"))
    turns = stored(turns.select("tagName", "t.*").where("at IS NOT NULL"), "turns")
    instants = running_total(turns.groupBy("at").agg(F.sum("change").alias("change")), "change", "at", "active", span_ms)
    many = lambda active: 100 * active >= percent * tags
    instants = instants.withColumn("starts", (many(F.col("active")) & ~many(F.col("active") - F.col("change"))).cast("int"))
    instants = running_total(stored(instants, "instants"), "starts", "at", "flood", span_ms)
    flooded = stored(instants.where(many(F.col("active")) | many(F.col("active") - F.col("change"))), "flooded")

    during = many(F.col("active"))
    floods = flooded.groupBy("flood").agg(
        F.min(F.when(during, F.col("at"))).alias("started_at"),
        F.max(F.when(~during, F.col("at"))).alias("ended_at"),
        F.max(F.when(during, F.col("active"))).alias("peak_tags"),
        F.max(F.when(F.col("starts") == 1, F.col("active"))).alias("at_start"),
    )
    # Tags that join later: their first turn after the flood's start is the start of an episode.
    later = flooded.where(during & (F.col("starts") == 0)).select("at", "flood")
    joined = turns.join(later, "at").groupBy("flood", "tagName").agg(F.min_by("change", "at").alias("first"))
    joined = joined.groupBy("flood").agg(F.count_if(F.col("first") == 1).alias("joined"))
    return floods.join(joined, "flood", "left").select(
        "started_at", "ended_at", "peak_tags", (F.col("at_start") + F.coalesce("joined", F.lit(0))).alias("tags")
    )
