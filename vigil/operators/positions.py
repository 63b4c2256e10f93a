"""Consumer-group positions on the readings topic, from the commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.joins import maybe_broadcast, measure


def committed_positions(commits: DataFrame) -> DataFrame:
    """Current position of every group on every partition.

    The commit with the latest ``committed_at`` wins, ties going to the larger
    ``next_offset``; a later rewind wins like any other commit. ``commits``
    counts distinct commit rows. Both aggregates combine map-side.
    """
    distinct = commits.select("group_id", "msg_partition", "next_offset", "committed_at").dropDuplicates()
    return distinct.groupBy("group_id", "msg_partition").agg(
        F.max(F.struct("committed_at", "next_offset")).alias("last"),
        F.count(F.lit(1)).alias("commits"),
    ).select(
        "group_id",
        "msg_partition",
        F.col("last.next_offset").alias("next_offset"),
        F.col("last.committed_at").alias("committed_at"),
        "commits",
    )


def group_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """``(msg_partition, position)`` of one consumer group."""
    return (
        committed_positions(commits.where(F.col("group_id") == group_id))
        .select("msg_partition", F.col("next_offset").alias("position"))
    )


def consumer_lag(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Per topic partition: the group's position, pending records and oldest pending arrival.

    Positions are one row per partition; they are measured and broadcast.
    The messages are aggregated map-side per partition.
    """
    positions = group_positions(commits, group_id)
    side = maybe_broadcast(positions, measure(positions, F.lit(48)))
    joined = messages.select("msg_partition", "msg_offset", "broker_ts").join(side, "msg_partition", "left")
    pending = F.col("msg_offset") >= F.col("position")
    return joined.groupBy("msg_partition").agg(
        F.max("position").alias("position"),
        F.when(F.max("position").isNotNull(), F.count(F.when(pending, F.lit(1)))).alias("pending"),
        F.min(F.when(pending, F.col("broker_ts"))).alias("oldest_pending"),
    )
