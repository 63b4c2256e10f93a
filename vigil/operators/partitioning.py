"""Partitioning of readings: spreading skinny inputs and co-locating tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over more tasks before CPU-heavy work when few partitions hold its rows.

    A topic with few partitions, or an export in one file, reaches Spark as a
    few partitions; JSON decoding would then run in a few tasks. Below the
    target (the cluster's cores, at most the session's shuffle partitions) the
    rows are redistributed round-robin (deterministically, so a retried task
    sees the same rows); inputs with enough partitions pass through unchanged.
    Files are cut by bytes but read by row group, so most partitions of a large
    file can be empty. For files, the rows in each partition are therefore counted,
    and spread if the largest has over twice its share.
    """
    spark = df.sparkSession
    target = min_partitions or min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if df.rdd.getNumPartitions() >= target and not (df.inputFiles() and _uneven(df, target)):
        return df
    return df.repartition(target)


def _uneven(df: DataFrame, tasks: int) -> bool:
    """Whether one partition holds over twice the rows that each of ``tasks`` would have; no column's data is needed for that."""
    rows = df.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("largest"), F.sum("count").alias("all")).first()
    return (rows["largest"] or 0) * tasks > 2 * (rows["all"] or 0)


def by_tag(df: DataFrame, partitions: int | None = None, tag: str = "tagName") -> DataFrame:
    """Hash-partition rows by tag: all rows of a tag land in one partition.

    A hot tag makes its partition large; that is the price of co-location.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, tag)
