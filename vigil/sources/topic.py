"""The readings topic as a stream.

Two transports deliver the same columns (``topic``, ``msg_partition``,
``msg_offset``, ``broker_ts``, ``msg_key``, ``value``):

* files: Parquet exports of the topic, read with the streaming file source;
  new files in the folder are picked up as they arrive;
* Kafka: the ``kafka`` source, subscribed to one topic, with record value and
  key cast to text. (The Kafka connector package must be on the classpath.)

Either way the stream's position lives in the query's checkpoint.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import schemas
from vigil.operators.positions import group_positions

#: Bytes of files in one micro-batch, unless the caller bounds it otherwise.
MAX_BATCH_BYTES = 64 * 1024**3


def file_stream(spark: SparkSession, path: str, topic: str | None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the records of ``topic``, or of all topics, from Parquet files.

    ``path`` is a folder of exports or a single export file; for a file, its
    folder is watched for that file name only. A micro-batch takes files of up
    to ``MAX_BATCH_BYTES``, or ``max_files_per_trigger`` of them. Files are read
    however old they are, such as restored exports; the stream remembers every
    file it has read.
    """
    reader = spark.readStream.schema(schemas.MESSAGES).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    files = spark.read.schema(schemas.MESSAGES).parquet(path).inputFiles()
    if [os.path.basename(f) for f in files] == [os.path.basename(path)]:
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    records = reader.parquet(path)
    return records if topic is None else records.where(F.col("topic") == topic)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` on Kafka and expose records in the export's columns."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_starting_offsets(topic: str, positions: dict[int, int | None]) -> str:
    """``startingOffsets`` JSON that resumes a consumer group on Kafka.

    A partition with a committed position starts there; one the group never
    committed (``None``) starts at the latest record (-1).
    """
    offsets = {str(p): (-1 if o is None else int(o)) for p, o in sorted(positions.items())}
    return json.dumps({topic: offsets})


def resumed_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    commits: DataFrame,
    group_id: str,
    partitions: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from where a consumer group stopped, by the log of ``commits``.

    Kafka wants a start for each of the topic's ``partitions``. This counts for a
    query's first start only; later ones go on from the query's checkpoint.
    """
    reached = {r["msg_partition"]: r["position"] for r in group_positions(commits, group_id).collect()}
    starts = {p: reached.get(p) for p in range(partitions)}
    return kafka_stream(spark, bootstrap_servers, topic, kafka_starting_offsets(topic, starts), options)
