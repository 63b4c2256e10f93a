"""Streaming jobs of the alarm service over a folder of Parquet tables.

The readings topic is read with the streaming file source from the
``reading_messages`` export (the Kafka source gives the same columns, see
:mod:`vigil.sources.topic`). Each job runs until it has caught up with what
is available, writing under a fresh folder in the shared checkpoint location,
and returns its outputs read back from there.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import ALARM_GROUP, GRID_FREQUENCY_TAG, TOPIC
from vigil.functions import codecs
from vigil.operators import positions as pos
from vigil.operators.partitioning import spread
from vigil.operators.rules import load_rules, upsert_rules
from vigil.plans.batch import commit_log
from vigil.sinks import files
from vigil.sources import tables as src
from vigil.sources.topic import file_stream
from vigil.streaming.board import read_board, start_board
from vigil.streaming.rejects import retry_rejects
from vigil.streaming.service import (
    AlarmService,
    CurrentRules,
    VersionedRules,
    checkpoint_dir,
    run_until_caught_up,
    start_positions_filter,
)
from vigil.workspace import is_complete, new_run_dir


def _messages_stream(
    spark: SparkSession, tables_dir: str, topic: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return file_stream(spark, src.table_path(tables_dir, "reading_messages"), topic, max_files_per_trigger)


def current_rules(spark: SparkSession, tables_dir: str) -> CurrentRules:
    path = src.table_path(tables_dir, "rule_store")
    return CurrentRules(lambda: src.read_rule_store(spark, path))


def run_service(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    topic: str = TOPIC,
    keyed: bool = False,
    rules=None,
    source_filter: Column | None = None,
    root: str | None = None,
    alarm_layout: str = files.BUCKETED,
    max_files_per_trigger: int | None = None,
    messages: DataFrame | None = None,
    trigger: dict | None = None,
    **options,
) -> str:
    """Run the alarm service over the topic until caught up; returns its output folder.

    ``messages`` is any stream with the columns of the topic export, such as
    ``kafka_stream``; without it the export in ``tables_dir`` is read, where
    ``max_files_per_trigger`` bounds each micro-batch if it is a folder of many
    files. With a ``trigger`` like ``{"processingTime": "10 seconds"}`` the service
    runs until it is stopped. ``options`` are those of ``AlarmService``.
    """
    root = root or new_run_dir(spark, name)
    service = AlarmService(rules or current_rules(spark, tables_dir), root, keyed=keyed, alarm_layout=alarm_layout, **options)
    stream = _messages_stream(spark, tables_dir, topic, max_files_per_trigger) if messages is None else messages
    if source_filter is not None:
        stream = stream.where(source_filter)
    run_until_caught_up(service.start(stream, checkpoint_dir(root), trigger))
    return root


def alarm_job(
    spark: SparkSession,
    tables_dir: str,
    topic: str = TOPIC,
    root: str | None = None,
    messages: DataFrame | None = None,
    trigger: dict | None = None,
    keyed: bool = False,
) -> DataFrame:
    """The alarm service: verdicts of every decodable, evaluable message.

    With the ``root`` of an earlier run, only new messages are evaluated; the
    verdicts of all runs are returned. ``messages`` and ``trigger`` are those of
    ``run_service``.
    """
    options = {"root": root, "messages": messages, "trigger": trigger, "keyed": keyed}
    return files.read_verdicts(spark, run_service(spark, tables_dir, "alarm_job", topic, **options))


def alarm_job_keyed(
    spark: SparkSession,
    tables_dir: str,
    topic: str = TOPIC,
    root: str | None = None,
    messages: DataFrame | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """The alarm service with readings and verdicts partitioned by tag."""
    return alarm_job(spark, tables_dir, topic, root, messages, trigger, keyed=True)


def write_results(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """The verdict messages the service published, read back as text."""
    return files.read_verdict_messages(spark, run_service(spark, tables_dir, "write_results", topic))


def write_alarms(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """The alarm store's documents after a run, one per true verdict."""
    return files.read_alarm_store(spark, run_service(spark, tables_dir, "write_alarms", topic))


def route_alarms_by_tag(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Every per-tag location of the alarm store, tag taken from the location name."""
    root = run_service(spark, tables_dir, "route_alarms_by_tag", topic, alarm_layout=files.PER_TAG)
    return files.read_alarm_store(spark, root, files.PER_TAG)


def alarms_for_tag(
    spark: SparkSession, tables_dir: str, tag: str = GRID_FREQUENCY_TAG, topic: str = TOPIC, root: str | None = None
) -> DataFrame:
    """The stored alarm snapshots of exactly one tag.

    They are read from the run at ``root``, without starting the service;
    without a ``root`` the service runs first.
    """
    return files.read_alarms_of_tag(spark, root or run_service(spark, tables_dir, "alarms_for_tag", topic), tag)


def split_outputs(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Per tag, the verdict rows and alarm snapshots written by one evaluation."""
    root = run_service(spark, tables_dir, "split_outputs", topic)
    verdicts = files.read_verdicts(spark, root).groupBy("tagName").agg(F.count(F.lit(1)).alias("results"))
    alarms = files.read_alarm_store(spark, root).groupBy("tagName").agg(F.count(F.lit(1)).alias("alarms"))
    return verdicts.join(alarms, "tagName", "left").select(
        "tagName", "results", F.coalesce("alarms", F.lit(0).cast("bigint")).alias("alarms")
    )


def refresh_rules(spark: SparkSession, tables_dir: str, topic: str = TOPIC, root: str | None = None) -> DataFrame:
    """The service with rule writes applied to messages that arrive after them."""
    store, changes = src.table_path(tables_dir, "rule_store"), src.table_path(tables_dir, "rule_changes")
    rules = VersionedRules(lambda: src.read_rule_store(spark, store), lambda: src.read_rule_changes(spark, changes))
    return files.read_verdicts(spark, run_service(spark, tables_dir, "refresh_rules", topic, rules=rules, root=root))


def deliver_alarms(spark: SparkSession, tables_dir: str, topic: str = TOPIC, writer=None, root: str | None = None) -> DataFrame:
    """The service with the caller's own alarm writer; returns the documents that the default writer received.

    ``writer(documents, batch_id)`` gets each batch's alarm documents with the
    ``database`` and ``collection`` they belong to: one collection per tag,
    named exactly like it. A batch repeated after a crash is delivered again
    under the same ``batch_id``. The default writer keeps the documents in files.
    """
    root = root or new_run_dir(spark, "deliver_alarms")

    def keep(documents: DataFrame, batch_id: int) -> None:
        documents.write.mode("overwrite").parquet(files.batch_path(root, DELIVERED, batch_id))

    def deliver(alarms: DataFrame, batch_id: int) -> None:
        address = F.lit(files.ALARM_DATA).alias("database"), F.col("tagName").alias("collection")
        (writer or keep)(alarms.select(*address, "*"), batch_id)

    run_service(spark, tables_dir, "deliver_alarms", topic, root=root, alarm_writer=deliver)
    schema = "database string, collection string, tagName string, rule string, dataTime bigint, value double"
    return files.read_batches(spark, schema, root, DELIVERED)


DELIVERED = "delivered"


def service_run(spark: SparkSession, tables_dir: str, topic: str = TOPIC, root: str | None = None) -> DataFrame:
    """Run the service on what is new since the last run at ``root``, and count what this run did.

    One row: ``messages`` handled, ``verdicts``, ``alarms`` and ``rejects``.
    """
    batches: list[int] = []
    root = run_service(spark, tables_dir, "service_run", topic, root=root, batches=batches)
    verdicts = files.read_verdicts(spark, root, batches).agg(F.count("*").alias("verdicts"), F.count_if("isAlarm").alias("alarms"))
    rejects = files.read_quarantine(spark, root, batches).agg(F.count("*").alias("rejects"))
    # Both sides are one row.
    return verdicts.join(rejects).select((F.col("verdicts") + F.col("rejects")).alias("messages"), "verdicts", "alarms", "rejects")


def reprocess_rejects(spark: SparkSession, tables_dir: str, topic: str = TOPIC, root: str | None = None) -> DataFrame:
    """Evaluate quarantined readings again after the log of rule writes was merged into the store.

    With the ``root`` of an earlier run its quarantine is taken, else the
    service runs first. Returns every reading tried again.
    """
    root = root or run_service(spark, tables_dir, "reprocess_rejects", topic)
    store = src.read_rule_store(spark, src.table_path(tables_dir, "rule_store"))
    changes = src.read_rule_changes(spark, src.table_path(tables_dir, "rule_changes"))
    retried = retry_rejects(spark, root, upsert_rules(load_rules(store), changes))
    return retried.select("tagName", "dataTime", "value", "old_reason", "isAlarm", "reason")


def current_tag_state(spark: SparkSession, tables_dir: str, topic: str = TOPIC, root: str | None = None) -> DataFrame:
    """The live board: each tag's newest reading and whether it is in alarm.

    With the ``root`` of an earlier run, that run's board is carried on.
    """
    root = root or new_run_dir(spark, "current_tag_state")
    run_until_caught_up(start_board(_messages_stream(spark, tables_dir, topic), root, checkpoint_dir(root)))
    return read_board(spark, root, load_rules(src.read_rule_store(spark, src.table_path(tables_dir, "rule_store"))))


START_POSITIONS = "start_positions"


def start_positions(
    spark: SparkSession, tables_dir: str, root: str, group_id: str, topic: str, progress_root: str | None = None
) -> dict[int, int]:
    """Per partition, where a resumed service starts reading.

    A committed partition starts at the group's position; a partition the
    group never committed starts at the latest record, i.e. after everything
    already in the topic. The positions are saved with the run, so a later
    restart from the run's checkpoint filters replayed batches identically.
    Positions that runs at ``progress_root`` committed count too. One row per
    topic partition reaches the driver.
    """
    path = os.path.join(root, START_POSITIONS)
    schema = T.StructType([T.StructField("msg_partition", T.IntegerType()), T.StructField("position", T.LongType())])
    if is_complete(spark, path):
        return {r["msg_partition"]: r["position"] for r in spark.read.schema(schema).json(path).collect()}
    commits = commit_log(spark, tables_dir, progress_root)
    ends = (
        src.read_messages(spark, src.table_path(tables_dir, "reading_messages"), topic)
        .groupBy("msg_partition")
        .agg((F.max("msg_offset") + 1).alias("latest"))
    )
    starts = ends.join(pos.group_positions(commits, group_id), "msg_partition", "full").select(
        "msg_partition", F.coalesce("position", "latest").alias("position")
    )
    starts.coalesce(1).write.mode("overwrite").json(path)
    return {r["msg_partition"]: r["position"] for r in spark.read.schema(schema).json(path).collect()}


def resume_stream(
    spark: SparkSession,
    tables_dir: str,
    group_id: str = ALARM_GROUP,
    topic: str = TOPIC,
    root: str | None = None,
    progress_root: str | None = None,
) -> DataFrame:
    """Restart the service from the consumer group's committed positions.

    Pass the ``root`` of an earlier run to restart from that run's own
    checkpoint instead; it then continues after its last written batch. With
    ``progress_root``, a new run goes on where ``commit_progress`` got there.
    """
    root = root or new_run_dir(spark, "resume_stream")
    starts = start_positions(spark, tables_dir, root, group_id, topic, progress_root)
    run_service(spark, tables_dir, "resume_stream", topic, source_filter=start_positions_filter(starts), root=root)
    return files.read_verdicts(spark, root)


def commit_progress(
    spark: SparkSession, tables_dir: str, group_id: str = ALARM_GROUP, topic: str = TOPIC, root: str | None = None
) -> DataFrame:
    """Run the service from the group's committed positions and record how far it got.

    Each batch adds its positions to the commit log under ``root`` after its
    outputs are written (see ``commit_log``). A partition that the group never
    committed starts at the latest message, which is committed as its position.
    Returns per partition the position before, the messages consumed and the
    position after. Positions, one per partition, pass through the driver.
    """
    root = root or new_run_dir(spark, "commit_progress")
    position = "msg_partition int, start_offset bigint"
    before = [tuple(r) for r in pos.group_positions(commit_log(spark, tables_dir, root), group_id).collect()]
    starts = start_positions(spark, tables_dir, root, group_id, topic)
    new = [(p, at) for p, at in starts.items() if p not in dict(before)]
    if new:
        files.write_commits(spark.createDataFrame(new, "msg_partition int, next_offset bigint"), group_id, root, -1)
    run_service(
        spark,
        tables_dir,
        "commit_progress",
        topic,
        source_filter=start_positions_filter(starts),
        root=root,
        group_id=group_id,
        read_commits=lambda: commit_log(spark, tables_dir, root),
    )
    after = pos.group_positions(commit_log(spark, tables_dir, root), group_id).withColumnRenamed("position", "next_offset")
    messages = src.read_messages(spark, src.table_path(tables_dir, "reading_messages"), topic)
    started = messages.select("msg_partition", "msg_offset").join(F.broadcast(spark.createDataFrame(before, position)), "msg_partition", "left")
    consumed = started.groupBy("msg_partition", "start_offset").agg(F.count_if(F.col("msg_offset") >= F.col("start_offset")).alias("consumed"))
    return consumed.join(after, "msg_partition", "left").select("msg_partition", "start_offset", "consumed", "next_offset")


# --- ingestion ----------------------------------------------------------------


def read_readings_stream(spark: SparkSession, tables_dir: str, topic: str = TOPIC, root: str | None = None) -> DataFrame:
    """Each message value of the topic as text, through an exactly-once file sink."""
    root = root or new_run_dir(spark, "read_readings_stream")
    out = os.path.join(root, "values")
    query = (
        _messages_stream(spark, tables_dir, topic)
        .select("value")
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint_dir(root))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.schema("value string").parquet(out)


LANDED = "readings"


def land_readings(spark: SparkSession, tables_dir: str, topic: str = TOPIC, root: str | None = None) -> DataFrame:
    """Ingest the topic into a typed reading table and a quarantine of undecodable messages."""
    root = root or new_run_dir(spark, "land_readings")

    def land(batch: DataFrame, batch_id: int) -> None:
        # Only undecodable messages keep their text. The batch is kept on local
        # disk: both outputs are large Parquet writes, whose row-group buffers
        # need the heap more than a cache would.
        decoded = codecs.decode_messages(spread(batch))
        decoded = decoded.withColumn("message", F.when(F.col("reason").isNotNull(), F.col("message")))
        decoded = decoded.persist(StorageLevel.DISK_ONLY)
        try:
            decoded.where(F.col("reason").isNull()).select(
                "msg_partition", "msg_offset", "broker_ts", "tagName", "dataTime", "value"
            ).write.mode("overwrite").parquet(files.batch_path(root, LANDED, batch_id))
            files.write_quarantine(
                decoded.where(F.col("reason").isNotNull()).select(
                    F.lit("decode").alias("stage"),
                    "msg_partition",
                    "msg_offset",
                    "message",
                    "tagName",
                    "dataTime",
                    "value",
                    "reason",
                ),
                root,
                batch_id,
            )
        finally:
            decoded.unpersist()

    query = (
        _messages_stream(spark, tables_dir, topic)
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint_dir(root))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    schema = (
        "msg_partition int, msg_offset bigint, broker_ts timestamp, tagName string, dataTime bigint, value double,"
        " batch_id bigint"
    )
    return spark.read.schema(schema).parquet(os.path.join(root, LANDED)).drop("batch_id")


def publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the reading history as keyless JSON messages to a topic folder; returns them read back."""
    out = os.path.join(new_run_dir(spark, "publish_readings"), "messages")
    readings = src.read_tag_readings(spark, src.table_path(tables_dir, "tag_readings"))
    readings.select(codecs.encode_reading().alias("value")).write.text(out)
    return spark.read.schema("value string").text(out)
