"""Streaming jobs beside the alarm service: silent tags, hourly figures, retries, and messages landed once.

Each job runs until it has caught up with the topic's export and returns what is
then known. With the ``root`` of an earlier run it goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigil import RETRY_TOPIC, TOPIC, schemas
from vigil.functions.codecs import decode_messages
from vigil.operators import retries as retry_ops
from vigil.operators import rollup, silence
from vigil.operators.episodes import HOUR_MS
from vigil.operators.evaluate import compile_rule_set, evaluate
from vigil.operators.partitioning import spread
from vigil.operators.rules import load_rules
from vigil.sinks import files
from vigil.sources import tables as src
from vigil.sources.topic import file_stream
from vigil.streaming.partials import Partials
from vigil.streaming.service import checkpoint_dir, run_until_caught_up
from vigil.workspace import is_complete, new_run_dir, stored


def _follow(messages: DataFrame, root: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand every new micro-batch of ``messages`` to ``handle``, until none is left."""
    query = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir(root)).trigger(availableNow=True).start()
    run_until_caught_up(query)


def _stream(spark: SparkSession, tables_dir: str, topic: str | None) -> DataFrame:
    return file_stream(spark, src.table_path(tables_dir, "reading_messages"), topic)


# --- silent tags --------------------------------------------------------------


def tag_reports(root: str) -> Partials:
    """When tags reported, as kept by ``silent_tags`` under ``root``."""
    return Partials(root, "reports", {"tagName": "string", "span": "bigint"}, {"first": ("timestamp", "min"), "last": ("timestamp", "max")})


def current_silences(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """All silences so far, from what ``silent_tags`` keeps under ``root``; also while it runs."""
    return silence.silences(tag_reports(root).read(spark), hours * silence.HOUR_US)


def silent_tags(spark: SparkSession, tables_dir: str, topic: str = TOPIC, hours: int = 24, root: str | None = None) -> DataFrame:
    """Each time a tag did not report for over ``hours``; without an end while it lasts.

    What is kept of each tag is one row for each span of that length, so readings
    may arrive in any order. Keep ``hours`` the same for one ``root``.
    """
    root = root or new_run_dir(spark, "silent_tags")

    def add(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(spread(batch.select("broker_ts", "value")))
        tag_reports(root).add(silence.reports(decoded, hours * silence.HOUR_US), batch_id)

    _follow(_stream(spark, tables_dir, topic), root, add)
    return current_silences(spark, root, hours)


# --- hourly figures -----------------------------------------------------------

FINISHED = "finished_hours"


def hourly_partials(root: str) -> Partials:
    return Partials(root, "hourly", {"tagName": "string", "hour_start": "bigint"}, rollup.FIGURES)


def _deliver_finished(spark: SparkSession, root: str, batch_id: int, grace_ms: int) -> None:
    """Write the hours that a batch finished, and finished ones that it changed."""
    partials = hourly_partials(root)
    batch = spark.read.parquet(files.batch_path(root, partials.name, batch_id))
    clock = files.read_batches(spark, "clock bigint, batch_id bigint", root, f"{FINISHED}_clock").where(F.col("batch_id") < batch_id)
    before = clock.agg(F.max("clock")).first()[0] or 0
    now = max(before, batch.agg(F.unix_millis(F.max("arrived"))).first()[0] or 0)
    ended = lambda at: F.col("hour_start") + HOUR_MS + grace_ms <= at
    changed = batch.where(ended(before)).select("tagName", "hour_start")
    figures = partials.read(spark)
    finished = figures.where(ended(now) & ~ended(before)).unionByName(figures.where(ended(before)).join(changed, ["tagName", "hour_start"], "left_semi"))
    rollup.hours(finished).write.mode("overwrite").parquet(files.batch_path(root, FINISHED, batch_id))
    spark.range(1).select(F.lit(now).cast("bigint").alias("clock")).write.mode("overwrite").parquet(files.batch_path(root, f"{FINISHED}_clock", batch_id))


def hourly_tag_rollup(spark: SparkSession, tables_dir: str, topic: str = TOPIC, grace_ms: int = HOUR_MS, root: str | None = None) -> DataFrame:
    """Hourly figures of every tag; readings that arrived over ``grace_ms`` after their hour are only counted.

    After each batch, the hours that no reading can join in time any more are
    written to ``finished_hours`` under ``root``. Should messages arrive out of order
    and still change one, it is written again; the latest batch counts. Returns all
    hours, finished or not.
    """
    root = root or new_run_dir(spark, "hourly_tag_rollup")

    def add(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(spread(batch.select("broker_ts", "value")))
        hourly_partials(root).add(rollup.hourly_figures(decoded, grace_ms), batch_id)
        _deliver_finished(spark, root, batch_id, grace_ms)

    _follow(_stream(spark, tables_dir, topic), root, add)
    return rollup.hours(hourly_partials(root).read(spark))


# --- messages once ------------------------------------------------------------

RECORDS = "records"
RECORD_KEY = ["topic", "msg_partition", "msg_offset"]


def _records(spark: SparkSession, root: str) -> DataFrame:
    return files.read_batches(spark, f"{schemas.MESSAGES.toDDL()}, batch_id bigint", root, RECORDS)


def messages_once(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All topics' records, each position once, however often and in whatever order it was exported.

    New records are appended to a table under ``root``. Each batch is compared
    with the part of the table that holds offsets of its own range; files are
    ordered by position, so a batch of new messages reads next to nothing.
    """
    root = root or new_run_dir(spark, "messages_once")

    def land(batch: DataFrame, batch_id: int) -> None:
        # One row for each topic partition reaches the driver.
        ranges = batch.groupBy("topic", "msg_partition").agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi")).collect()
        known = F.lit(False)
        for r in ranges:
            known = known | ((F.col("topic") == r["topic"]) & (F.col("msg_partition") == r["msg_partition"]) & F.col("msg_offset").between(r["lo"], r["hi"]))
        landed = _records(spark, root).where(known & (F.col("batch_id") < batch_id)).select(*RECORD_KEY)
        new = batch.dropDuplicates(RECORD_KEY).join(landed, RECORD_KEY, "left_anti").select(*schemas.MESSAGES.fieldNames())
        new.repartitionByRange(*RECORD_KEY).sortWithinPartitions(*RECORD_KEY).write.mode("overwrite").parquet(files.batch_path(root, RECORDS, batch_id))

    _follow(_stream(spark, tables_dir, None), root, land)
    return _records(spark, root).drop("batch_id")


# --- retries ------------------------------------------------------------------

SEEN = "seen"
SEEN_SCHEMA = "topic string, msg_partition int, msg_offset bigint, broker_ts timestamp, tagName string, dataTime bigint, value double, batch_id bigint"
OUTCOMES = "outcomes"
OUTCOME_SCHEMA = "msg_partition int, msg_offset bigint, isAlarm boolean, reason string, batch_id bigint"


def retried_readings(
    spark: SparkSession, tables_dir: str, topic: str = TOPIC, retry_topic: str = RETRY_TOPIC, hours: int = 24, root: str | None = None
) -> DataFrame:
    """Each message of the retry topic with the reading it repeats; those that repeat none are evaluated.

    A retry may come up to ``hours`` before or after the reading. Once that time has
    passed on the topics, or no message is left, a retry without a reading is
    evaluated; its verdict and alarm snapshot are written under ``root`` like those
    of the alarm service. Should its reading still turn up, the retry is returned
    as its repetition.
    """
    root = root or new_run_dir(spark, "retried_readings")
    apart = hours * silence.HOUR_US
    rules = lambda: compile_rule_set(load_rules(src.read_rule_store(spark, src.table_path(tables_dir, "rule_store"))))

    def seen() -> DataFrame:
        return files.read_batches(spark, SEEN_SCHEMA, root, SEEN).where("tagName IS NOT NULL")

    def match() -> DataFrame:
        """All retries so far with the readings that they repeat, kept for every step that needs them."""
        retries, originals = seen().where(F.col("topic") == retry_topic), seen().where(F.col("topic") == topic)
        return stored(retry_ops.originals_of(retries, originals, apart), "retried_readings")

    def settle(batch_id: int, retries: DataFrame, until_us: int | None) -> None:
        """Evaluate retries that arrived by ``until_us``, repeat no reading and have no outcome yet.

        A call that broke off is finished by the next one with the same outcome.
        """
        path = files.batch_path(root, OUTCOMES, batch_id)
        if not is_complete(spark, path):
            known = files.read_batches(spark, OUTCOME_SCHEMA, root, OUTCOMES).where(F.col("batch_id") != batch_id)
            due = retries if until_us is None else retries.where(F.unix_micros("broker_ts") <= until_us)
            due = due.where("original_offset IS NULL").join(known, list(retry_ops.POSITION), "left_anti")
            evaluate(due, rules()).write.mode("overwrite").parquet(path)
        outcome = spark.read.schema(f"{OUTCOME_SCHEMA}, rule string, tagName string, dataTime bigint, value double").parquet(path)
        files.write_verdicts(outcome.where("reason IS NULL"), root, batch_id)
        files.write_alarm_snapshots(outcome.where("isAlarm"), root, batch_id)

    arrived = F.max(F.when(F.col("tagName").isNotNull(), F.unix_micros("broker_ts"))).alias("latest")
    latest, last = seen().agg(arrived, F.max("batch_id")).first()
    matched = None

    def add(batch: DataFrame, batch_id: int) -> None:
        nonlocal latest, last, matched
        decoded = decode_messages(spread(batch.drop("msg_key")))
        columns = [c.split()[0] for c in SEEN_SCHEMA.split(", ")[:-1]]
        # Messages without a reading are left out when this is read. Spark would test
        # for them here before it decodes the messages, and so decode each one twice.
        written = Observation()
        decoded.select(columns).observe(written, arrived).write.mode("overwrite").parquet(files.batch_path(root, SEEN, batch_id))
        newest = written.get["latest"]
        if newest is not None:
            latest, last = newest if latest is None else max(latest, newest), batch_id
        if latest is not None:
            matched = match()
            settle(batch_id, matched, latest - apart)

    _follow(_stream(spark, tables_dir, None).where(F.col("topic").isin(topic, retry_topic)), root, add)
    matched = match() if matched is None else matched
    # What is left at the end of a run gets a number of its own, which no batch has.
    settle(-1 - (last or 0), matched, None)
    outcomes = files.read_batches(spark, OUTCOME_SCHEMA, root, OUTCOMES).drop("batch_id").dropDuplicates(list(retry_ops.POSITION))
    alone = F.col("original_offset").isNull()
    return matched.join(outcomes, list(retry_ops.POSITION), "left").select(
        *retry_ops.POSITION,
        "tagName",
        "dataTime",
        "value",
        "original_partition",
        "original_offset",
        F.when(alone, F.col("isAlarm")).alias("isAlarm"),
        F.when(alone, F.col("reason")).alias("reason"),
    )
