"""Batch jobs of the alarm service over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the service's tables
(``reading_messages``, ``tag_readings``, ``rule_store``, ``rule_changes``,
``offset_commits``) and returns a DataFrame. Jobs that are defined by what they
write (quarantines, store exports, backfills) write under a fresh folder in
the shared checkpoint location and return what they read back.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import ALARM_GROUP, TOPIC
from vigil.functions import codecs
from vigil.operators import episodes
from vigil.operators import evaluate as ev
from vigil.operators import positions as pos
from vigil.operators import rules as rule_ops
from vigil.operators.partitioning import by_tag, spread
from vigil.sinks import files
from vigil.sources import tables as src
from vigil.workspace import checkpointed, new_run_dir


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_rule_store(spark, src.table_path(tables_dir, "rule_store"))


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_rule_changes(spark, src.table_path(tables_dir, "rule_changes"))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_tag_readings(spark, src.table_path(tables_dir, "tag_readings"))


def _messages(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    return src.read_messages(spark, src.table_path(tables_dir, "reading_messages"), topic)


def commit_log(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The table of commits, extended by those of the service's runs at ``root``."""
    commits = src.read_offset_commits(spark, src.table_path(tables_dir, "offset_commits"))
    return commits.unionByName(files.read_commits(spark, root)) if root else commits


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_ops.load_rules(_store(spark, tables_dir))


def _rule_set(spark: SparkSession, tables_dir: str) -> ev.RuleSet:
    return ev.compile_rule_set(_rules(spark, tables_dir))


def _evaluated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.evaluate(_readings(spark, tables_dir), _rule_set(spark, tables_dir))


def _evaluated_messages(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Every topic message decoded and evaluated, as the alarm service does per batch."""
    decoded = codecs.decode_messages(spread(_messages(spark, tables_dir, topic))).withColumnRenamed(
        "reason", "decode_reason"
    )
    return ev.evaluate(decoded, _rule_set(spark, tables_dir), prior_reason="decode_reason")


# --- decoding and rules -------------------------------------------------------


def decode_readings(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Each message of the readings topic as a typed reading, or the reason it is not one."""
    messages = spread(_messages(spark, tables_dir, topic).select("msg_partition", "msg_offset", "value"))
    return codecs.decode_messages(messages).select(
        "msg_partition", "msg_offset", "tagName", "dataTime", "value", "reason"
    )


def load_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rule per tag from the store's ``rule:`` key space."""
    return _rules(spark, tables_dir)


def prepare_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored rule with its status: ok, invalid_rule or non_boolean_rule."""
    return rule_ops.prepare_rules(_rules(spark, tables_dir))


def rule_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store key of every tag seen in the readings."""
    tags = _readings(spark, tables_dir).select("tagName").where(F.col("tagName") != "").distinct()
    return tags.select("tagName", codecs.rule_key(F.col("tagName")).alias("key"))


# --- evaluation ---------------------------------------------------------------


def lookup_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its tag's current rule text, by exact tag."""
    return ev.lookup_rules(_readings(spark, tables_dir), _rules(spark, tables_dir))


def drop_unruled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the readings whose tag has a rule key in the store."""
    return ev.drop_unruled(_readings(spark, tables_dir), _rules(spark, tables_dir))


def range_alarm(spark: SparkSession, tables_dir: str, lo: float = 0.0, hi: float = 10.0) -> DataFrame:
    """The band rule ``hi>x&&x>lo`` applied to every reading."""
    return ev.range_alarm(_readings(spark, tables_dir), lo, hi)


def evaluate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its rule, verdict and the reason when it has none."""
    return _evaluated(spark, tables_dir).select("tagName", "dataTime", "value", "rule", "isAlarm", "reason")


def project_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict record of every evaluated reading, true or false."""
    return ev.results(_evaluated(spark, tables_dir))


def filter_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings whose rule fired, repeats kept."""
    return _evaluated(spark, tables_dir).where(F.col("isAlarm")).select("tagName", "dataTime", "value")


def alarm_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One snapshot per firing reading with the rule text in force."""
    return ev.alarms(_evaluated(spark, tables_dir))


def alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's successive alarms as episodes with start, end and return to normal."""
    return episodes.alarm_episodes(ev.results(_evaluated(spark, tables_dir)))


def encode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict records as JSON message text."""
    return ev.results(_evaluated(spark, tables_dir)).select(codecs.encode_result().alias("value"))


def encode_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm snapshots as JSON documents."""
    return ev.alarms(_evaluated(spark, tables_dir)).select(codecs.encode_alarm().alias("value"))


def skip_failed_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings without a verdict, with the reason, written to a quarantine table and read back."""
    out = os.path.join(new_run_dir(spark, "skip_failed_evaluations"), "quarantine")
    ev.rejected(_evaluated(spark, tables_dir)).write.parquet(out)
    return spark.read.schema("tagName string, dataTime bigint, value double, reason string").parquet(out)


def skip_malformed(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Undecodable messages with position, original text and reason, via a quarantine table."""
    out = os.path.join(new_run_dir(spark, "skip_malformed"), "quarantine")
    messages = _messages(spark, tables_dir, topic).select("msg_partition", "msg_offset", "value")
    decoded = codecs.decode_messages(spread(messages))
    decoded.where(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", F.col("message").alias("value"), "reason"
    ).write.parquet(out)
    return spark.read.schema("msg_partition int, msg_offset bigint, value string, reason string").parquet(out)


def partition_by_tag(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Decoded readings hash-partitioned by tag: each tag's rows in one partition."""
    decoded = codecs.decode_messages(spread(_messages(spark, tables_dir).select("value")))
    readings = decoded.where(F.col("reason").isNull()).select("tagName", "dataTime", "value")
    return by_tag(readings, partitions)


VERDICTS = "verdicts"
REJECTED = "rejected"


def alarm_backfill(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Re-evaluate the whole reading history against the current rules.

    Writes three tables under ``root``: the verdict of every evaluated reading
    (``verdicts``), readings without one and the reason (``rejected``), and the
    alarm store, whose content is returned. The history is evaluated once for all
    three. Another call with the same ``root`` replaces them.
    """
    root = root or new_run_dir(spark, "alarm_backfill")
    evaluated = _evaluated(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        ev.results(evaluated).write.mode("overwrite").parquet(os.path.join(root, VERDICTS))
        ev.rejected(evaluated).write.mode("overwrite").parquet(os.path.join(root, REJECTED))
        files.write_alarm_snapshots(ev.alarms(evaluated), root, 0)
    finally:
        evaluated.unpersist()
    return files.read_alarm_store(spark, root)


# --- rule store maintenance ---------------------------------------------------


def upsert_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's rules merged with the log of rule writes, written back and read."""
    out = os.path.join(new_run_dir(spark, "upsert_rules"), "rules")
    rule_ops.upsert_rules(_rules(spark, tables_dir), _changes(spark, tables_dir)).write.parquet(out)
    return spark.read.schema("tagName string, rule string, seq bigint").parquet(out)


def export_rule_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full key-value content of the store after the rule writes, written and read back."""
    out = os.path.join(new_run_dir(spark, "export_rule_store"), "rule_store")
    rule_ops.export_rule_store(_store(spark, tables_dir), _changes(spark, tables_dir)).write.parquet(out)
    return spark.read.schema("key string, value string").parquet(out)


def rule_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every tag's rule with its interval in force."""
    return rule_ops.rule_history(_rules(spark, tables_dir), _changes(spark, tables_dir)).select(
        "tagName", "seq", "rule", "valid_from", "valid_to"
    )


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each changed rule: readings, and alarms under the old and the new rule.

    Old and new rules form one rule table keyed by (tag, variant); readings of
    changed tags are evaluated against both in one join, then counted per tag
    with a map-side-combined aggregation.
    """
    old = _rules(spark, tables_dir)
    new = rule_ops.upsert_rules(old, _changes(spark, tables_dir))
    changed = (
        new.select("tagName", F.col("rule").alias("new_rule"))
        .join(old.select("tagName", F.col("rule").alias("old_rule")), "tagName", "left")
        .where(~F.col("old_rule").eqNullSafe(F.col("new_rule")))
    )
    changed = checkpointed(changed)
    variants = changed.select("tagName", F.lit("old").alias("variant"), F.col("old_rule").alias("rule")).unionByName(
        changed.select("tagName", F.lit("new").alias("variant"), F.col("new_rule").alias("rule"))
    )
    rule_set = ev.compile_rule_set(variants, extra=("variant",))
    changed_tags = changed.select("tagName", F.lit(None).cast("string").alias("rule"))
    readings = ev.drop_unruled(_readings(spark, tables_dir), changed_tags)
    evaluated = ev.evaluate(readings, rule_set)
    counts = evaluated.groupBy("tagName").agg(
        (F.count(F.lit(1)) / 2).cast("bigint").alias("readings"),
        F.count(F.when((F.col("variant") == "old") & F.col("isAlarm"), 1)).alias("old_alarms"),
        F.count(F.when((F.col("variant") == "new") & F.col("isAlarm"), 1)).alias("new_alarms"),
    )
    zero = F.lit(0).cast("bigint")
    return changed.join(counts, "tagName", "left").select(
        "tagName",
        "old_rule",
        "new_rule",
        F.coalesce("readings", zero).alias("readings"),
        F.coalesce("old_alarms", zero).alias("old_alarms"),
        F.coalesce("new_alarms", zero).alias("new_alarms"),
    )


# --- reports ------------------------------------------------------------------


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag in the readings or the store: reading count and rule status."""
    counts = (
        _readings(spark, tables_dir)
        .where(F.col("tagName").isNotNull() & (F.col("tagName") != ""))
        .groupBy("tagName")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    statuses = rule_ops.prepare_rules(_rules(spark, tables_dir)).select("tagName", "status")
    return counts.join(statuses, "tagName", "full").select(
        "tagName",
        F.coalesce("readings", F.lit(0).cast("bigint")).alias("readings"),
        F.coalesce("status", F.lit(ev.NO_RULE)).alias("status"),
    )


def tag_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each tag's values are distributed, for choosing the bounds of its rule.

    ``usable`` counts finite values, which alone enter the other columns.
    Percentiles are values of the tag, off by at most 0.1 % of its values in rank.
    """
    value = F.when(F.abs("value") < float("inf"), F.col("value"))
    percentiles = F.percentile_approx(value, [0.01, 0.5, 0.99], 1000)
    profile = (
        _readings(spark, tables_dir)
        .where(F.col("tagName") != "")
        .groupBy("tagName")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(value).alias("usable"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            percentiles.alias("p"),
        )
    )
    return profile.select("*", *[F.col("p")[i].alias(name) for i, name in enumerate(("p01", "p50", "p99"))]).drop("p")


def reject_report(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """What the service set aside, by reason, with the number of distinct tags involved."""
    rejected = _evaluated_messages(spark, tables_dir, topic).where(F.col("reason").isNotNull())
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("tagName").alias("tags"),
    )


def tag_output_counts(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Per decoded tag: readings, verdicts, alarms and evaluation rejects."""
    evaluated = _evaluated_messages(spark, tables_dir, topic).where(F.col("tagName").isNotNull())
    return evaluated.groupBy("tagName").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("verdicts"),
        F.count(F.when(F.col("isAlarm"), 1)).alias("alarms"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )


def committed_positions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current position of every consumer group on every partition, with what runs at ``root`` committed."""
    return pos.committed_positions(commit_log(spark, tables_dir, root))


def consumer_lag(
    spark: SparkSession, tables_dir: str, group_id: str = ALARM_GROUP, topic: str = TOPIC, root: str | None = None
) -> DataFrame:
    """How far the alarm service's consumer group is behind, per partition, after its runs at ``root``."""
    return pos.consumer_lag(_messages(spark, tables_dir, topic), commit_log(spark, tables_dir, root), group_id)
