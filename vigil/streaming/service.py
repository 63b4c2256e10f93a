"""The alarm service as one Structured Streaming query.

Each micro-batch is decoded, joined to the rules as they stand for that batch,
and evaluated once; the evaluated batch is persisted and feeds three outputs,
so verdicts, alarm snapshots and rejects always agree on the rule version:

* every verdict as a keyless JSON message (result folder or Kafka topic);
* one alarm snapshot per true verdict in the per-tag alarm store;
* every rejected message or reading, with its reason, in the quarantine.

Rules are read afresh for every batch, so rule writes take effect without a
restart; within a batch the rule table is pinned by writing it next to the
outputs (``rules_used``), so a recomputation after an executor loss uses the
same version, and every batch's rules can be audited later. Each
batch writes a folder of its own in every output, so a replay after a crash
replaces its own earlier attempt, under the same rules: no verdict is lost,
repeated or revised in files.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.codecs import decode_messages
from vigil.operators.evaluate import compile_rules, evaluate, rule_set_of, tag_matches
from vigil.operators.joins import maybe_broadcast, measure, text_width
from vigil.operators.partitioning import by_tag, spread
from vigil.operators.positions import group_positions
from vigil.operators.rules import load_rules, rule_history
from vigil.sinks import files
from vigil.workspace import checkpointed, is_complete

DAY_SECONDS = 86_400
RULES_USED = "rules_used"


def pin_rules(rules: DataFrame, root: str | None, batch_id: int | None) -> DataFrame:
    """Fix the rule version a batch uses, cutting its lineage to the live store.

    The rules, already compiled so that the compiler runs once per batch, are
    written to ``rules_used/batch_id=<n>``, which also records what each batch
    applied. A replayed batch uses the rules of its first attempt, so verdicts
    that were already published are not revised. Without an output folder the
    rules are checkpointed to the shared folder.
    """
    if root is None or batch_id is None:
        return checkpointed(rules)
    path = os.path.join(root, RULES_USED, f"batch_id={batch_id}")
    if not is_complete(rules.sparkSession, path):
        rules.write.mode("overwrite").parquet(path)
    return rules.sparkSession.read.schema(rules.schema).parquet(path)


@dataclass
class CurrentRules:
    """The store's current rules, read by ``read_store`` for every batch."""

    read_store: Callable[[], DataFrame]

    def evaluate(self, readings: DataFrame, root: str | None = None, batch_id: int | None = None) -> DataFrame:
        compiled = pin_rules(compile_rules(load_rules(self.read_store())), root, batch_id)
        return evaluate(readings, rule_set_of(compiled), prior_reason="decode_reason")


@dataclass
class VersionedRules:
    """The rule in force at each message's arrival: the store's rules plus a log of writes.

    A message uses the tag's write with the greatest seq among those with
    ``changed_at <= broker_ts``, else the store's rule. A slim table of the
    writes' intervals, joined by tag and time bucket, tells which write it is, so
    a message is only compared with those of its tag that overlap its bucket,
    however often a hot tag's rule changed. The compiled rule is then joined
    once, by tag and seq.
    """

    read_store: Callable[[], DataFrame]
    read_changes: Callable[[], DataFrame]
    bucket_seconds: int = DAY_SECONDS
    max_buckets: int = 256

    def evaluate(self, readings: DataFrame, root: str | None = None, batch_id: int | None = None) -> DataFrame:
        extra = ("seq", "valid_from", "valid_to")
        versions = rule_history(load_rules(self.read_store()), self.read_changes())
        compiled = pin_rules(compile_rules(versions, extra), root, batch_id)
        # The batch's time span, as integer microseconds so nothing depends on a
        # time zone. Buckets are a day wide, wider when the batch spans more than
        # max_buckets days, so an interval is repeated at most max_buckets times.
        span = readings.agg(
            F.min(F.unix_micros("broker_ts")).alias("lo"), F.max(F.unix_micros("broker_ts")).alias("hi")
        ).first()
        lo, hi = int(span["lo"] or 0), int(span["hi"] or 0)
        width = max(self.bucket_seconds * 1_000_000, -(-(hi - lo + 1) // self.max_buckets))

        def bucket(micros: Column) -> Column:
            return F.floor(micros / F.lit(width).cast("decimal(20,0)")).cast("bigint")

        first, last = lo // width, hi // width
        written = (
            compiled.where(F.col("valid_from").isNotNull())
            .select(
                F.col("tagName").alias("_tag"),
                F.col("seq").alias("_seq"),
                F.col("valid_from").alias("_from"),
                F.col("valid_to").alias("_to"),
                F.greatest(bucket(F.unix_micros("valid_from")), F.lit(first)).alias("_first"),
                F.least(F.coalesce(bucket(F.unix_micros("valid_to")), F.lit(last)), F.lit(last)).alias("_last"),
            )
            .where("_first <= _last")
            .select("_tag", "_seq", "_from", "_to", F.explode(F.sequence("_first", "_last")).alias("_bucket"))
        )
        side = maybe_broadcast(written, measure(written, text_width("_tag")))
        arrival = F.col("broker_ts")
        in_force = (
            tag_matches(F.col("tagName"), F.col("_tag"))
            & (bucket(F.unix_micros(arrival)) == F.col("_bucket"))
            & (F.col("_from") <= arrival)
            & (F.col("_to").isNull() | (arrival < F.col("_to")))
        )
        # Without a write in force it is the store's rule, whose seq is 0.
        versioned = readings.join(side, in_force, "left").select(*readings.columns, F.coalesce("_seq", F.lit(0)).alias("_seq"))
        return evaluate(
            versioned,
            rule_set_of(compiled, extra=extra),
            prior_reason="decode_reason",
            condition=lambda r, s: r["_seq"] == s["_r_seq"],
        ).drop("_seq")


@dataclass
class AlarmService:
    """Decode, evaluate and publish every micro-batch of reading messages.

    ``keyed`` partitions readings by tag before evaluation and verdicts by tag
    before the result sink, so one tag's rows stay in one partition (a hot tag
    then makes one partition large). The default leaves readings where they
    are: evaluation needs no shuffle.
    """

    rules: CurrentRules | VersionedRules
    output_root: str
    keyed: bool = False
    partitions: int | None = None
    result_writer: Callable[[DataFrame, int], None] | None = None
    alarm_writer: Callable[[DataFrame, int], None] | None = None
    alarm_layout: str = files.BUCKETED
    #: Buckets of the alarm store in the bucketed layout.
    alarm_buckets: int = files.DEFAULT_BUCKETS
    #: The consumer group for which each batch, once its outputs are written, adds its positions to the commit log.
    group_id: str | None = None
    #: The whole commit log; without it, what runs at ``output_root`` added to it.
    read_commits: Callable[[], DataFrame] | None = None
    batches: list[int] = field(default_factory=list)

    def _partitions(self, df: DataFrame) -> int:
        return self.partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch if self.keyed else spread(batch)).withColumnRenamed("reason", "decode_reason")
        # Only undecodable messages are quarantined as text; decoded ones drop it early.
        decoded = decoded.withColumn("message", F.when(F.col("decode_reason").isNotNull(), F.col("message")))
        if self.keyed:
            # Messages without a tag need no common place and are spread by position.
            position = F.when(F.col("tagName").isNull(), F.struct("msg_partition", "msg_offset"))
            decoded = decoded.repartition(self._partitions(batch), "tagName", position)
        evaluated = self.rules.evaluate(decoded, self.output_root, batch_id).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            verdicts = evaluated.where(F.col("reason").isNull()).select("tagName", "isAlarm", "dataTime")
            if self.keyed:
                verdicts = by_tag(verdicts, self._partitions(batch))
            if self.result_writer is not None:
                self.result_writer(verdicts, batch_id)
            else:
                files.write_verdicts(verdicts, self.output_root, batch_id)
            alarms = evaluated.where(F.col("isAlarm")).select("tagName", "rule", "dataTime", "value")
            if self.alarm_writer is not None:
                self.alarm_writer(alarms, batch_id)
            else:
                files.write_alarm_snapshots(alarms, self.output_root, batch_id, self.alarm_layout, self.alarm_buckets)
            rejects = evaluated.where(F.col("reason").isNotNull()).select(
                F.when(F.col("tagName").isNull(), F.lit("decode")).otherwise(F.lit("evaluate"))
                .alias("stage"),
                "msg_partition",
                "msg_offset",
                "message",
                "tagName",
                "dataTime",
                "value",
                "reason",
            )
            files.write_quarantine(rejects, self.output_root, batch_id)
            if self.group_id is not None:
                self.commit(evaluated.groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("next_offset")), batch_id)
        finally:
            evaluated.unpersist()
        self.batches.append(batch_id)

    def commit(self, reached: DataFrame, batch_id: int) -> None:
        """Commit how far a batch got, but never a position below the group's own: old messages may arrive late.

        One row for each topic partition reaches the driver.
        """
        spark = reached.sparkSession
        log = self.read_commits() if self.read_commits else files.read_commits(spark, self.output_root)
        so_far = {r["msg_partition"]: r["position"] for r in group_positions(log, self.group_id).collect()}
        rows = [(r["msg_partition"], max(r["next_offset"], so_far.get(r["msg_partition"], 0))) for r in reached.collect()]
        positions = spark.createDataFrame(rows, "msg_partition int, next_offset bigint")
        files.write_commits(positions, self.group_id, self.output_root, batch_id)

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return (
            messages.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def checkpoint_dir(output_root: str) -> str:
    return os.path.join(output_root, "_checkpoint")


def start_positions_filter(positions: dict[int, int]) -> Column:
    """Keep records at or after each partition's start position.

    Partitions absent from ``positions`` did not exist when the job first
    started, so they are read from their beginning.
    """
    # Plain comparisons, which the scan can use to skip what was consumed before.
    keep = ~F.col("msg_partition").isin(sorted(positions)) if positions else F.lit(True)
    for partition, position in sorted(positions.items()):
        keep = keep | ((F.col("msg_partition") == partition) & (F.col("msg_offset") >= position))
    return keep
