"""File sinks of the alarm service.

Every writer is idempotent per micro-batch: each batch writes its own
``batch_id=<n>`` folder of each output and overwrites it, so a replayed batch
replaces exactly what its first attempt wrote, and no verdict is lost or
repeated after a restart. Readers see all batches as one partitioned table.

* verdicts: JSON messages (one per line), as a result topic would carry them;
* alarm snapshots, in one of two layouts:

  - ``alarm_store`` (default): hash buckets of the tag, rows sorted by tag,
    so a batch writes a bounded number of files however many tags alarm, and
    reading one tag touches one bucket and skips row groups by tag range. Each
    folder tells the number of buckets, so that can change as the store grows. Its
    many small files can be merged (see ``merge_alarm_store``);
  - ``alarm_data``: one folder per tag (``tagName=<tag>``), each tag's
    snapshots a collection of their own, with one file per batch, so use it
    where the number of tags is moderate. ``alarm_data_writes`` tells which
    write of each batch counts;

* quarantine: rejected messages and readings with their reason;
* commits: the positions that a consumer group reached.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import schemas
from vigil.functions.codecs import decode_result, encode_result
from vigil.operators.joins import maybe_broadcast, measure, text_width
from vigil.sinks.locations import write_locations
from vigil.workspace import mounted_path

RESULTS = "results"
ALARM_DATA = "alarm_data"
ALARM_DATA_WRITES = "alarm_data_writes"
ALARM_STORE = "alarm_store"
MERGED = "alarm_store_merged"
MERGES = "alarm_store_merges"
QUARANTINE = "quarantine"
SETTLED = "settled"
COMMITS = "commits"

PER_TAG = "per_tag"
BUCKETED = "bucketed"
DEFAULT_BUCKETS = 64
# In the per-tag layout, a tag with more alarms than this in one batch is
# written by several tasks (several files in its folder).
ROWS_PER_TASK = 1_000_000

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("tagName", T.StringType()),
        T.StructField("dataTime", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)


def batch_path(root: str, output: str, batch_id: int | str) -> str:
    """The folder of one batch of one output; a replay overwrites exactly this folder."""
    return os.path.join(root, output, f"batch_id={batch_id}")


def write_verdicts(verdicts: DataFrame, root: str, batch_id: int) -> None:
    """Publish verdicts as keyless JSON messages (text lines) for one batch."""
    verdicts.select(encode_result().alias("value")).write.mode("overwrite").text(batch_path(root, RESULTS, batch_id))


def write_verdicts_kafka(verdicts: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish verdicts as keyless JSON messages to a Kafka topic (at least once)."""
    (
        verdicts.select(encode_result().alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def kafka_verdict_writer(bootstrap_servers: str, topic: str):
    """A verdict writer for the alarm service that publishes to a Kafka topic."""

    def write(verdicts: DataFrame, batch_id: int) -> None:
        write_verdicts_kafka(verdicts, bootstrap_servers, topic)

    return write


def tag_bucket(tag: Column, buckets: Column) -> Column:
    """The alarm store bucket of a tag."""
    return F.pmod(F.xxhash64(tag), buckets).cast("int")


def in_buckets(alarms: DataFrame, buckets: int) -> DataFrame:
    return alarms.withColumns({"buckets": F.lit(buckets), "tag_bucket": tag_bucket(F.col("tagName"), F.lit(buckets))})


def spread_hot_tags(df: DataFrame, partitions: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Hash-partition rows by tag, splitting only tags with more than ``rows_per_task`` rows.

    Rows are counted per tag (combined map-side); the heavy tags, at most
    ``rows / rows_per_task`` of them, are joined back after a size check and
    their rows spread over ``ceil(count / rows_per_task)`` salts.
    """
    heavy = (
        df.groupBy("tagName")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > rows_per_task)
        .select("tagName", F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_ways"))
    )
    side = maybe_broadcast(heavy, measure(heavy, text_width("tagName")))
    salted = df.join(side, "tagName", "left")
    salt = F.pmod(F.xxhash64(*df.columns), F.coalesce(F.col("_ways"), F.lit(1)))
    return salted.repartition(partitions, F.col("tagName"), salt).drop("_ways")


def write_alarm_snapshots(
    alarms: DataFrame,
    root: str,
    batch_id: int,
    layout: str = BUCKETED,
    buckets: int = DEFAULT_BUCKETS,
    rows_per_task: int = ROWS_PER_TASK,
) -> None:
    """Append one batch of alarm snapshots to the alarm store.

    Bucketed: a rebalance on the bucket lets adaptive execution split a hot
    tag's bucket across tasks and merge small ones; rows are sorted by tag.
    Per tag: a hash repartition on the tag over the session's shuffle
    partitions writes the tag folders in parallel, one file per tag, except
    that a tag with more than ``rows_per_task`` alarms is split over tasks.
    Tasks put their files into the tags' folders themselves, and an entry for
    the batch then names this write as the one that counts. So readers skip what
    an earlier attempt at the batch left there. On a mounted file system the
    tasks create the files with Arrow, as Hadoop starts several processes there
    for each file, which takes far longer than writing a tag's few rows.
    """
    out = alarms.select("tagName", "rule", "dataTime", "value")
    if layout == PER_TAG:
        spark = alarms.sparkSession
        write_id = uuid.uuid4().hex
        written = F.lit(write_id).alias("write_id")
        spread = spread_hot_tags(out, int(spark.conf.get("spark.sql.shuffle.partitions")), rows_per_task).select("*", written)
        folder = os.path.join(root, ALARM_DATA)
        mounted = mounted_path(spark, folder)
        if mounted:
            write_locations(spread.sortWithinPartitions("tagName"), mounted, write_id)
        else:
            # Files are moved by tasks, not by the driver.
            writer = spread.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            writer.partitionBy("tagName").parquet(folder)
        entry = spark.range(1, numPartitions=1).select(written)
        entry.write.mode("overwrite").parquet(batch_path(root, ALARM_DATA_WRITES, batch_id))
        return
    out = in_buckets(out, buckets).hint("rebalance", "tag_bucket").sortWithinPartitions("tag_bucket", "tagName")
    out.write.mode("overwrite").partitionBy("buckets", "tag_bucket").parquet(batch_path(root, ALARM_STORE, batch_id))


def write_quarantine(rejects: DataFrame, root: str, batch_id: int) -> None:
    out = rejects.select(*[F.col(f.name).cast(f.dataType) for f in QUARANTINE_SCHEMA.fields])
    out.write.mode("overwrite").parquet(batch_path(root, QUARANTINE, batch_id))


def write_settled(readings: DataFrame, root: str, batch_id: int) -> None:
    """Release readings from the quarantine, by position in the topic."""
    readings.select("msg_partition", "msg_offset").write.mode("overwrite").parquet(batch_path(root, SETTLED, batch_id))


def write_commits(positions: DataFrame, group_id: str, root: str, batch_id: int) -> None:
    """Add a group's ``positions`` (msg_partition, next_offset) to the commit log under ``root``."""
    commits = positions.select(F.lit(group_id).alias("group_id"), "msg_partition", "next_offset", F.current_timestamp().alias("committed_at"))
    commits.coalesce(1).write.mode("overwrite").parquet(batch_path(root, COMMITS, batch_id))


def _read(spark: SparkSession, schema: T.StructType, fmt: str, path: str) -> DataFrame:
    """Read a sink folder; a folder no batch has written yet reads as empty."""
    try:
        return spark.read.schema(schema).option("basePath", path).format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, columns: str, root: str, output: str) -> DataFrame:
    """All batches of a Parquet output with the given columns."""
    schema = T.StructType.fromDDL(columns)
    return _read(spark, schema, "parquet", os.path.join(root, output)).select(*schema.fieldNames())


def _of_batches(df: DataFrame, batches: list[int] | None) -> DataFrame:
    return df if batches is None else df.where(F.col("batch_id").isin(batches))


def read_verdict_messages(spark: SparkSession, root: str, batches: list[int] | None = None) -> DataFrame:
    """The published messages, of all batches or of those named."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("batch_id", T.LongType())])
    return _of_batches(_read(spark, schema, "text", os.path.join(root, RESULTS)), batches).select("value")


def read_verdicts(spark: SparkSession, root: str, batches: list[int] | None = None) -> DataFrame:
    parsed = read_verdict_messages(spark, root, batches).select(decode_result(F.col("value")).alias("r"))
    return parsed.select("r.tagName", "r.isAlarm", "r.dataTime")


PER_TAG_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("dataTime", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("write_id", T.StringType()),
        T.StructField("tagName", T.StringType()),
    ]
)

BUCKETED_SCHEMA = T.StructType(
    [
        T.StructField("tagName", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("dataTime", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("tag_bucket", T.IntegerType()),
    ]
)


MERGE_COLUMNS = "merge int, folder string, first_batch bigint, last_batch bigint"
MERGED_SCHEMA = T.StructType([f for f in BUCKETED_SCHEMA.fields if f.name != "batch_id"])


def _last_merge(spark: SparkSession, root: str) -> Row | None:
    """The latest merge of the bucketed store, which covers all batches from its first to its last."""
    return _read(spark, T.StructType.fromDDL(MERGE_COLUMNS), "parquet", os.path.join(root, MERGES)).orderBy(F.desc("merge")).first()


def _since(stored: DataFrame, merge: Row | None) -> DataFrame:
    return stored if merge is None else stored.where(~F.col("batch_id").between(merge["first_batch"], merge["last_batch"]))


def _bucketed_alarms(spark: SparkSession, root: str, upto: tuple[int, int] | None = None) -> DataFrame:
    """The latest merge and the batches stored since, all or those in the range ``upto``."""
    merge = _last_merge(spark, root)
    stored = _since(_read(spark, BUCKETED_SCHEMA, "parquet", os.path.join(root, ALARM_STORE)), merge)
    stored = (stored if upto is None else stored.where(F.col("batch_id").between(*upto))).drop("batch_id")
    if merge is None:
        return stored
    return stored.unionByName(_read(spark, MERGED_SCHEMA, "parquet", os.path.join(root, MERGED, merge["folder"])))


def _finished_batches(spark: SparkSession, root: str) -> list[int]:
    """The batches that the bucketed store has in full. Spark marks them with a file, so their own files stay closed."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(batch_path(root, ALARM_STORE, "*"), "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [int(mark.getPath().getParent().getName().removeprefix("batch_id=")) for mark in found or []]


def merge_alarm_store(spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge the bucketed store's files into one for each bucket, sorted by tag.

    Every snapshot stays as it was stored, repeats included, whatever the number of
    buckets was until now. Choose one that keeps a bucket small enough for one task. The merged files go
    to a folder of their own, and a one-row entry in the log of merges then makes
    readers use them in place of the batches they cover. A merge that breaks off
    before that changes nothing, and a covered batch that the service replays is
    not counted again. Batches stored later are read next to the merged files
    until the next merge.

    The service may go on writing; a batch that is not complete is left for the
    next merge. Run one merge at a time. The folders of covered batches and of
    earlier merges are no longer read by new queries and can be deleted. One
    number for each batch reaches the driver.
    """
    merge = _last_merge(spark, root)
    stored = _since(_read(spark, BUCKETED_SCHEMA, "parquet", os.path.join(root, ALARM_STORE)), merge)
    new = [b for b in _finished_batches(spark, root) if merge is None or not merge["first_batch"] <= b <= merge["last_batch"]]
    # One snapshot is enough to know that there is something to merge.
    if not new or stored.where(F.col("batch_id").between(min(new), max(new))).select("tag_bucket").first() is None:
        return
    ends = new if merge is None else [*new, merge["first_batch"], merge["last_batch"]]
    covered = min(ends), max(ends)
    folder = uuid.uuid4().hex
    alarms = in_buckets(_bucketed_alarms(spark, root, covered), buckets)
    alarms = alarms.repartitionById(buckets, "tag_bucket").sortWithinPartitions("tag_bucket", "tagName")
    alarms.write.partitionBy("buckets", "tag_bucket").parquet(os.path.join(root, MERGED, folder))
    entry = spark.createDataFrame([(merge["merge"] + 1 if merge else 1, folder, *covered)], MERGE_COLUMNS)
    entry.coalesce(1).write.mode("append").parquet(os.path.join(root, MERGES))


def _alarms_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """The alarms of the writes that count, one for each batch."""
    writes = read_batches(spark, "write_id string", root, ALARM_DATA_WRITES)
    stored = _read(spark, PER_TAG_SCHEMA, "parquet", os.path.join(root, ALARM_DATA))
    return stored.join(writes, "write_id", "left_semi")


def read_alarm_store(spark: SparkSession, root: str, layout: str = BUCKETED) -> DataFrame:
    """All alarm snapshots. In the per-tag layout the tag comes from the folder name.

    Explicit schemas keep tags such as ``0007`` as text.
    """
    if layout == PER_TAG:
        df = _alarms_per_tag(spark, root)
    else:
        df = _bucketed_alarms(spark, root)
    return df.select("tagName", "rule", "dataTime", "value")


def read_alarms_of_tag(spark: SparkSession, root: str, tag: str, layout: str = BUCKETED) -> DataFrame:
    """The alarm snapshots stored for exactly ``tag``; only its folder or bucket is read."""
    if layout == PER_TAG:
        df = _alarms_per_tag(spark, root)
    else:
        # Both columns come from folder names, so other buckets are never opened.
        df = _bucketed_alarms(spark, root).where(F.col("tag_bucket") == tag_bucket(F.lit(tag), F.col("buckets")))
    return df.where(F.col("tagName") == tag).select("tagName", "rule", "dataTime", "value")


def read_quarantine(spark: SparkSession, root: str, batches: list[int] | None = None) -> DataFrame:
    """What was rejected and has got no verdict since, of all batches or of those named."""
    schema = T.StructType(QUARANTINE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    rejected = _of_batches(_read(spark, schema, "parquet", os.path.join(root, QUARANTINE)), batches).drop("batch_id")
    position = QUARANTINE_SCHEMA.fields[1:3]
    settled = _read(spark, T.StructType(position), "parquet", os.path.join(root, SETTLED))
    return rejected.join(settled, [f.name for f in position], "left_anti").select(*QUARANTINE_SCHEMA.fieldNames())


def read_commits(spark: SparkSession, root: str) -> DataFrame:
    """The positions that runs at ``root`` added to the commit log."""
    return _read(spark, schemas.OFFSET_COMMITS, "parquet", os.path.join(root, COMMITS)).select(*schemas.OFFSET_COMMITS.fieldNames())
