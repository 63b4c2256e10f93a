"""Round trips and partitioning laws over the test tables."""

import math

from pyspark.sql import functions as F

from tests.helpers import multiset
from vigil.functions import codecs
from vigil.plans import batch, streams
from vigil.sources import tables as src


def test_published_readings_decode_back(spark, sf001):
    published = streams.publish_readings(spark, sf001)
    decoded = codecs.decode_messages(published).collect()
    readings = src.read_tag_readings(spark, src.table_path(sf001, "tag_readings")).collect()
    assert len(decoded) == len(readings)
    named = [r for r in readings if r.tagName not in (None, "")]
    got = multiset((r.tagName, r.dataTime, r.value) for r in decoded if r.reason is None)
    assert got == multiset((r.tagName, r.dataTime, r.value) for r in named)
    assert sum(1 for r in decoded if r.reason == "missing_tag") == len(readings) - len(named)
    assert any(isinstance(r.value, float) and math.isnan(r.value) for r in named)


def test_partition_by_tag_keeps_rows_and_colocates_tags(spark, sf001):
    out = batch.partition_by_tag(spark, sf001)
    placed = out.select("tagName", F.spark_partition_id().alias("p")).distinct()
    assert placed.groupBy("tagName").count().where("count > 1").count() == 0
    decoded = batch.decode_readings(spark, sf001).where("reason IS NULL").select("tagName", "dataTime", "value")
    assert multiset(out.collect()) == multiset(decoded.collect())


def test_rule_keys_invert(spark, sf001):
    keys = batch.rule_keys(spark, sf001)
    assert keys.where(codecs.tag_of_rule_key(F.col("key")) != F.col("tagName")).count() == 0
    assert keys.select("tagName").distinct().count() == keys.count()


def test_skip_malformed_plus_decoded_is_the_topic(spark, sf001):
    rejected = batch.skip_malformed(spark, sf001).count()
    decoded = batch.decode_readings(spark, sf001).where("reason IS NULL").count()
    topic = src.read_messages(spark, src.table_path(sf001, "reading_messages"), "plant.readings.v1").count()
    assert rejected + decoded == topic


def test_failed_evaluations_plus_results_are_the_readings(spark, sf001):
    readings = src.read_tag_readings(spark, src.table_path(sf001, "tag_readings")).count()
    assert batch.skip_failed_evaluations(spark, sf001).count() + batch.project_results(spark, sf001).count() == readings
    assert batch.filter_alarms(spark, sf001).count() == batch.alarm_snapshots(spark, sf001).count()


def test_spread_only_widens_skinny_inputs(spark):
    from vigil.operators.partitioning import spread

    skinny = spark.range(1000).coalesce(1)
    widened = spread(skinny)
    assert widened.rdd.getNumPartitions() == min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assert sorted(r.id for r in widened.collect()) == list(range(1000))
    wide = spark.range(1000).repartition(16)
    assert spread(wide) is wide


def test_spread_widens_a_file_whose_rows_lie_in_one_of_many_partitions(spark, tmp_path):
    from vigil.operators.partitioning import spread

    path, setting = str(tmp_path / "ids"), "spark.sql.files.maxPartitionBytes"
    spark.range(100_000).coalesce(1).write.parquet(path)  # one row group
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10000")
    try:
        ids = spark.read.parquet(path)
        assert ids.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        held = [r["count"] for r in spread(ids).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(held) == 100_000 and max(held) < 2 * 100_000 / len(held) and len(held) > 1
