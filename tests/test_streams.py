import datetime
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import multiset, table_rows
from vigil import schemas
from vigil.plans import batch, streams
from vigil.sinks import files
from vigil.sources import tables as src
from vigil.sources.topic import file_stream
from vigil.streaming.service import AlarmService, CurrentRules, checkpoint_dir, run_until_caught_up

UTC = datetime.timezone.utc
T0 = datetime.datetime(2025, 3, 3, tzinfo=UTC)


def ts(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


def message(tag, value, data_time=1):
    return json.dumps({"tagName": tag, "dataTime": data_time, "value": value})


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def store_rows(rules):
    return [(f"rule:{t}", json.dumps(r)) for t, r in rules.items()]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="vigil-stream-test-")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_equals_batch_and_laws_hold(spark, data_dir, tables):
    sf001 = os.path.join(data_dir, tables)
    root = streams.run_service(spark, sf001, "alarm_job_test")
    verdicts = files.read_verdicts(spark, root)
    evaluated = batch._evaluated_messages(spark, sf001)
    assert table_rows(verdicts) == table_rows(evaluated.where("reason IS NULL").select("tagName", "isAlarm", "dataTime"))
    topic_rows = src.read_messages(spark, src.table_path(sf001, "reading_messages"), "plant.readings.v1").count()
    quarantined = files.read_quarantine(spark, root).count()
    assert verdicts.count() + quarantined == topic_rows
    alarms = files.read_alarm_store(spark, root)
    assert alarms.count() == verdicts.where("isAlarm").count()
    assert table_rows(alarms) == table_rows(evaluated.where("isAlarm").select("tagName", "rule", "dataTime", "value"))


def test_keyed_service_returns_the_same_rows(spark, sf001):
    assert table_rows(streams.alarm_job_keyed(spark, sf001)) == table_rows(streams.alarm_job(spark, sf001))


def test_tags_route_to_their_own_folder_and_read_back_unchanged(spark, folder):
    tags = ["0007", "a/b", "a:b", " lead", "trail ", "测点", "Tag", "tag", "%41", "x=y"]
    write_table(spark, folder, "reading_messages", [("plant.readings.v1", 0, i, ts(i), None, message(t, 5.0, i)) for i, t in enumerate(tags)], schemas.MESSAGES)
    write_table(spark, folder, "rule_store", store_rows({t: "x>1" for t in tags}), schemas.RULE_STORE)
    got = streams.route_alarms_by_tag(spark, folder)
    assert sorted(r.tagName for r in got.collect()) == sorted(tags)
    root = streams.run_service(spark, folder, "route_check")
    for t in tags:
        assert [r.tagName for r in files.read_alarms_of_tag(spark, root, t).collect()] == [t]


class CrashAfterVerdicts(AlarmService):
    """Fails once, after the verdicts of a batch are written but before its alarms."""

    crashed = False

    def process(self, batch_df, batch_id):
        if not CrashAfterVerdicts.crashed:
            decoded = batch_df.select(F.lit("x").alias("tagName"), F.lit(True).alias("isAlarm"), F.lit(1).cast("bigint").alias("dataTime"))
            files.write_verdicts(decoded, self.output_root, batch_id)
            CrashAfterVerdicts.crashed = True
            raise RuntimeError("simulated crash between the two writes")
        super().process(batch_df, batch_id)


def test_replay_after_a_crash_neither_loses_nor_repeats(spark, sf0001):
    root = tempfile.mkdtemp(prefix="vigil-crash-")
    rules = CurrentRules(lambda: src.read_rule_store(spark, src.table_path(sf0001, "rule_store")))
    stream = file_stream(spark, src.table_path(sf0001, "reading_messages"), "plant.readings.v1")
    with pytest.raises(Exception):
        run_until_caught_up(CrashAfterVerdicts(rules, root).start(stream, checkpoint_dir(root)))
    run_until_caught_up(CrashAfterVerdicts(rules, root).start(stream, checkpoint_dir(root)))
    # a second restart finds nothing new
    run_until_caught_up(AlarmService(rules, root).start(stream, checkpoint_dir(root)))
    clean = streams.run_service(spark, sf0001, "clean_run")
    assert table_rows(files.read_verdicts(spark, root)) == table_rows(files.read_verdicts(spark, clean))
    assert table_rows(files.read_alarm_store(spark, root)) == table_rows(files.read_alarm_store(spark, clean))


def test_rule_writes_apply_to_later_batches_without_restart(spark, folder):
    topic = os.path.join(folder, "topic")
    store = os.path.join(folder, "store")
    spark.createDataFrame(store_rows({"t": "x>10"}), schemas.RULE_STORE).write.parquet(store)
    rules = CurrentRules(lambda: spark.read.schema(schemas.RULE_STORE).parquet(store))
    root = os.path.join(folder, "out")
    service = AlarmService(rules, root)
    spark.createDataFrame([("plant.readings.v1", 0, 0, ts(0), None, message("t", 5.0, 1))], schemas.MESSAGES).write.mode("append").parquet(topic)
    stream = file_stream(spark, topic, "plant.readings.v1")
    run_until_caught_up(service.start(stream, checkpoint_dir(root)))
    spark.createDataFrame(store_rows({"t": "x>1"}), schemas.RULE_STORE).write.mode("overwrite").parquet(store)
    spark.createDataFrame([("plant.readings.v1", 0, 1, ts(1), None, message("t", 5.0, 2))], schemas.MESSAGES).write.mode("append").parquet(topic)
    run_until_caught_up(service.start(stream, checkpoint_dir(root)))
    got = sorted((r.dataTime, r.isAlarm) for r in files.read_verdicts(spark, root).collect())
    assert got == [(1, False), (2, True)]
    assert [(r.dataTime, r.rule) for r in files.read_alarm_store(spark, root).collect()] == [(2, "x>1")]


def test_versioned_rules_follow_arrival_time(spark, folder):
    msgs = [("plant.readings.v1", 0, i, ts(m), None, message(tag, 5.0, i)) for i, (tag, m) in enumerate(
        [("t", 0), ("t", 10), ("t", 20), ("t", 30), ("new", 5), ("new", 15), ("t", 2 * 24 * 60)]
    )]
    write_table(spark, folder, "reading_messages", msgs, schemas.MESSAGES)
    write_table(spark, folder, "rule_store", store_rows({"t": "x>10"}), schemas.RULE_STORE)
    changes = [
        (1, "t", "x>1", ts(10)),  # in force from minute 10 (inclusive)
        (1, "t", "x>1", ts(10)),  # repeated row counts once
        (2, "t", "x>100", ts(20)),
        (3, "t", "x>2", ts(20)),  # same instant: the larger seq wins
        (4, "new", "x>0", ts(10)),
    ]
    write_table(spark, folder, "rule_changes", changes, schemas.RULE_CHANGES)
    got = sorted((r.dataTime, r.isAlarm) for r in streams.refresh_rules(spark, folder).collect())
    # t@0 x>10 false; t@10 x>1 true; t@20 x>2 true; t@30 x>2 true; new@5 no rule; new@15 x>0 true; t@2d x>2 true
    assert got == [(0, False), (1, True), (2, True), (3, True), (5, True), (6, True)]


def test_resume_starts_from_committed_positions(spark, folder):
    msgs = [("plant.readings.v1", p, o, ts(o), None, message("t", 5.0, 10 * p + o)) for p in (0, 1) for o in range(4)]
    write_table(spark, folder, "reading_messages", msgs, schemas.MESSAGES)
    write_table(spark, folder, "rule_store", store_rows({"t": "x>1"}), schemas.RULE_STORE)
    commits = [
        ("alarm-eval", 0, 3, ts(1)),
        ("alarm-eval", 0, 2, ts(2)),  # a later rewind counts
        ("alarm-eval", 0, 2, ts(2)),
        ("other", 1, 0, ts(3)),
    ]
    write_table(spark, folder, "offset_commits", commits, schemas.OFFSET_COMMITS)
    root = tempfile.mkdtemp(prefix="vigil-resume-")
    got = streams.resume_stream(spark, folder, root=root)
    assert sorted(r.dataTime for r in got.collect()) == [2, 3]
    # partition 1 was never committed by the group: only records after the start are read
    write_table(spark, folder, "reading_messages", [("plant.readings.v1", 1, 4, ts(9), None, message("t", 5.0, 14))], schemas.MESSAGES)
    again = streams.resume_stream(spark, folder, root=root)
    assert sorted(r.dataTime for r in again.collect()) == [2, 3, 14]
    assert multiset([(2,), (3,), (14,)]) == multiset([(r.dataTime,) for r in again.collect()])


def test_hot_tags_are_split_over_tasks_and_nothing_is_lost(spark):
    from vigil.sinks.files import spread_hot_tags

    rows = [("hot", "x>0", i, float(i)) for i in range(400)] + [(f"t{i}", "x>0", i, 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "tagName string, rule string, dataTime bigint, value double")
    out = spread_hot_tags(df, 8, rows_per_task=100)
    placed = out.select("tagName", F.spark_partition_id().alias("p")).distinct()
    per_tag = dict(placed.groupBy("tagName").count().collect())
    assert per_tag["hot"] > 1
    assert all(v == 1 for k, v in per_tag.items() if k != "hot")
    assert multiset(out.collect()) == multiset(rows)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Chatham"])
def test_versioned_rule_choice_matches_an_as_of_query(spark, sf001, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        check_versioned_rule_choice(spark, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def check_versioned_rule_choice(spark, sf001):
    import duckdb

    from vigil.functions.codecs import decode_messages
    from vigil.plans.reference_sql import DECODED_MESSAGES_SQL, STORED_RULES_SQL
    from vigil.streaming.service import VersionedRules

    rules = VersionedRules(
        lambda: src.read_rule_store(spark, src.table_path(sf001, "rule_store")),
        lambda: src.read_rule_changes(spark, src.table_path(sf001, "rule_changes")),
    )
    messages = src.read_messages(spark, src.table_path(sf001, "reading_messages"), "plant.readings.v1")
    decoded = decode_messages(messages).withColumnRenamed("reason", "decode_reason")
    got = multiset(
        rules.evaluate(decoded).where("decode_reason IS NULL AND tagName IS NOT NULL")
        .select("msg_partition", "msg_offset", "tagName", "rule").collect()
    )
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("reading_messages", "rule_store", "rule_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src.table_path(sf001, t)}')")
    sql = f"""
        WITH d AS ({DECODED_MESSAGES_SQL}), s AS ({STORED_RULES_SQL}),
        ch AS (SELECT DISTINCT seq, tagName, rule, changed_at FROM rule_changes)
        SELECT d.msg_partition, d.msg_offset, d.tagName,
               CASE WHEN EXISTS (SELECT 1 FROM ch WHERE ch.tagName = d.tagName AND ch.changed_at <= d.broker_ts)
                    THEN (SELECT rule FROM ch WHERE ch.tagName = d.tagName AND ch.changed_at <= d.broker_ts
                          ORDER BY seq DESC LIMIT 1)
                    ELSE (SELECT rule FROM s WHERE s.tagName = d.tagName) END AS rule
        FROM d WHERE d.reason IS NULL
    """
    assert got == multiset(con.sql(sql).fetchall())


def test_many_micro_batches_equal_one_batch_evaluation(spark, sf0001, folder):
    topic = os.path.join(folder, "topic")
    messages = src.read_messages(spark, src.table_path(sf0001, "reading_messages"))
    for i in range(3):
        messages.where(F.pmod(F.col("msg_offset"), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(topic)
    rules = CurrentRules(lambda: src.read_rule_store(spark, src.table_path(sf0001, "rule_store")))
    root = os.path.join(folder, "out")
    stream = file_stream(spark, topic, "plant.readings.v1", max_files_per_trigger=1)
    service = AlarmService(rules, root)
    run_until_caught_up(service.start(stream, checkpoint_dir(root)))
    assert len(service.batches) == 3
    expected = batch._evaluated_messages(spark, sf0001)
    assert table_rows(files.read_verdicts(spark, root)) == table_rows(
        expected.where("reason IS NULL").select("tagName", "isAlarm", "dataTime")
    )
    assert table_rows(files.read_alarm_store(spark, root)) == table_rows(
        expected.where("isAlarm").select("tagName", "rule", "dataTime", "value")
    )
    assert files.read_quarantine(spark, root).count() == expected.where("reason IS NOT NULL").count()


def test_keyed_service_sends_each_tag_through_one_partition(spark, sf001):
    from vigil.functions.codecs import decode_result

    root = streams.run_service(spark, sf001, "keyed_files", keyed=True)
    messages = spark.read.text(os.path.join(root, files.RESULTS))
    placed = messages.select(decode_result(F.col("value"))["tagName"].alias("tagName"), F.input_file_name().alias("f"))
    files_per_tag = placed.groupBy("tagName").agg(F.countDistinct("f").alias("n"))
    assert files_per_tag.count() > 100
    assert files_per_tag.where("n > 1").count() == 0


def test_resume_equals_evaluating_messages_after_the_committed_positions(spark, sf001):
    import duckdb

    from vigil.plans.reference_sql import COMMITTED_POSITIONS_SQL

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW offset_commits AS SELECT * FROM read_parquet('{src.table_path(sf001, 'offset_commits')}')")
    positions = con.sql(f"SELECT msg_partition, next_offset FROM ({COMMITTED_POSITIONS_SQL}) WHERE group_id = 'alarm-eval'").fetchall()
    assert positions
    start = spark.createDataFrame(positions, "msg_partition int, position bigint")
    evaluated = batch._evaluated_messages(spark, sf001).join(F.broadcast(start), "msg_partition")
    expected = evaluated.where("msg_offset >= position AND reason IS NULL").select("tagName", "isAlarm", "dataTime")
    assert table_rows(streams.resume_stream(spark, sf001)) == table_rows(expected)


def test_versioned_rules_with_few_wide_buckets_choose_the_same_rules(spark, sf001):
    from vigil.functions.codecs import decode_messages
    from vigil.streaming.service import VersionedRules

    def chosen(**options):
        rules = VersionedRules(
            lambda: src.read_rule_store(spark, src.table_path(sf001, "rule_store")),
            lambda: src.read_rule_changes(spark, src.table_path(sf001, "rule_changes")),
            **options,
        )
        messages = src.read_messages(spark, src.table_path(sf001, "reading_messages"), "plant.readings.v1")
        decoded = decode_messages(messages).withColumnRenamed("reason", "decode_reason")
        return table_rows(rules.evaluate(decoded).select("msg_partition", "msg_offset", "rule", "isAlarm", "reason"))

    assert chosen(bucket_seconds=3600) == chosen(max_buckets=3)
