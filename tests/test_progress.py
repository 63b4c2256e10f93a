"""Jobs that carry on from what earlier runs left: positions, rejects, the board and weekly runs."""

from pyspark.sql import functions as F

from tests.helpers import table_rows
from tests.test_streams import folder, message, store_rows, ts, write_table  # the fixture "folder" is used by name
from vigil import ALARM_GROUP, TOPIC, schemas
from vigil.operators import positions
from vigil.plans import batch, streams
from vigil.sinks import files
from vigil.sources import tables as src
from vigil.sources import topic


def add_messages(spark, folder, *rows):
    """Messages as (offset, tag, value, dataTime), in partition 0."""
    rows = [(TOPIC, 0, offset, ts(offset), None, message(tag, value, time)) for offset, tag, value, time in rows]
    write_table(spark, folder, "reading_messages", rows, schemas.MESSAGES)


def test_progress_is_committed_and_a_second_run_consumes_nothing(spark, sf0001, folder):
    lag = {r["msg_partition"]: r for r in batch.consumer_lag(spark, sf0001).collect()}
    first = streams.commit_progress(spark, sf0001, root=folder).collect()
    assert {r["msg_partition"]: (r["start_offset"], r["consumed"]) for r in first} == {p: (r["position"], r["pending"] or 0) for p, r in lag.items()}
    handled = files.read_verdicts(spark, folder).count() + files.read_quarantine(spark, folder).count()
    assert handled == sum(r["consumed"] for r in first) > 0

    log = batch.commit_log(spark, sf0001, folder)
    messages = src.read_messages(spark, src.table_path(sf0001, "reading_messages"), TOPIC)
    assert {r["pending"] for r in positions.consumer_lag(messages, log, ALARM_GROUP).collect()} == {0}
    others = F.col("group_id") != ALARM_GROUP
    assert table_rows(positions.committed_positions(log).where(others)) == table_rows(batch.committed_positions(spark, sf0001).where(others))

    again = streams.commit_progress(spark, sf0001, root=folder).collect()
    reached = {r["msg_partition"]: r["next_offset"] for r in first}
    assert {r["msg_partition"]: (r["start_offset"], r["consumed"], r["next_offset"]) for r in again} == {p: (n, 0, n) for p, n in reached.items()}


def test_an_older_file_that_arrives_late_moves_no_position_back(spark, folder):
    root = f"{folder}/service"
    write_table(spark, folder, "rule_store", store_rows({"t": "x>6"}), schemas.RULE_STORE)
    write_table(spark, folder, "offset_commits", [(ALARM_GROUP, 0, 5, ts(0))], schemas.OFFSET_COMMITS)
    add_messages(spark, folder, (10, "t", 7.0, 1), (12, "t", 7.0, 2))
    assert streams.commit_progress(spark, folder, root=root).first()["next_offset"] == 13
    add_messages(spark, folder, (5, "t", 7.0, 3), (6, "t", 7.0, 4))
    assert streams.commit_progress(spark, folder, root=root).first()["next_offset"] == 13
    lag = batch.consumer_lag(spark, folder, root=root).first()
    assert (lag["position"], lag["pending"]) == (13, 0)
    assert files.read_verdicts(spark, root).count() == 4
    add_messages(spark, folder, (13, "t", 7.0, 5))
    assert [r["dataTime"] for r in streams.resume_stream(spark, folder, progress_root=root).collect()] == [5]


def test_corrected_rules_settle_rejects_once(spark, folder):
    root = f"{folder}/service"
    add_messages(spark, folder, (1, "good", 5.0, 1), (2, "late rule", 5.0, 2), (2, "late rule", 5.0, 2), (3, "broken", 5.0, 3), (4, "none", 5.0, 4), (5, "", 5.0, 5))
    write_table(spark, folder, "rule_store", store_rows({"good": "x>1", "broken": "x>&&"}), schemas.RULE_STORE)
    changes = [(1, "late rule", "x>1", ts(0)), (2, "broken", "x<1", ts(0)), (3, "good", "x>9", ts(0))]
    write_table(spark, folder, "rule_changes", changes, schemas.RULE_CHANGES)
    streams.alarm_job(spark, folder, root=root)
    retried = streams.reprocess_rejects(spark, folder, root=root)
    late = ("late rule", 2, 5.0, "no_rule", True, None)
    assert sorted(map(tuple, retried.collect())) == [("broken", 3, 5.0, "invalid_rule", False, None), late, late, ("none", 4, 5.0, "no_rule", None, "no_rule")]
    for _ in range(2):
        assert sorted(r["tagName"] for r in files.read_verdicts(spark, root).collect()) == ["broken", "good", "late rule", "late rule"]
        assert sorted(r["tagName"] for r in files.read_alarm_store(spark, root).collect()) == ["good", "late rule", "late rule"]
        assert sorted(r["reason"] for r in files.read_quarantine(spark, root).collect()) == ["missing_tag", "no_rule"]
        assert [r["tagName"] for r in streams.reprocess_rejects(spark, folder, root=root).collect()] == ["none"]


def test_the_board_shows_the_newest_reading_whatever_arrives_later(spark, folder):
    root = f"{folder}/board"
    write_table(spark, folder, "rule_store", store_rows({"t": "x>6"}), schemas.RULE_STORE)
    add_messages(spark, folder, (1, "t", 7.0, 50), (2, "t", 5.0, 40), (3, "u", 1.0, 1))
    state = lambda: {r["tagName"]: (r["dataTime"], r["value"], r["isAlarm"], r["reason"]) for r in streams.current_tag_state(spark, folder, root=root).collect()}
    assert state() == {"t": (50, 7.0, True, None), "u": (1, 1.0, None, "no_rule")}
    add_messages(spark, folder, (4, "t", 2.0, 45), (5, "T", 9.0, 1))
    assert state() == {"t": (50, 7.0, True, None), "u": (1, 1.0, None, "no_rule"), "T": (1, 9.0, None, "no_rule")}
    add_messages(spark, folder, (6, "t", 3.0, 50))
    assert state()["t"] == (50, 3.0, False, None)
    assert state()["t"] == (50, 3.0, False, None)


def test_the_board_agrees_with_a_batch_query(spark, sf0001):
    newest = "max_by(struct(dataTime, value, broker_ts, isAlarm, reason), struct(dataTime, broker_ts, msg_partition, msg_offset))"
    wanted = batch._evaluated_messages(spark, sf0001).where("tagName IS NOT NULL").groupBy("tagName").agg(F.expr(newest).alias("n")).select("tagName", "n.*")
    assert table_rows(streams.current_tag_state(spark, sf0001)) == table_rows(wanted)


def test_alarm_documents_carry_their_address(spark, sf0001):
    kept = streams.deliver_alarms(spark, sf0001)
    assert kept.where("collection <> tagName OR database <> 'alarm_data'").count() == 0
    assert table_rows(kept.drop("database", "collection")) == table_rows(streams.write_alarms(spark, sf0001))
    got = []
    streams.deliver_alarms(spark, sf0001, writer=lambda documents, batch_id: got.append((batch_id, documents.count())))
    assert got == [(0, kept.count())]


def test_each_run_handles_and_counts_only_what_is_new(spark, folder):
    root = f"{folder}/service"
    write_table(spark, folder, "rule_store", store_rows({"t": "x>6"}), schemas.RULE_STORE)
    add_messages(spark, folder, (1, "t", 7.0, 1), (2, "t", 5.0, 2), (3, "u", 1.0, 3))
    assert tuple(streams.service_run(spark, folder, root=root).first()) == (3, 2, 1, 1)
    assert tuple(streams.service_run(spark, folder, root=root).first()) == (0, 0, 0, 0)
    add_messages(spark, folder, (4, "t", 8.0, 4))
    assert tuple(streams.service_run(spark, folder, root=root).first()) == (1, 1, 1, 0)
    assert files.read_verdicts(spark, root).count() == 3


def test_kafka_is_read_from_the_committed_positions(spark, monkeypatch):
    commits = [("ours", 0, 5, ts(1)), ("ours", 0, 9, ts(2)), ("ours", 2, 4, ts(1)), ("others", 1, 7, ts(3))]
    commits = spark.createDataFrame(commits, "group_id string, msg_partition int, next_offset bigint, committed_at timestamp")
    monkeypatch.setattr(topic, "kafka_stream", lambda *arguments: arguments[1:])
    found = topic.resumed_kafka_stream(spark, "broker:9092", "t", commits, "ours", 3, {"maxOffsetsPerTrigger": "10"})
    assert found == ("broker:9092", "t", '{"t": {"0": 9, "1": -1, "2": 4}}', {"maxOffsetsPerTrigger": "10"})
