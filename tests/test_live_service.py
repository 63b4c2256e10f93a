"""The service on the caller's own message stream, rule store and document store."""

import json
import os
import pickle
from collections import Counter

from tests.helpers import multiset
from tests.test_progress import add_messages
from tests.test_streams import folder, message, store_rows, ts, write_table  # the fixture "folder" is used by name
from vigil import TOPIC, __main__, schemas
from vigil.plans import streams
from vigil.sinks import files
from vigil.sinks.documents import bulk_alarm_writer
from vigil.sources.live_rules import live_rule_store
from vigil.sources.topic import file_stream
from vigil.streaming.service import CurrentRules


class KeptRules:
    """A store for this test: a pickled dictionary, and a note of each range that was read."""

    def __init__(self, path):
        self.path = path

    def split_keys(self, start, end, parts):
        keys = sorted(k for k in pickle.load(open(f"{self.path}/rules", "rb")) if start <= k < end)
        return keys[:: max(1, len(keys) // parts)]

    def entries(self, start, end):
        with open(f"{self.path}/ranges", "a") as log:
            log.write(json.dumps([start, end]) + "\n")
        return [(k, v) for k, v in pickle.load(open(f"{self.path}/rules", "rb")).items() if start <= k < end]


class KeptDocuments:
    """A store for this test that keeps each call in a file of its own, named by the call."""

    def __init__(self, path):
        self.path = path

    def insert_many(self, database, collection, documents, call):
        with open(f"{self.path}/{call}.json", "w") as f:
            json.dump([database, collection, documents], f)

    def close(self):
        open(f"{self.path}/closed", "a").close()


def kept(path):
    return [json.load(open(f"{path}/{name}")) for name in os.listdir(path) if name.endswith(".json")]


def set_rules(path, rules):
    with open(f"{path}/rules", "wb") as f:
        pickle.dump(dict([*store_rows(rules), ("lock:t", '"x>0"'), ("Rule:t", '"x>0"'), ("rulez", '"x>0"')]), f)


def test_live_rules_and_bulk_documents(spark, folder):
    store = f"{folder}/store"
    os.mkdir(store)
    set_rules(store, {**{f"t{i}": "x>100" for i in range(20)}, "hot": "x>1", "测点": "x>1"})
    read = live_rule_store(spark, lambda: KeptRules(store), parts=4)
    add_messages(spark, folder, *[(i, "hot", 5.0, i) for i in range(25)], (30, "测点", 2.0, 30), (31, "t1", 50.0, 31))
    root = f"{folder}/service"
    messages = lambda: file_stream(spark, f"{folder}/reading_messages.parquet", TOPIC)
    writer = bulk_alarm_writer(lambda: KeptDocuments(store), per_call=10)
    run = lambda: streams.run_service(spark, folder, "live", rules=CurrentRules(read), root=root, messages=messages(), alarm_writer=writer)
    run()
    ranges = sorted(json.loads(line) for line in open(f"{store}/ranges"))
    assert ranges[0][0] == "rule:" and ranges[-1][1] == "rule;" and len(ranges) > 3
    assert all(end == start for (_, end), (start, _) in zip(ranges, ranges[1:]))
    calls = kept(store)
    assert {(database, collection) for database, collection, _ in calls} == {("alarm_data", "hot"), ("alarm_data", "测点")}
    assert sorted(len(documents) for _, collection, documents in calls if collection == "hot") == [5, 10, 10]
    assert sorted(d["dataTime"] for _, _, documents in calls for d in documents) == [*range(25), 30]
    assert [d for _, tag, documents in calls for d in documents if tag == "测点"] == [{"tagName": "测点", "rule": "x>1", "dataTime": 30, "value": 2.0}]

    # A rule that changes in the store counts from the next batch on.
    set_rules(store, {"t1": "x>10"})
    add_messages(spark, folder, (40, "t1", 50.0, 40), (41, "hot", 5.0, 41))
    run()
    assert Counter(tag for _, tag, documents in kept(store) for _ in documents) == {"hot": 25, "测点": 1, "t1": 1}
    assert files.read_verdicts(spark, root).count() == 28


def test_a_repeated_batch_makes_the_same_calls(spark, folder):
    rows = [(tag, "x>0", i % 7, float(i % 3)) for tag in ("a", "b") for i in range(500)]
    alarms = spark.createDataFrame(rows, "tagName string, rule string, dataTime long, value double").repartition(5)
    write = bulk_alarm_writer(lambda: KeptDocuments(folder), per_call=100, partitions=3)
    write(alarms, 7)
    first = sorted(kept(folder), key=str)
    write(alarms.repartition(2), 7)
    assert sorted(kept(folder), key=str) == first and sum(len(documents) for *_, documents in first) == 1000


def test_the_command_line_names_a_broker(spark, sf0001, folder, monkeypatch):
    asked = []

    def stream(spark, *arguments):
        asked.append(arguments)
        return file_stream(spark, f"{sf0001}/reading_messages.parquet", TOPIC)

    monkeypatch.setattr(__main__.topic, "kafka_stream", stream)
    __main__.main(["alarm_job", sf0001, f"{folder}/out", "--broker", "broker:9092", "--topic", "t", "--start", "earliest"])
    assert asked == [("broker:9092", "t", "earliest")]
    assert spark.read.parquet(f"{folder}/out").count() > 0


def test_values_and_readings_are_ingested_once_across_restarts(spark, folder):
    root = lambda name: f"{folder}/{name}"
    # Messages made up for the test: a reading, an empty and a missing one, text that is no JSON, and another topic's.
    first = [(TOPIC, 0, 1, ts(1), None, message("t", 5.0)), (TOPIC, 0, 2, ts(2), None, None), (TOPIC, 0, 3, ts(3), "k", ""), ("other", 0, 4, ts(4), None, message("t", 6.0))]
    later = [(TOPIC, 1, 1, ts(5), None, "not JSON"), (TOPIC, 1, 1, ts(5), None, "not JSON"), (TOPIC, 0, 9, ts(6), None, message("", 7.0)), (TOPIC, 0, 8, ts(0), None, message("ü", None))]
    expected = []
    for rows in (first, later, []):
        if rows:
            write_table(spark, folder, "reading_messages", rows, schemas.MESSAGES)
        expected += [r for r in rows if r[0] == TOPIC]
        values = streams.read_readings_stream(spark, folder, root=root("values"))
        assert multiset(values.collect()) == multiset([(r[5],) for r in expected])
        landed = streams.land_readings(spark, folder, root=root("landed"))
        named = {message("t", 5.0): ("t", 1, 5.0), message("ü", None): ("ü", 1, None)}
        assert multiset(landed.drop("broker_ts").collect()) == multiset([(*r[1:3], *named[r[5]]) for r in expected if r[5] in named])
        rejected = files.read_quarantine(spark, root("landed")).select("msg_partition", "msg_offset", "message", "reason")
        reason = lambda value: "missing_tag" if value == message("", 7.0) else "malformed"
        assert multiset(rejected.collect()) == multiset([(*r[1:3], r[5], reason(r[5])) for r in expected if r[5] not in named])
