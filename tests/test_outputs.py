"""The service's outputs and encodings on a small topic with known rows."""

import json
import os

import pytest

from tests.helpers import table_rows
from tests.test_streams import message, store_rows, ts, write_table
from vigil import schemas
from vigil.plans import batch, streams
from vigil.sinks import files
from vigil.streaming.service import AlarmService

READINGS = [("a/b", 1, 5.0), ("a/b", 2, 0.5), ("a/b", 2, 0.5), ("0007", 3, 9.0), ("quiet", 4, 0.0), ("none", 5, 1.0), ("bad", 6, 1.0)]
RULES = {"a/b": "x>1", "0007": "x>1", "quiet": "x>1", "bad": "x>", "number": "x+1"}
VERDICTS = [("0007", True, 3), ("a/b", False, 2), ("a/b", False, 2), ("a/b", True, 1), ("quiet", False, 4)]
ALARMS = [("0007", "x>1", 3, 9.0), ("a/b", "x>1", 1, 5.0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    messages = [("plant.readings.v1", 0, i, ts(i), None, message(tag, value, at)) for i, (tag, at, value) in enumerate(READINGS)]
    write_table(spark, folder, "reading_messages", messages, schemas.MESSAGES)
    write_table(spark, folder, "tag_readings", READINGS, schemas.READING)
    write_table(spark, folder, "rule_store", store_rows(RULES), schemas.RULE_STORE)
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()))


def decoded(df, *names):
    return sorted(tuple(json.loads(r.value)[n] for n in names) for r in df.collect())


def test_rule_statuses(spark, folder):
    found = {r.tagName: r.status for r in batch.prepare_rules(spark, folder).collect()}
    assert found == {"a/b": "ok", "0007": "ok", "quiet": "ok", "bad": "invalid_rule", "number": "non_boolean_rule"}


def test_verdicts_and_alarms_as_json(spark, folder):
    verdict, alarm = ("tagName", "isAlarm", "dataTime"), ("tagName", "rule", "dataTime", "value")
    assert decoded(streams.write_results(spark, folder), *verdict) == decoded(batch.encode_results(spark, folder), *verdict) == VERDICTS
    assert decoded(batch.encode_alarms(spark, folder), *alarm) == ALARMS


def test_alarm_store_and_counts(spark, folder):
    assert rows(streams.write_alarms(spark, folder)) == ALARMS
    assert rows(streams.split_outputs(spark, folder)) == [("0007", 1, 1), ("a/b", 3, 1), ("quiet", 1, 0)]


def test_each_tag_has_one_location_over_all_batches(spark, folder, tmp_path):
    service = AlarmService(streams.current_rules(spark, folder), str(tmp_path), alarm_layout=files.PER_TAG)
    messages = spark.read.parquet(os.path.join(folder, "reading_messages.parquet"))
    for batch_id in (0, 1, 1):  # the second batch is replayed
        service.process(messages, batch_id)
    locations = [name for name in os.listdir(tmp_path / files.ALARM_DATA) if "=" in name]
    assert sorted(locations) == ["tagName=0007", "tagName=a%2Fb"]
    assert rows(files.read_alarm_store(spark, str(tmp_path), files.PER_TAG)) == sorted(ALARMS * 2)


def test_tag_locations_on_a_mounted_file_system_and_elsewhere_hold_the_same_alarms(spark, tmp_path):
    tags = ["a/b", "a:b", "%41", "x=y", " lead", "trail ", "测点", "Tag", "tag", "0007", "'[{^\"#*?\\", "\x01\x7f"]
    alarms = spark.createDataFrame([(t, "x>1", i, v) for t in tags for i, v in ((1, 2.0), (1, 2.0), (None, None))], "tagName string, rule string, dataTime bigint, value double")
    (tmp_path / "other").mkdir()
    spark.conf.set("fs.viewfs.mounttable.plant.link./store", f"file:{tmp_path}/other")
    roots = str(tmp_path / "mounted"), "viewfs://plant/store"
    for root in roots:
        files.write_alarm_snapshots(alarms, root, 0, files.PER_TAG, rows_per_task=2)
    mounted, other = (table_rows(files.read_alarm_store(spark, root, files.PER_TAG)) for root in roots)
    assert mounted == other == table_rows(alarms)
    folders = [sorted(name for name in os.listdir(tmp_path / root / files.ALARM_DATA) if "=" in name) for root in ("mounted", "other")]
    assert folders[0] == folders[1] and len(folders[0]) == len(tags)
    # Hadoop, which starts processes for each file that it creates, leaves a checksum file beside each.
    assert not list((tmp_path / "mounted" / files.ALARM_DATA).glob("tagName=*/.*"))
