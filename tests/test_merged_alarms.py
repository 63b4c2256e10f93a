"""Merging the files of the alarm store keeps every snapshot exactly as often as it was stored."""

import os
from collections import Counter

import pytest

from tests.helpers import table_rows
from vigil.sinks import files

ALARMS = [("b", "x>1", 1, 2.0), ("b", "x>1", 1, 2.0), ("B", "x>1", 2, None), ("b ", "x>1", 3, float("nan")), ("a", "x>1", None, float("inf"))]


def store(spark, root, batch_id, rows):
    alarms = spark.createDataFrame(rows, "tagName string, rule string, dataTime bigint, value double").repartition(3)
    files.write_alarm_snapshots(alarms, root, batch_id, buckets=2)


def stored(spark, root):
    return table_rows(files.read_alarm_store(spark, root))


def merged_files(spark, root):
    """Tags of each file of the latest merge, by bucket."""
    folder = os.path.join(root, files.MERGED, files._last_merge(spark, root)["folder"])
    found = {}
    for name in spark.read.parquet(folder).inputFiles():
        found.setdefault(name.split("tag_bucket=")[1].split("/")[0], []).append([r["tagName"] for r in spark.read.parquet(name).collect()])
    return found


def test_one_sorted_file_for_each_bucket_with_all_snapshots(spark, tmp_path):
    root = str(tmp_path)
    for batch_id in (0, 1, 2, -1):
        store(spark, root, batch_id, ALARMS)
    before = stored(spark, root)
    assert sum(before.values()) == 20
    for _ in range(2):  # the second merge finds nothing new
        files.merge_alarm_store(spark, root, buckets=2)
        assert stored(spark, root) == before
    found = merged_files(spark, root)
    assert all(len(tags) == 1 and tags[0] == sorted(tags[0]) for tags in found.values())
    assert Counter(tag for tags in found.values() for tag in tags[0]) == {"b": 8, "B": 4, "b ": 4, "a": 4}
    assert files.read_alarms_of_tag(spark, root, "b").count() == 8


def test_the_number_of_buckets_can_change(spark, tmp_path):
    root = str(tmp_path)
    store(spark, root, 0, ALARMS)
    of_tag = lambda: table_rows(files.read_alarms_of_tag(spark, root, "b"))
    before, own = stored(spark, root), of_tag()
    files.merge_alarm_store(spark, root, buckets=7)
    assert stored(spark, root) == before and of_tag() == own
    store(spark, root, 1, ALARMS)  # in two buckets again
    assert sum(of_tag().values()) == 4
    files.merge_alarm_store(spark, root, buckets=3)
    assert sum(of_tag().values()) == 4 and sum(stored(spark, root).values()) == 10
    assert all(len(tags) == 1 for tags in merged_files(spark, root).values())


def test_later_and_replayed_batches(spark, tmp_path):
    root = str(tmp_path)
    store(spark, root, 0, ALARMS)
    files.merge_alarm_store(spark, root, buckets=2)
    store(spark, root, 0, ALARMS)  # a replay
    store(spark, root, 1, ALARMS[:2])
    assert sum(stored(spark, root).values()) == 7
    files.merge_alarm_store(spark, root, buckets=2)
    assert sum(stored(spark, root).values()) == 7
    assert all(len(tags) == 1 for tags in merged_files(spark, root).values())


def test_a_merge_that_breaks_off_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    store(spark, root, 0, ALARMS)
    before = stored(spark, root)
    create = type(spark).createDataFrame

    def fail_on_rows(session, rows, schema):
        if rows:
            raise OSError("no entry in the log of merges")
        return create(session, rows, schema)

    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", fail_on_rows)
        with pytest.raises(OSError, match="log of merges"):
            files.merge_alarm_store(spark, root, buckets=2)
    assert os.listdir(tmp_path / files.MERGED) and stored(spark, root) == before
    files.merge_alarm_store(spark, root, buckets=2)
    assert stored(spark, root) == before


def test_unfinished_batches_wait_and_an_empty_store_stays_empty(spark, tmp_path):
    root = str(tmp_path)
    files.merge_alarm_store(spark, root, buckets=2)
    assert stored(spark, root) == {}
    store(spark, root, 0, ALARMS)
    store(spark, root, 1, ALARMS)
    os.remove(os.path.join(files.batch_path(root, files.ALARM_STORE, 1), "_SUCCESS"))
    files.merge_alarm_store(spark, root, buckets=2)
    assert files._last_merge(spark, root)[2:] == (0, 0)
    assert sum(stored(spark, root).values()) == 10


def test_batches_are_found_without_reading_their_snapshots(spark, tmp_path):
    root = str(tmp_path)
    store(spark, root, 0, ALARMS)
    store(spark, root, -1, ALARMS)
    store(spark, root, 1, ALARMS[:0])
    for name in spark.read.parquet(files.batch_path(root, files.ALARM_STORE, -1)).inputFiles():
        with open(name.removeprefix("file://"), "wb") as file:
            file.write(b"made up for the test: no Parquet")
    assert sorted(files._finished_batches(spark, root)) == [-1, 0, 1]


def test_batches_without_alarms_start_no_merge(spark, tmp_path):
    root = str(tmp_path)
    store(spark, root, 0, ALARMS[:0])
    files.merge_alarm_store(spark, root, buckets=2)
    assert files._last_merge(spark, root) is None
    store(spark, root, 1, ALARMS)
    files.merge_alarm_store(spark, root, buckets=2)
    merge = files._last_merge(spark, root)
    store(spark, root, 2, ALARMS[:0])
    files.merge_alarm_store(spark, root, buckets=2)
    assert files._last_merge(spark, root) == merge and sum(stored(spark, root).values()) == 5
