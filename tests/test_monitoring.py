"""Streaming jobs beside the service against brute force, in one batch and in many with restarts."""

import collections
import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import multiset, norm, table_rows
from tests.test_streams import folder, message, store_rows, ts, write_table  # the fixture "folder" is used by name
from vigil import RETRY_TOPIC, TOPIC, schemas
from vigil.plans import batch, monitoring
from vigil.sinks import files
from vigil.streaming.partials import Partials

DAY = datetime.timedelta(days=1)
HOUR = 3_600_000


@pytest.fixture()
def tables(data_dir):
    return os.path.join(data_dir, "odd")


def decoded_messages(spark, path, topic=TOPIC):
    """(broker_ts, partition, offset, tag, dataTime, value) of each message, with a null tag if it holds no reading."""
    from vigil.functions.codecs import decode_messages

    rows = decode_messages(spark.read.parquet(f"{path}/reading_messages.parquet").where(F.col("topic") == topic))
    return [tuple(r) for r in rows.select("broker_ts", "msg_partition", "msg_offset", "tagName", "dataTime", "value").collect()]


def in_pieces(spark, path, folder, pieces=2):
    """Runs of a job on exports that grow: a half of the messages each time, not in order."""
    messages = spark.read.parquet(f"{path}/reading_messages.parquet")
    if not os.path.exists(f"{folder}/rule_store.parquet"):
        spark.read.parquet(f"{path}/rule_store.parquet").write.parquet(f"{folder}/rule_store.parquet")
    for i in range(pieces):
        messages.where(F.pmod(F.xxhash64("msg_partition", "msg_offset", "topic"), F.lit(pieces)) == i).coalesce(1).write.mode("append").parquet(f"{folder}/reading_messages.parquet")
        yield i


def plain_silences(rows):
    latest = max(r[0] for r in rows)
    times = collections.defaultdict(list)
    for r in rows:
        if r[3] is not None:
            times[r[3]].append(r[0])
    found = []
    for tag, at in times.items():
        at = sorted(set(at))
        found += [(tag, a, b) for a, b in zip(at, at[1:]) if b - a > DAY]
        found += [(tag, at[-1], None)] if latest - at[-1] > DAY else []
    return multiset(found)


def test_silent_tags(spark, tables, folder):
    wanted = plain_silences(decoded_messages(spark, tables))
    for _ in in_pieces(spark, tables, folder):
        found = monitoring.silent_tags(spark, folder, root=f"{folder}/silence")
        assert table_rows(found) == plain_silences(decoded_messages(spark, folder))
    assert table_rows(monitoring.current_silences(spark, f"{folder}/silence")) == wanted


def plain_hours(rows):
    hours = collections.defaultdict(lambda: [0, [], 0])
    for arrived, _, _, tag, at, value in rows:
        if tag is not None and at > 0:
            start = at // HOUR * HOUR
            late = arrived.timestamp() * 1000 > start + 2 * HOUR
            hours[tag, start][2 if late else 0] += 1
            if not late and value is not None and math.isfinite(value):
                hours[tag, start][1].append(value)
    return {k: (n, len(v), min(v, default=None), max(v, default=None), math.fsum(v) / len(v) if v else None, late) for k, (n, v, late) in hours.items()}


def check_hours(found, wanted):
    assert {(r["tagName"], r["hour_start"]) for r in found} == wanted.keys() and len(found) == len(wanted)
    for r in found:
        *exact, mean, late = wanted[r["tagName"], r["hour_start"]]
        assert [r["readings"], r["usable"], r["min_value"], r["max_value"], r["late_readings"]] == [*exact, late]
        assert (r["mean_value"] is None) == (mean is None) and (mean is None or math.isclose(r["mean_value"], mean, rel_tol=1e-9, abs_tol=1e-9))


def test_hourly_figures(spark, tables, folder):
    rows = decoded_messages(spark, tables)
    root = f"{folder}/hours"
    for _ in in_pieces(spark, tables, folder):
        found = monitoring.hourly_tag_rollup(spark, folder, root=root)
    check_hours(found.collect(), plain_hours(rows))
    # The latest version of each finished hour is final.
    delivered = spark.read.parquet(f"{root}/{monitoring.FINISHED}")
    latest = delivered.groupBy("tagName", "hour_start").agg(F.max_by(F.struct(*delivered.drop("batch_id").columns), "batch_id").alias("h")).select("h.*").collect()
    end = max(r[0] for r in rows).timestamp() * 1000
    check_hours(latest, {k: v for k, v in plain_hours(rows).items() if k[1] + 2 * HOUR <= end})


def test_partial_figures_are_folded(spark, folder):
    figures = Partials(folder, "figures", {"k": "string"}, {"n": ("bigint", "sum"), "top": ("bigint", "max")}, fold_every=3)
    assert figures.read(spark).collect() == []
    for i in range(8):
        for _ in range(2):  # a repeated batch replaces itself
            figures.add(spark.createDataFrame([("a", 1, i), (None, 1, -i)], "k string, n bigint, top bigint"), i)
        assert table_rows(figures.read(spark)) == multiset([("a", i + 1, i), (None, i + 1, 0)])
    assert sorted(os.listdir(f"{folder}/figures_folded")) == ["upto=2", "upto=5"] and figures.stored(spark).count() == 6


def test_messages_land_once(spark, tables, folder):
    records = spark.read.parquet(f"{tables}/reading_messages.parquet").select(*schemas.MESSAGES.fieldNames())
    wanted = table_rows(records.dropDuplicates(["topic", "msg_partition", "msg_offset"]))
    root = f"{folder}/once"
    for _ in in_pieces(spark, tables, folder):
        monitoring.messages_once(spark, folder, root=root)
    records.write.mode("append").parquet(f"{folder}/reading_messages.parquet")  # the same export again
    assert table_rows(monitoring.messages_once(spark, folder, root=root)) == wanted


def plain_matches(spark, path):
    originals = collections.defaultdict(list)
    for at, partition, offset, tag, *reading in decoded_messages(spark, path):
        if tag is not None:
            originals[tag, *map(norm, reading)].append((at, partition, offset))
    found = {}
    for at, partition, offset, tag, *reading in decoded_messages(spark, path, RETRY_TOPIC):
        if tag is not None:
            near = [o for o in originals[tag, *map(norm, reading)] if abs(o[0] - at) <= DAY]
            found[partition, offset] = min(near)[1:] if near else (None, None)
    return found


def check_retries(spark, found, path):
    matches = plain_matches(spark, path)
    assert {(r["msg_partition"], r["msg_offset"]): (r["original_partition"], r["original_offset"]) for r in found} == matches and len(found) == len(matches)
    from vigil.operators import evaluate as ev

    alone = [r for r in found if r["original_offset"] is None]
    readings = spark.createDataFrame([(r["msg_partition"], r["msg_offset"], r["tagName"], r["dataTime"], r["value"]) for r in alone], "p int, o bigint, tagName string, dataTime bigint, value double")
    wanted = {(r["p"], r["o"]): (r["isAlarm"], r["reason"]) for r in ev.evaluate(readings, batch._rule_set(spark, path)).collect()}
    assert {(r["msg_partition"], r["msg_offset"]): (r["isAlarm"], r["reason"]) for r in alone} == wanted
    assert all(r["isAlarm"] is None and r["reason"] is None for r in found if r["original_offset"] is not None)


def test_retries_of_the_tables(spark, tables, folder):
    for _ in in_pieces(spark, tables, folder):
        found = monitoring.retried_readings(spark, folder, root=f"{folder}/retries")
        check_retries(spark, found.collect(), folder)


def test_unmatched_retries_are_delivered_once(spark, folder):
    root = f"{folder}/retries"
    write_table(spark, folder, "rule_store", store_rows({"t": "x>6"}), schemas.RULE_STORE)
    add = lambda *rows: write_table(spark, folder, "reading_messages", [(topic, 0, n, ts(60 * hour), None, message("t", value, 1)) for topic, n, hour, value in rows], schemas.MESSAGES)
    run = lambda: {r["msg_offset"]: (r["original_offset"], r["isAlarm"]) for r in monitoring.retried_readings(spark, folder, root=root).collect()}
    add((RETRY_TOPIC, 1, 30, 7.0), (TOPIC, 9, 6, 7.0), (TOPIC, 8, 5, 7.0), (RETRY_TOPIC, 2, 30, 8.0), (RETRY_TOPIC, 2, 30, 8.0), (RETRY_TOPIC, 3, 30, None), (TOPIC, 7, 54, "NaN"))
    assert run() == {1: (9, None), 2: (None, True), 3: (None, False)}
    assert run() == run()
    add((TOPIC, 20, 40, 8.0), (RETRY_TOPIC, 4, 90, 9.0), (RETRY_TOPIC, 5, 31, "NaN"))
    assert run() == {1: (9, None), 2: (20, None), 3: (None, False), 4: (None, True), 5: (7, None)}
    assert [r["value"] for r in files.read_alarm_store(spark, root).orderBy("value").collect()] == [8.0, 9.0]
    assert files.read_verdicts(spark, root).count() == 3


def test_retries_are_matched_once_for_each_batch(spark, folder, monkeypatch):
    root, calls, match = f"{folder}/retries", [], monitoring.retry_ops.originals_of
    monkeypatch.setattr(monitoring.retry_ops, "originals_of", lambda *args: calls.append(args) or match(*args))
    write_table(spark, folder, "rule_store", store_rows({"t": "x>6"}), schemas.RULE_STORE)
    run = lambda: {(r["msg_partition"], r["msg_offset"], r["original_offset"], r["isAlarm"]) for r in monitoring.retried_readings(spark, folder, root=root).collect()}
    add = lambda *rows: write_table(spark, folder, "reading_messages", [(topic, p, n, ts(60 * hour), None, text) for topic, p, n, hour, text in rows], schemas.MESSAGES)
    # Batches without a message of the two topics, and with messages made up so that none can be decoded.
    add(("other", 0, 1, 99, message("t", 7.0)))
    assert run() == set() and len(calls) == 1
    add((RETRY_TOPIC, 0, 1, 99, "{"), (TOPIC, 0, 2, 99, None), (RETRY_TOPIC, 0, 3, 99, message("", 7.0)))
    assert run() == set()
    add((TOPIC, 0, 4, 1, message("t", 7.0)), (RETRY_TOPIC, 0, 5, 2, message("t", 7.0)), (RETRY_TOPIC, None, None, 3, message("t", None)), (RETRY_TOPIC, 0, 6, 50, message("t", 8.0)))
    calls.clear()
    assert run() == {(0, 5, 4, None), (None, None, None, None), (0, 6, None, True)}
    assert len(calls) == 1
