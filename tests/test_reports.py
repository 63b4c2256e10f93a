"""Laws that tie the reports to the alarm service's outputs."""

import os

import pytest
from pyspark.sql import functions as F

from vigil.plans import batch
from vigil.sources import tables as src


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_reject_report_and_verdicts_account_for_every_message(spark, tables):
    sf001 = tables
    evaluated = batch._evaluated_messages(spark, sf001)
    verdicts = evaluated.where("reason IS NULL").count()
    report = {r.reason: (r.rejects, r.tags) for r in batch.reject_report(spark, sf001).collect()}
    topic = src.read_messages(spark, src.table_path(sf001, "reading_messages"), "plant.readings.v1").count()
    assert sum(n for n, _ in report.values()) + verdicts == topic
    assert report["malformed"][1] == 0 and report["missing_tag"][1] == 0


def test_tag_output_counts_balance(spark, tables):
    sf001 = tables
    counts = batch.tag_output_counts(spark, sf001)
    assert counts.where("readings != verdicts + rejected OR alarms > verdicts").count() == 0
    assert counts.select("tagName").distinct().count() == counts.count()


def test_rule_coverage_counts_every_reading_of_a_named_tag(spark, tables):
    sf001 = tables
    coverage = batch.rule_coverage(spark, sf001)
    readings = src.read_tag_readings(spark, src.table_path(sf001, "tag_readings"))
    named = readings.where("tagName IS NOT NULL AND tagName != ''").count()
    assert coverage.agg(F.sum("readings")).first()[0] == named
    assert {r.status for r in coverage.collect()} <= {"ok", "invalid_rule", "non_boolean_rule", "no_rule"}


def test_rule_change_impact_matches_separate_evaluations(spark, sf001):
    from vigil.operators import evaluate as ev
    from vigil.operators import rules as rule_ops

    impact = {r.tagName: r for r in batch.rule_change_impact(spark, sf001).collect()}
    old = batch._rules(spark, sf001)
    new = rule_ops.upsert_rules(old, batch._changes(spark, sf001)).drop("seq")
    readings = batch._readings(spark, sf001)
    for rules, column in ((old, "old_alarms"), (new, "new_alarms")):
        counts = dict(
            ev.evaluate(readings, ev.compile_rule_set(rules)).where("isAlarm").groupBy("tagName").count().collect()
        )
        for tag, row in impact.items():
            assert getattr(row, column) == counts.get(tag, 0), (tag, column)
    assert all((r.old_rule is None) != (r.new_rule is None) or r.old_rule != r.new_rule for r in impact.values())


def test_consumer_lag_uses_the_latest_commit(spark, sf001):
    lag = {r.msg_partition: r for r in batch.consumer_lag(spark, sf001).collect()}
    positions = {
        r.msg_partition: r.next_offset
        for r in batch.committed_positions(spark, sf001).where("group_id = 'alarm-eval'").collect()
    }
    for partition, row in lag.items():
        assert row.position == positions.get(partition)
        assert (row.pending is None) == (row.position is None)
