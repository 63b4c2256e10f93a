import json

from pyspark.sql import functions as F

from tests.helpers import table_rows
from vigil.operators import rules as rule_ops

STORE = "key string, value string"
CHANGES = "seq bigint, tagName string, rule string, changed_at timestamp"


def make(spark):
    store = spark.createDataFrame(
        [
            ("rule:a", json.dumps("x>1")),
            ("rule:b", "x>2"),  # plain text: not a JSON string literal
            ("rule:c:d", json.dumps("x<é")),
            ("Rule:a", json.dumps("x>9")),
            ("lock:eval:0", json.dumps("8")),
            ("rule:keep", ' "x>5" '),
        ],
        STORE,
    )
    changes = spark.createDataFrame(
        [
            (1, "a", "x>10", None),
            (1, "a", "x>10", None),
            (3, "a", "x>30", None),
            (2, "new", "x>2", None),
            (4, "b", "bad rule", None),
        ],
        CHANGES,
    ).withColumn("changed_at", F.to_timestamp(F.concat(F.lit("2025-03-0"), (F.col("seq") + 3).cast("string"))))
    return store, changes


def test_load_rules_reads_only_the_rule_key_space(spark):
    store, _ = make(spark)
    got = sorted(tuple(r) for r in rule_ops.load_rules(store).collect())
    assert got == [("a", "x>1"), ("b", None), ("c:d", "x<é"), ("keep", "x>5")]


def test_upsert_keeps_the_last_write_and_is_idempotent(spark):
    store, changes = make(spark)
    rules = rule_ops.load_rules(store)
    merged = rule_ops.upsert_rules(rules, changes)
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("a", "x>30", 3),
        ("b", "bad rule", 4),
        ("c:d", "x<é", 0),
        ("keep", "x>5", 0),
        ("new", "x>2", 2),
    ]
    again = rule_ops.upsert_rules(merged.drop("seq"), changes)
    assert sorted(r.rule for r in again.collect()) == sorted(r.rule for r in merged.collect())
    shuffled = rule_ops.upsert_rules(rules, changes.orderBy(F.rand(7)).repartition(3))
    assert table_rows(shuffled) == table_rows(merged)


def test_export_loads_back_as_the_merged_rules(spark):
    store, changes = make(spark)
    exported = rule_ops.export_rule_store(store, changes)
    keys = [r.key for r in exported.collect()]
    assert len(keys) == len(set(keys))
    assert {"Rule:a", "lock:eval:0"} <= set(keys)
    assert dict((r.key, r.value) for r in exported.collect())["rule:keep"] == ' "x>5" '
    merged = rule_ops.upsert_rules(rule_ops.load_rules(store), changes).drop("seq")
    assert table_rows(rule_ops.load_rules(exported)) == table_rows(merged)


def test_history_ends_each_version_where_the_next_starts(spark):
    store, changes = make(spark)
    history = rule_ops.rule_history(rule_ops.load_rules(store), changes)
    a = [(r.seq, r.rule, r.valid_from is None, r.valid_to is None) for r in history.where("tagName = 'a'").orderBy("seq").collect()]
    assert a == [(0, "x>1", True, False), (1, "x>10", False, False), (3, "x>30", False, True)]
    current = history.where(F.col("valid_to").isNull()).select("tagName", "rule", "seq")
    assert table_rows(current) == table_rows(rule_ops.upsert_rules(rule_ops.load_rules(store), changes))
