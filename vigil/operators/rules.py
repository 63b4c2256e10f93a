"""Operators over the rule store: one rule per tag, its status, its versions.

The store is a key-value dump; rules live under ``rule:<tagName>`` with the
rule text written as a JSON string literal. Rule writes (``rule_changes``)
carry an explicit ``seq``; the write with the greatest ``seq`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.functions.codecs import (
    RULE_KEY_PREFIX,
    json_string_literal,
    rule_key,
    tag_of_rule_key,
    to_json_string_literal,
)
from vigil.functions.rule_columns import compile_rules_udf


def load_rules(store: DataFrame) -> DataFrame:
    """One row per ``rule:`` key: ``tagName`` (key minus prefix) and decoded ``rule``.

    The prefix test is case-sensitive and pushed to the scan. A value that is
    not one JSON string literal decodes to a null rule.
    """
    return store.where(F.col("key").startswith(RULE_KEY_PREFIX)).select(
        tag_of_rule_key(F.col("key")).alias("tagName"),
        json_string_literal(F.col("value")).alias("rule"),
    )


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``invalid_rule`` or ``non_boolean_rule``) to each rule.

    Rule text is parsed, never executed.
    """
    return rules.withColumn("status", compile_rules_udf(F.col("rule"))["status"])


def _distinct_changes(changes: DataFrame) -> DataFrame:
    """Rule writes with exact repeats counted once."""
    return changes.select("seq", "tagName", "rule", "changed_at").dropDuplicates()


def upsert_rules(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge rule writes into the store's rules: per tag, the write with the greatest seq.

    Store rules count as writes with seq 0. The aggregation is a ``max`` over a
    struct, so it combines map-side and a tag with many writes is not a hot spot.
    """
    writes = rules.select("tagName", F.lit(0).cast("bigint").alias("seq"), "rule").unionByName(
        changes.select("tagName", "seq", "rule")
    )
    return (
        writes.groupBy("tagName")
        .agg(F.max(F.struct("seq", "rule")).alias("w"))
        .select("tagName", F.col("w.rule").alias("rule"), F.col("w.seq").alias("seq"))
    )


def export_rule_store(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The store's full key-value content after applying the rule writes.

    Keys outside the rule space keep their bytes; a rule whose winning write is
    the stored one keeps its key and value bytes; a rule set by a change is
    written under ``rule:<tagName>`` as a JSON string literal.
    """
    is_rule = F.col("key").startswith(RULE_KEY_PREFIX)
    other = store.where(~is_rule | F.col("key").isNull()).select("key", "value")
    stored = store.where(is_rule).select(
        tag_of_rule_key(F.col("key")).alias("tagName"),
        F.lit(0).cast("bigint").alias("seq"),
        json_string_literal(F.col("value")).alias("rule"),
        F.col("key"),
        F.col("value"),
    )
    written = changes.select(
        "tagName", "seq", "rule", F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")
    )
    winners = (
        stored.unionByName(written)
        .groupBy("tagName")
        .agg(F.max(F.struct("seq", "rule", "key", "value")).alias("w"))
    )
    merged = winners.select(
        F.coalesce(F.col("w.key"), rule_key(F.col("tagName"))).alias("key"),
        F.when(F.col("w.seq") == 0, F.col("w.value"))
        .otherwise(to_json_string_literal(F.col("w.rule")))
        .alias("value"),
    )
    return other.unionByName(merged)


def rule_history(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every tag's rule with the interval it was in force.

    Store rules are seq 0 with an open start; each distinct change starts at
    its ``changed_at``; a version ends where the tag's next version (by seq)
    starts.
    """
    versions = rules.select(
        "tagName",
        F.lit(0).cast("bigint").alias("seq"),
        "rule",
        F.lit(None).cast("timestamp").alias("valid_from"),
    ).unionByName(_distinct_changes(changes).select("tagName", "seq", "rule", F.col("changed_at").alias("valid_from")))
    by_seq = Window.partitionBy("tagName").orderBy("seq")
    return versions.withColumn("valid_to", F.lead("valid_from").over(by_seq))
