"""Evaluate readings against their tags' rules.

The rule table is compiled once (parsed on the rule side only), measured, and
joined to the readings by exact tag name. Each reading then gets a verdict
from a native expression: one ``CASE`` arm per rule shape, reading that rule's
numbers from its ``params`` array, or, for rare shapes that only compare ``x``
with literals, a test whether ``x`` lies in the rule's firing intervals.
Readings are never shuffled for evaluation when the rule table is broadcast.

Reasons a reading gets no verdict, in order: ``missing_tag`` (null or empty
tag), ``no_rule`` (no ``rule:`` key for the tag), the rule's status when it
is not ``ok`` (``invalid_rule``, ``non_boolean_rule``) and ``null_verdict``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from vigil.functions.codecs import MISSING_TAG
from vigil.functions.rule_columns import (
    bind_x,
    compile_rules_udf,
    intervals_column,
    intervals_expression,
    shape_steps,
)
from vigil.functions.rule_language import OK
from vigil.operators.joins import SideSize, maybe_broadcast, measure, text_width

NO_RULE = "no_rule"
NULL_VERDICT = "null_verdict"

# The arms of one projection hold at most TOKEN_BUDGET postfix tokens: the
# generated code must stay small enough for the JVM to compile it to machine
# code, or every row slows down. The most frequent shapes (at most
# MAX_FREQUENT_SHAPES, of at most MAX_ARM_TOKENS tokens each) come first. All
# other shapes with arithmetic follow in as many projections as they need.
MAX_FREQUENT_SHAPES = 32
MAX_ARM_TOKENS = 48
TOKEN_BUDGET = 384

_R = "_r_"  # prefix of rule-side columns while joined to readings


@dataclass
class RuleSet:
    """A compiled rule table ready to be joined to readings.

    ``table`` has one row per rule with the join key ``_r_tag``; ``shapes``
    lists the shapes that have an arm, grouped by projection. Arms are numbered
    from 1 through all groups.
    """

    table: DataFrame
    shapes: list[list[str]]
    size: SideSize
    extra: tuple[str, ...] = ()

    def join_side(self, **limits) -> DataFrame:
        return maybe_broadcast(self.table, self.size, **limits)


def compile_rules(rules: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add the compiled form ``c`` (status, shape, params, intervals) to each rule."""
    return rules.select("tagName", "rule", *extra, compile_rules_udf(F.col("rule")).alias("c"))


def compile_rule_set(
    rules: DataFrame,
    max_frequent_shapes: int = MAX_FREQUENT_SHAPES,
    token_budget: int = TOKEN_BUDGET,
    extra: tuple[str, ...] = (),
    max_arm_tokens: int = MAX_ARM_TOKENS,
    interval_rules: bool = True,
) -> RuleSet:
    """Compile ``(tagName, rule)`` rows into a :class:`RuleSet`."""
    compiled = compile_rules(rules, extra)
    return rule_set_of(compiled, max_frequent_shapes, token_budget, extra, max_arm_tokens, interval_rules)


def rule_set_of(
    compiled: DataFrame,
    max_frequent_shapes: int = MAX_FREQUENT_SHAPES,
    token_budget: int = TOKEN_BUDGET,
    extra: tuple[str, ...] = (),
    max_arm_tokens: int = MAX_ARM_TOKENS,
    interval_rules: bool = True,
) -> RuleSet:
    """Build a :class:`RuleSet` from rules already compiled by :func:`compile_rules`.

    One small job over the rule table measures it and counts the rules of each
    usable shape. Only shape strings reach the driver: the most frequent ones,
    and all with arithmetic, whose number is that of differently built rules,
    not of tags.
    """
    # A rollup gives the row count and bytes of the whole table (grouping id 1)
    # and the rule count of each usable shape.
    def elements(c: str) -> Column:
        return F.coalesce(F.size(c), F.lit(0))

    width = text_width("tagName", "rule") + F.lit(8) * elements("c.params") + F.lit(20) * elements("c.ivl_lo")
    has_intervals = F.col("c.ivl_lo").isNotNull() & F.lit(interval_rules)
    by_frequency = Window.partitionBy("total", "needs_arm", "short").orderBy(F.desc("n"), "shape")
    stats = (
        compiled.select(
            F.when(F.col("c.status") == OK, F.col("c.shape")).alias("shape"),
            has_intervals.alias("has_intervals"),
            width.alias("w"),
        )
        .rollup("shape")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("w").alias("b"),
            (F.grouping_id() == 1).alias("total"),
            (~F.bool_and("has_intervals")).alias("needs_arm"),
        )
        .where(F.col("total") | F.col("shape").isNotNull())
        .withColumn("short", F.size(F.split("shape", " ")) <= max_arm_tokens)
        .withColumn("place", F.row_number().over(by_frequency))
        .where(F.col("total") | F.col("needs_arm") | (F.col("short") & (F.col("place") <= max_frequent_shapes)))
        .orderBy(F.desc("total"), F.desc("n"), "shape")
        .collect()
    )
    size = SideSize(int(stats[0]["n"]), int(stats[0]["b"] or 0)) if stats else SideSize(0, 0)
    shapes = _arm_groups(stats[1:], max_frequent_shapes, token_budget)
    arm = F.array_position(F.array(*[F.lit(s) for group in shapes for s in group]).cast("array<string>"), F.col("c.shape"))
    arm = F.when((F.col("c.status") == OK) & (arm > 0), arm)
    by_intervals = (F.col("c.status") == OK) & arm.isNull()
    table = compiled.select(
        F.col("tagName").alias(f"{_R}tag"),
        F.lit(True).alias(f"{_R}found"),
        F.col("rule").alias(f"{_R}rule"),
        *[F.col(c).alias(f"{_R}{c}") for c in extra],
        F.col("c.status").alias(f"{_R}status"),
        arm.alias(f"{_R}arm"),
        F.col("c.params").alias(f"{_R}params"),
        F.when(by_intervals, intervals_column(F.col("c.ivl_lo"), F.col("c.ivl_hi"), F.col("c.ivl_flags"))).alias(
            f"{_R}intervals"
        ),
        F.col("c.nan_fires").alias(f"{_R}nan_fires"),
        F.col("c.cmp_only").alias(f"{_R}cmp_only"),
    )
    return RuleSet(table, shapes, size, extra)


def _arm_groups(stats: list[Row], max_frequent_shapes: int, token_budget: int) -> list[list[str]]:
    """Deal shapes, the most frequent ones first, to projections of at most ``token_budget`` tokens.

    Only the first projection takes shapes that have intervals as well. A shape
    longer than the budget gets a projection of its own.
    """
    first: list[str] = []
    later: list[list[str]] = []
    used, used_later = 0, token_budget
    for row in stats:
        tokens = row["shape"].count(" ") + 1
        if row["short"] and len(first) < max_frequent_shapes and used + tokens <= token_budget:
            first.append(row["shape"])
            used += tokens
        elif row["needs_arm"]:
            if used_later + tokens > token_budget:
                later.append([])
                used_later = 0
            later[-1].append(row["shape"])
            used_later += tokens
    return [first, *later] if first else later


def tag_matches(readings_tag: Column, rule_tag: Column) -> Column:
    """Exact, case-sensitive tag equality; an empty tag matches nothing."""
    return (readings_tag == rule_tag) & (readings_tag != F.lit(""))


def _with_verdicts(joined: DataFrame, rule_set: RuleSet, value: Column) -> DataFrame:
    """Add ``_verdict`` to readings that are joined to their rules; null where there is none."""
    arm, params, verdict = F.col(f"{_R}arm"), F.col(f"{_R}params"), F.col("_verdict")
    needs_value = ~F.col(f"{_R}cmp_only")
    usable = (F.col(f"{_R}status") == OK) & ~(value.isNull() & needs_value)
    found = joined.withColumn("_x", bind_x(value, F.col(f"{_R}cmp_only"))).withColumn("_verdict", F.lit(None).cast("boolean"))
    number = 0
    for group in rule_set.shapes:
        arms = F.when(~usable, F.lit(None).cast("boolean"))
        for shape in group:
            number += 1
            steps, last = shape_steps(shape, params, F.col("_x"), TOKEN_BUDGET, f"_step{number}_")
            for step in steps:
                found = found.select("*", *[F.when(usable & (arm == number), c).alias(name) for name, c in step.items()])
            arms = arms.when(arm == number, last)
        found = found.withColumn("_verdict", F.when(verdict.isNotNull(), verdict).otherwise(arms))
    # The test of intervals cannot be compiled into whole-stage code. Reading
    # ``_verdict`` twice keeps each projection from being merged into the one
    # before, so the scan, the join and the arms stay compiled.
    intervals = F.col(f"{_R}intervals")
    inside = intervals_expression(intervals, F.col(f"{_R}nan_fires"), F.col("_x"))
    return found.withColumn(
        "_verdict", F.when(verdict.isNotNull(), verdict).when(usable & intervals.isNotNull(), inside)
    )


def evaluate(
    readings: DataFrame,
    rule_set: RuleSet,
    tag: str = "tagName",
    value: str = "value",
    prior_reason: str | None = None,
    condition: Callable[[DataFrame, DataFrame], Column] | None = None,
    **limits,
) -> DataFrame:
    """Add ``rule``, ``isAlarm`` and ``reason`` to every reading.

    One output row per input row: the join is a left join and at most one rule
    matches a reading (tags are unique among rules; ``condition`` may narrow
    the match further, e.g. to the rule version in force). A reading whose
    ``prior_reason`` column is set keeps that reason. ``isAlarm`` is null
    exactly when ``reason`` is set.
    """
    side = rule_set.join_side(**limits)
    on = tag_matches(readings[tag], side[f"{_R}tag"])
    if condition is not None:
        on = on & condition(readings, side)
    joined = readings.join(side, on, "left")
    status = F.col(f"{_R}status")
    with_verdict = _with_verdicts(joined, rule_set, F.col(value))
    arms = [] if prior_reason is None else [(F.col(prior_reason).isNotNull(), F.col(prior_reason))]
    arms += [
        (F.col(tag).isNull() | (F.col(tag) == ""), F.lit(MISSING_TAG)),
        (F.col(f"{_R}found").isNull(), F.lit(NO_RULE)),
        (status != OK, status),
        (F.col("_verdict").isNull(), F.lit(NULL_VERDICT)),
    ]
    reason = F.when(*arms[0])
    for cond, val in arms[1:]:
        reason = reason.when(cond, val)
    return with_verdict.select(
        *[c for c in readings.columns if c != prior_reason],
        *[F.col(f"{_R}{c}").alias(c) for c in rule_set.extra],
        F.col(f"{_R}rule").alias("rule"),
        F.when(reason.isNull(), F.col("_verdict")).alias("isAlarm"),
        reason.alias("reason"),
    )


def lookup_rules(readings: DataFrame, rules: DataFrame, **limits) -> DataFrame:
    """Attach each reading's rule text by exact tag; null when the tag has none."""
    size = measure(rules, text_width("tagName", "rule"))
    renamed = rules.select(F.col("tagName").alias(f"{_R}tag"), F.col("rule").alias(f"{_R}rule"))
    side = maybe_broadcast(renamed, size, **limits)
    joined = readings.join(side, tag_matches(readings["tagName"], side[f"{_R}tag"]), "left")
    return joined.select(*readings.columns, F.col(f"{_R}rule").alias("rule"))


def drop_unruled(readings: DataFrame, rules: DataFrame, **limits) -> DataFrame:
    """Keep readings whose tag has a rule key, each once; drop the rest."""
    size = measure(rules, text_width("tagName"))
    side = maybe_broadcast(rules.select(F.col("tagName").alias(f"{_R}tag")), size, **limits)
    return readings.join(side, tag_matches(readings["tagName"], side[f"{_R}tag"]), "left_semi")


def range_alarm(readings: DataFrame, lo: float, hi: float) -> DataFrame:
    """The band rule ``hi>x&&x>lo``: true strictly inside the band, never null.

    A null value acts as -Infinity and NaN lies above every number, so both
    are outside any finite band.
    """
    x = F.coalesce(F.col("value"), F.lit(float("-inf")))
    return readings.select("tagName", "dataTime", "value", ((x > F.lit(lo)) & (x < F.lit(hi))).alias("isAlarm"))


def results(evaluated: DataFrame) -> DataFrame:
    """Verdict records of successfully evaluated readings, true and false."""
    return evaluated.where(F.col("reason").isNull()).select("tagName", "isAlarm", "dataTime")


def alarms(evaluated: DataFrame) -> DataFrame:
    """Alarm snapshots: one per reading whose rule fired, with the rule text as stored."""
    return evaluated.where(F.col("isAlarm")).select("tagName", "rule", "dataTime", "value")


def rejected(evaluated: DataFrame) -> DataFrame:
    """Readings that got no verdict, with the reason."""
    return evaluated.where(F.col("reason").isNotNull()).select("tagName", "dataTime", "value", "reason")
