"""Verdicts against a brute-force evaluator built on Python's own parser.

The rule text is respelled into Python syntax and walked with ``ast``; the
walker implements the verdict semantics directly (IEEE doubles, NaN above
every number, null as -Infinity for direct comparison operands, three-valued
logic), sharing nothing with the Spark evaluators but the rule status.
"""

import ast
import math
import os
import re

import pytest
from vigil.operators import evaluate as ev

_CMP = {ast.Lt: "<", ast.LtE: "<=", ast.Gt: ">", ast.GtE: ">=", ast.Eq: "==", ast.NotEq: "!="}


def to_python(rule):
    text = rule.replace("math.", "").replace("&&", " and ").replace("||", " or ")
    return re.sub(r"!(?!=)", " not ", text).strip()


def key(v):
    return (1, 0.0) if math.isnan(v) else (0, v)


def compare(op, a, b):
    if a is None or b is None:
        return None
    if isinstance(a, bool):
        return (a == b) if op == "==" else (a != b)
    ka, kb = key(a), key(b)
    return {"<": ka < kb, "<=": ka <= kb, ">": ka > kb, ">=": ka >= kb, "==": ka == kb, "!=": ka != kb}[op]


def direct_operands_only(tree):
    ok = True
    for node in ast.walk(tree):
        for child in ast.iter_child_nodes(node):
            if isinstance(child, ast.Name) and child.id == "x" and not isinstance(node, ast.Compare):
                ok = False
    return ok


def call(name, args):
    if any(a is None for a in args) and name not in ("least", "greatest"):
        return None
    if name == "abs":
        return abs(args[0])
    if name == "sqrt":
        return math.sqrt(args[0]) if args[0] >= 0 else math.nan
    if name in ("log", "log10"):
        if math.isnan(args[0]):
            return math.nan
        if args[0] <= 0:
            return None
        return math.log(args[0]) if name == "log" else math.log10(args[0])
    if name in ("sin", "cos", "tan"):
        return getattr(math, name)(args[0]) if math.isfinite(args[0]) else math.nan
    if name == "pow":
        try:
            return math.pow(*args)
        except OverflowError:
            return math.inf
    present = [a for a in args if a is not None]
    if not present:
        return None
    pick = min if name == "least" else max
    return pick(present, key=key)


def walk(node, x):
    if isinstance(node, ast.Expression):
        return walk(node.body, x)
    if isinstance(node, ast.Constant):
        return node.value if isinstance(node.value, bool) else float(node.value)
    if isinstance(node, ast.Name):
        return {"x": x, "true": True, "false": False}[node.id]
    if isinstance(node, ast.UnaryOp):
        v = walk(node.operand, x)
        if v is None:
            return None
        return (not v) if isinstance(node.op, ast.Not) else -v
    if isinstance(node, ast.BoolOp):
        values = [walk(v, x) for v in node.values]
        if isinstance(node.op, ast.And):
            return False if False in values else (None if None in values else True)
        return True if True in values else (None if None in values else False)
    if isinstance(node, ast.Compare):
        left = walk(node.left, x)
        assert len(node.ops) == 1
        return compare(_CMP[type(node.ops[0])], left, walk(node.comparators[0], x))
    if isinstance(node, ast.BinOp):
        a, b = walk(node.left, x), walk(node.right, x)
        if a is None or b is None:
            return None
        if isinstance(node.op, ast.Add):
            return a + b
        if isinstance(node.op, ast.Sub):
            return a - b
        if isinstance(node.op, ast.Mult):
            return a * b
        if isinstance(node.op, ast.Div):
            return a / b
        return math.fmod(a, b) if math.isfinite(a) else math.nan
    if isinstance(node, ast.Call):
        return call(node.func.id, [walk(a, x) for a in node.args])
    raise AssertionError(ast.dump(node))


def brute_force_verdict(rule, value):
    tree = ast.parse(to_python(rule), mode="eval")
    if value is None:
        if not direct_operands_only(tree):
            return None
        value = -math.inf
    return walk(tree, value)


def test_brute_force_on_unusual_rules(spark):
    rules = ["sqrt(x)>1", "x%3==1", "least(x,5)<greatest(10,x)", "log(x)<1||x>5", "!(x<=20)&&x!=25", "x*1.8+32>100",
             "pow(x,2)>=4", "tan(x)>0", "-x>=-5&&x>0", "x/4>0.5", "x==4||x!=5&&x>=25", "(x>1)==(x<=20)", "x>-1",
             "!(x>1&&x<5||x==20)", "x<=4&&x>=4", "true&&x!=25"]
    values = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.0, -4.0, 4.0, 5.0, 25.0, 20.0, 1e308]
    readings = [(f"t{i}", j, v) for i in range(len(rules)) for j, v in enumerate(values)]
    modes = ({}, {"max_frequent_shapes": 0}, {"max_frequent_shapes": 0, "interval_rules": False})
    for native in modes:
        rule_set = ev.compile_rule_set(
            spark.createDataFrame([(f"t{i}", r) for i, r in enumerate(rules)], "tagName string, rule string"), **native
        )
        out = ev.evaluate(spark.createDataFrame(readings, "tagName string, dataTime bigint, value double"), rule_set)
        for r in out.collect():
            rule = rules[int(r.tagName[1:])]
            expected = brute_force_verdict(rule, values[r.dataTime])
            assert (r.isAlarm if r.reason is None else None) == expected, (rule, values[r.dataTime], native)


def test_very_long_arithmetic_rules(spark):
    """Rules too long for one expression: a sum of 1,000 terms, and 200 alternatives."""
    rules = [("sum", "x" + "+1" * 1000 + ">1005"), ("any", "||".join(f"x*2=={2 * i}" for i in range(200))), ("short", "x*2>9")]
    readings = [(tag, i, v) for tag, _ in rules for i, v in enumerate([None, 5.0, 5.5, 6.0, 199.0, 200.0])]
    out = ev.evaluate(
        spark.createDataFrame(readings, "tagName string, dataTime bigint, value double"),
        ev.compile_rule_set(spark.createDataFrame(rules, "tagName string, rule string")),
    ).collect()
    got = {tag: [r.isAlarm for r in sorted(out, key=lambda r: r.dataTime) if r.tagName == tag] for tag, _ in rules}
    assert got == {
        "sum": [None, False, True, True, True, True],
        "any": [None, True, False, True, True, False],
        "short": [None, True, True, True, True, True],
    }
