"""Spark columns that classify, compile and evaluate alarm rules.

Rules are data, so a reading's verdict cannot be one fixed expression. Rules
that differ only in their numbers share one *shape*. Two kinds of native
expressions cover every usable rule:

* the expression of a shape, which reads the rule's numbers from its
  ``params`` array;
* for rules that only compare ``x`` with literals, also a membership test in
  the rule's precomputed set of firing intervals (``exists``), so that rare
  shapes of this kind need no expression of their own.

Only the rule table passes through Python (one Arrow batch at a time, to parse
rule text); readings never do.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from vigil.functions import rule_language
from vigil.functions.rule_language import compile_rule_text

# The rule compiler runs in Python workers. Ship its two modules with the UDF,
# so executors need not have this package installed.
cloudpickle.register_pickle_by_value(rule_language)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPILED_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("shape", T.StringType()),
        T.StructField("params", T.ArrayType(T.DoubleType())),
        T.StructField("cmp_only", T.BooleanType()),
        T.StructField("ivl_lo", T.ArrayType(T.DoubleType())),
        T.StructField("ivl_hi", T.ArrayType(T.DoubleType())),
        T.StructField("ivl_flags", T.ArrayType(T.IntegerType())),
        T.StructField("nan_fires", T.BooleanType()),
    ]
)

INTERVALS_TYPE = "array<struct<lo:double,hi:double,flags:int>>"


@pandas_udf(COMPILED_TYPE)
def compile_rules_udf(rules: pd.Series) -> pd.DataFrame:
    """Parse a batch of rule texts into status, shape, params and intervals."""
    rows, seen = [], {}
    for text in rules:
        if text is None or (isinstance(text, float) and math.isnan(text)):
            text = None
        c = seen.get(text)
        if c is None:
            c = seen[text] = compile_rule_text(text)
        rows.append(
            (
                c.status,
                c.shape,
                None if c.params is None else list(c.params),
                c.cmp_only,
                None if c.intervals is None else [i[0] for i in c.intervals],
                None if c.intervals is None else [i[1] for i in c.intervals],
                None if c.intervals is None else [i[2] for i in c.intervals],
                c.nan_fires,
            )
        )
    return pd.DataFrame(rows, columns=[f.name for f in COMPILED_TYPE.fields])


def bind_x(value: Column, cmp_only: Column | bool) -> Column:
    """The value bound to ``x``: a null reading acts as -Infinity in comparisons."""
    minus_inf = F.lit(float("-inf"))
    if isinstance(cmp_only, bool):
        return F.coalesce(value, minus_inf) if cmp_only else value
    return F.when(cmp_only, F.coalesce(value, minus_inf)).otherwise(value)


_BINARY = {
    "+": lambda a, b: a + b,
    "-": lambda a, b: a - b,
    "*": lambda a, b: a * b,
    "/": lambda a, b: a / b,
    "%": lambda a, b: a % b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "&&": lambda a, b: a & b,
    "||": lambda a, b: a | b,
    "pow": F.pow,
}

_UNARY = {
    "neg": lambda a: -a,
    "!": lambda a: ~a,
    "abs": F.abs,
    "sqrt": F.sqrt,
    "log": F.ln,
    "log10": F.log10,
    "sin": F.sin,
    "cos": F.cos,
    "tan": F.tan,
}


def shape_steps(
    shape: str, params: Column, x: Column, max_tokens: int, prefix: str
) -> tuple[list[dict[str, Column]], Column]:
    """Build the native expression of one rule shape, in steps if it is long.

    ``#`` tokens read ``params[0]``, ``params[1]``, ... in order, so every rule
    of the shape shares this expression and differs only in its numbers.

    No expression grows beyond about ``max_tokens`` tokens. Where one would,
    its operands become columns of their own, with names that start with
    ``prefix``. Returns these columns, grouped into steps that each need only
    the steps before, and the expression that is left to evaluate after them.
    """
    steps: list[dict[str, Column]] = []
    stack: list[tuple[Column, int, int]] = []  # expression, its tokens, the steps it needs

    def stored(part: Column, tokens: int, needs: int) -> tuple[Column, int, int]:
        if tokens == 1:
            return part, tokens, needs
        if needs == len(steps):
            steps.append({})
        name = f"{prefix}{needs}_{len(steps[needs])}"
        steps[needs][name] = part
        # Spark merges a projection into the next one unless that reads a column twice.
        return F.when(F.col(name).isNotNull(), F.col(name)), 1, needs + 1

    def combine(count: int, build: Callable[..., Column]) -> None:
        operands = stack[-count:]
        del stack[-count:]
        if sum(tokens for _, tokens, _ in operands) >= max_tokens:
            operands = [stored(*operand) for operand in operands]
        stack.append(
            (
                build(*(part for part, _, _ in operands)),
                1 + sum(tokens for _, tokens, _ in operands),
                max(needs for _, _, needs in operands),
            )
        )

    next_param = 0
    for token in shape.split(" "):
        if token == "#":
            stack.append((params[next_param], 1, 0))
            next_param += 1
        elif token == "x":
            stack.append((x, 1, 0))
        elif token in ("true", "false"):
            stack.append((F.lit(token == "true"), 1, 0))
        elif token in _UNARY:
            combine(1, _UNARY[token])
        elif token in _BINARY:
            combine(2, _BINARY[token])
        else:
            name, arity = token.split("/")
            combine(int(arity), F.least if name == "least" else F.greatest)
    if len(stack) != 1:
        raise ValueError(f"malformed shape {shape!r}")
    return steps, stack[0][0]


def intervals_column(lo: Column, hi: Column, flags: Column) -> Column:
    """Zip interval bounds and flags into the intervals type."""
    return F.arrays_zip(lo, hi, flags).cast(INTERVALS_TYPE)


def intervals_expression(intervals: Column, nan_fires: Column, x: Column) -> Column:
    """Whether ``x`` lies in any of the intervals (flags: 1 = lo included, 2 = hi included).

    NaN lies above every number, so it fires exactly when the rule says so.
    """

    def inside(i: Column) -> Column:
        above = (x > i["lo"]) | ((x == i["lo"]) & ((i["flags"].bitwiseAND(F.lit(1))) == 1))
        below = (x < i["hi"]) | ((x == i["hi"]) & ((i["flags"].bitwiseAND(F.lit(2))) == 2))
        return above & below

    return F.when(F.isnan(x), nan_fires).otherwise(F.exists(intervals, inside))
