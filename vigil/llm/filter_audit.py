"""What each filter of a cleaning pipeline does in every order of the filters.

A document's failures form a mask: one bit for each filter it fails. Spark counts
the masks of each part of the data. The counts of a part become a decision
diagram with one level for each filter, which is turned through all orders by
swapping neighbouring levels. In each order, the path on which every filter is
passed shows what each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.tables import saved, table

#: What is counted for each mask: documents, good ones and toxic ones.
WEIGHTS = ("documents", "good", "toxic")
Counts = tuple[int, ...]
NOTHING: Counts = (0,) * len(WEIGHTS)
#: A node below the last level holds counts; others have a branch for passing and one for failing their level's filter.
Node = tuple


@dataclass
class Diagram:
    """Counts by mask as a decision diagram. Equal branches are stored once."""

    order: list[str]
    root: Node = NOTHING
    nodes: dict = field(default_factory=dict)
    sums: dict = field(default_factory=dict)

    @classmethod
    def of(cls, filters: str, counts: dict[int, Counts]) -> Diagram:
        """Bit i of a mask says that filter i is failed."""
        diagram = cls(list(filters))

        def build(level: int, mask: int) -> Node:
            if level == len(filters):
                return counts.get(mask, NOTHING)
            return diagram.node(build(level + 1, mask), build(level + 1, mask | 1 << level))

        diagram.root = build(0, 0)
        return diagram

    def node(self, passed: Node, failed: Node) -> Node:
        return self.nodes.setdefault((passed, failed), (passed, failed))

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one; only nodes of these two levels change."""
        changed: dict[int, Node] = {}

        def turned(node: Node, depth: int) -> Node:
            if id(node) not in changed:
                passed, failed = node
                if depth < level:
                    new = self.node(turned(passed, depth + 1), turned(failed, depth + 1))
                else:
                    new = self.node(self.node(passed[0], failed[0]), self.node(passed[1], failed[1]))
                changed[id(node)] = new
            return changed[id(node)]

        self.root = turned(self.root, 0)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def total(self, node: Node) -> Counts:
        """The counts of all documents that reach a node."""
        if not isinstance(node[0], tuple):
            return node
        if id(node) not in self.sums:
            self.sums[id(node)] = tuple(map(sum, zip(*map(self.total, node))))
        return self.sums[id(node)]

    def steps(self) -> list[tuple[str, Counts, Counts]]:
        """Each filter in order with the counts that it keeps and removes: the path on which all are passed."""
        found, node = [], self.root
        for name in self.order:
            node, failed = node
            found.append((name, self.total(node), self.total(failed)))
        return found


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next one, so that all orders of n filters are visited once."""
    if n < 2:
        return
    down = True
    for inner in [*neighbour_swaps(n - 1), None]:
        # The last filter moves through the others, then these change their order by one swap.
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if inner is not None:
            yield inner + down
        down = not down


STEP = "struct<filter_order:string,step:int,kept:long,removed:long,redundant:long,unique_fails:long,good_lost:long,toxic_lost:long,shapley:long>"


def audited(filters: str, counts: dict[int, Counts]) -> list[tuple]:
    """All steps of all orders, with the fields of ``STEP``."""
    diagram, rows = Diagram.of(filters, counts), []
    failing = {f: sum(n[0] for mask, n in counts.items() if mask >> i & 1) for i, f in enumerate(filters)}
    only = {f: counts.get(1 << i, NOTHING)[0] for i, f in enumerate(filters)}
    share = dict.fromkeys(filters, 0)
    for swap in [None, *neighbour_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(diagram.order)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            share[name] += removed[0]
            rows.append((order, step, kept[0], removed[0], failing[name] - removed[0], only[name], *removed[1:]))
    return [(*row, share[row[0][row[1] - 1]]) for row in rows]


def audit(masks: DataFrame, filters: str) -> DataFrame:
    """One row for each ``part``, order of ``filters`` (a letter each) and step.

    ``masks`` holds ``part``, ``mask`` and the columns of ``WEIGHTS``, in any
    number of rows. A step has the documents it has ``kept`` and ``removed``, those
    failing its filter that were removed before (``redundant``), those failing no
    other one (``unique_fails``), good and toxic documents it loses, and what its
    filter removes in all orders together (``shapley``). One part's masks, at most
    two to the number of filters, are handled together. No rows give no rows.
    """
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    @F.arrow_udf(f"array<{STEP}>")
    def steps(parts: pa.Array) -> pa.Array:
        found = [audited(filters, {c["mask"]: tuple(c[w] for w in WEIGHTS) for c in counts}) for counts in parts.to_pylist()]
        kinds = [pa.string(), pa.int32()] + [pa.int64()] * 7
        return pa.array([[dict(zip(names, row)) for row in rows] for rows in found], pa.list_(pa.struct(list(zip(names, kinds)))))

    counted = masks.groupBy("part", "mask").agg(*[F.sum(w).alias(w) for w in WEIGHTS])
    by_part = counted.groupBy("part").agg(F.collect_list(F.struct("mask", *WEIGHTS)).alias("counts"))
    return by_part.select("part", F.explode(steps("counts")).alias("s")).select("part", "s.*")


#: Filters by letter: few words, few different words, many capitals, symbols, and a text seen before.
FILTERS = "ABCDE"
SEEN_BEFORE = FILTERS.index("E")
CAPITALS = ascii_uppercase.encode()
MARKS = b"#$%&*|"


@F.arrow_udf(T.IntegerType())
def failed_alone(texts: pa.Array) -> pa.Array:
    found = []
    for text in texts.cast(pa.binary()).to_pylist():
        text = text or b""
        words = text.split()
        length = len(text) if text.isascii() else len(text.decode())
        capitals = len(text) - len(text.translate(None, CAPITALS))
        marked = len(text) != len(text.translate(None, MARKS))
        fails = len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * length, marked
        found.append(sum(fail << i for i, fail in enumerate(fails)))
    return pa.array(found, pa.int32())


def failure_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of documents by ``part`` (their language) and mask of failed filters.

    A null text counts as empty and a null language as the empty one. Of equal
    texts the one with the smallest ``doc_id`` passes the last filter, whatever its
    part; should rows share this ``doc_id`` too, one of them. Documents without a
    label are neither good nor toxic; several labels of one document count as one.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        failed_alone.asNondeterministic()(text).alias("mask"),
    )
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    zero = F.lit(0).cast("long")
    measured = saved(measured, "masks").join(marks, "doc_id", "left").withColumns({w: F.coalesce(w, zero) for w in WEIGHTS[1:]})
    measured = measured.withColumn("documents", F.lit(1).cast("long"))
    # Count all as seen before, then move the first of each group of equal texts to where it belongs.
    seen = measured.select("part", F.col("mask").bitwiseOR(F.lit(1 << SEEN_BEFORE)).alias("mask"), *WEIGHTS)
    first = measured.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", *WEIGHTS)).alias("first")).select("first.*").drop("doc_id")
    less = first.select("part", F.col("mask").bitwiseOR(F.lit(1 << SEEN_BEFORE)).alias("mask"), *[(-F.col(w)).alias(w) for w in WEIGHTS])
    return seen.unionByName(first).unionByName(less)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over all documents, in all 120 orders for each language."""
    return audit(failure_masks(table(spark, folder, "documents"), table(spark, folder, "labels")), FILTERS)
