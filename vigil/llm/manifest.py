"""Merkle manifests: one digest that vouches for every document of a dataset.

Each document is a leaf. The leaves of a source form a tree of digests, and the
roots of all sources form one more tree, whose root stands for the dataset. To
check a document, its digest is combined with those beside its path until the
root is reached; a changed document leads to another root.

Levels are stored as rows of blocks. A block holds four levels of a tree, i.e.
up to 81 nodes and what they combine to, and a link to its place in the block
above. A recursive query climbs these links for all documents together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.llm.tables import saved
from vigil.operators.joins import maybe_broadcast, measure, text_width

#: Nodes that are combined into one, and levels in a block.
FAN, LEVELS = 3, 4
BLOCK = FAN**LEVELS
#: A block is stored once for so many of the documents that pass it, so that none is read by a single task.
PASSING = 1_000
#: The tree over the roots of all sources.
TOP = -1
LINK = "struct<tree:long,height:int,number:long,place:int,ways:int>"


@dataclass
class Manifest:
    """``leaves`` (key, source, leaf, subroot and where to start climbing), ``blocks`` and the ``root``, null without documents."""

    leaves: DataFrame
    blocks: DataFrame
    root: str | None


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else UTF-8 bytes, ``:``, value. Numbers are written as decimals."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree``, a number for each ``group``, their gapless ``place`` in it from 0, and its number of rows ``n``.

    Rows are put in order over many tasks; a group's place goes on from one task
    to the next, so a group of any size has no task of its own.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = saved(ordered.withColumn("at", F.monotonically_increasing_id()), "in-order").withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy(F.col(group).alias("group"), F.col("part").alias("p")).agg(F.min("at").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(
        parts.select("group", "p", "first", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(whole).alias("n"), F.min("first").over(whole).alias("tree")),
        "parts",
    )
    side = maybe_broadcast(parts, measure(parts, text_width("group")))
    joined = ordered.join(side, F.col(group).eqNullSafe(F.col("group")) & (F.col("part") == F.col("p")))
    return joined.select(*rows.columns, "tree", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "n")


def combined(level: Column) -> Column:
    """The level above: the digest of each run of nodes."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN).cast("int")), lambda i: F.sha2(F.array_join(F.slice(level, i * FAN + 1, F.lit(FAN)), ""), 256))


def blocks_of(nodes: DataFrame) -> DataFrame:
    """All blocks of the trees whose lowest nodes are given (tree, place, n, digest, passing).

    ``n`` counts a tree's nodes. A tree ends where one node is left, which is the
    ``top`` of its last block.
    """
    found, height = None, 0
    while True:
        number = F.floor(F.col("place") / BLOCK).alias("number")
        blocks = nodes.groupBy("tree", "n", number).agg(F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("level0"), F.sum("passing").alias("passing"))
        for i in range(LEVELS):
            goes_on = (F.col("n") > BLOCK) | (F.size(f"level{i}") > 1)
            blocks = blocks.withColumn(f"level{i + 1}", F.when(goes_on, combined(F.col(f"level{i}"))))
        levels = F.array_compact(F.array(*[F.when(F.col(f"level{i + 1}").isNotNull(), F.col(f"level{i}")) for i in range(LEVELS)]))
        top = F.coalesce(*[F.col(f"level{i}") for i in range(LEVELS, -1, -1)])[0]
        blocks = saved(blocks.select("tree", F.lit(height).alias("height"), "number", "n", "passing", levels.alias("levels"), top.alias("top")), "blocks")
        found = blocks if found is None else found.unionByName(blocks)
        nodes = blocks.where(F.col("n") > BLOCK).select("tree", F.col("number").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest"), "passing")
        if nodes.isEmpty():
            return found
        height += 1


def ways(passing: Column) -> Column:
    return F.ceil(passing / PASSING).cast("int")


def build_manifest(documents: DataFrame, columns: list[str], key: str = "doc_id", source: str = "source") -> Manifest:
    """The manifest of ``documents`` over their ``columns``, with a tree for each ``source`` in order of ``key``.

    Null is a source and a key of its own and comes first; null and empty texts
    differ. Repeated rows are leaves of their own. Other columns don't matter.
    """
    leaves = saved(documents.select(F.col(key).alias("key"), F.col(source).alias("source"), record_digest([F.col(c) for c in columns]).alias("leaf")), "leaves")
    leaves = numbered(leaves, "source", ["source", "key", "leaf"])
    lower = blocks_of(leaves.select("tree", "place", "n", F.col("leaf").alias("digest"), F.lit(1).alias("passing")))
    sources = leaves.where("place = 0").select("source", F.col("tree").alias("of"))
    roots = lower.where(F.col("n") <= BLOCK).select(F.col("tree").alias("of"), F.col("top").alias("digest"), "passing")
    roots = numbered(sources.join(roots, "of").withColumn("all", F.lit(0)), "all", ["source"]).drop("tree")
    upper = blocks_of(roots.withColumn("tree", F.lit(TOP).cast("long")))
    last = upper.where(F.col("n") <= BLOCK).first()

    blocks = lower.unionByName(upper)
    within = F.struct("tree", (F.col("height") + 1).alias("height"), F.floor(F.col("number") / BLOCK).alias("number"), (F.col("number") % BLOCK).cast("int").alias("place"))
    above = F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("height"), F.floor(F.col("root") / BLOCK).alias("number"), (F.col("root") % BLOCK).cast("int").alias("place"))
    linked = blocks.join(roots.select(F.col("of").alias("tree"), F.col("place").alias("root")), "tree", "left").withColumn(
        "up", F.when(F.col("n") > BLOCK, within).when(F.col("root").isNotNull(), above)
    )
    parents = blocks.select(F.struct("tree", "height", "number").alias("parent"), ways(F.col("passing")).alias("ways"))
    linked = linked.join(parents, F.struct("up.tree", "up.height", "up.number") == F.col("parent"), "left")
    up = F.when(F.col("up").isNotNull(), F.struct("up.*", "ways")).cast(LINK)
    copies = F.explode(F.sequence(F.lit(0), ways(F.col("passing")) - 1)).alias("copy")
    blocks = saved(linked.select("tree", "height", "number", "levels", up.alias("up"), copies), "linked-blocks")

    subroots = roots.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"))
    leaves = leaves.join(maybe_broadcast(subroots, measure(subroots, F.lit(80))), "tree").select("key", "source", "leaf", "subroot", "tree", "place")
    return Manifest(leaves, blocks, last["top"] if last else None)


#: What a document passes in one block: level by level, the run around its place without the place itself
#: joins the siblings, and the run with the folded digest there gives the next digest.
PASSED = f"""aggregate(
    b.levels,
    named_struct('folded', c.folded, 'place', c.place, 'siblings', ''),
    (a, level) -> named_struct(
        'folded', sha2(array_join(transform(slice(level, a.place div {FAN} * {FAN} + 1, {FAN}), (x, i) -> if(i = a.place % {FAN}, a.folded, x)), ''), 256),
        'place', int(a.place div {FAN}),
        'siblings', concat(a.siblings, array_join(filter(slice(level, a.place div {FAN} * {FAN} + 1, {FAN}), (x, i) -> i <> a.place % {FAN}), ''))))"""
CLIMB = f"""
WITH RECURSIVE climb (id, step, tree, height, number, place, copy, folded, siblings) AS (
    SELECT id, 0, tree, 0, place div {BLOCK}, int(place % {BLOCK}), 0, digest, '' FROM {{starts}}
    UNION ALL
    SELECT id, step + 1, up.tree, up.height, up.number, up.place, int(pmod(id, up.ways)), passed.folded, passed.siblings
    FROM (
        SELECT c.id, c.step, b.up, {PASSED} AS passed
        FROM climb c JOIN {{blocks}} b ON c.tree = b.tree AND c.height = b.height AND c.number = b.number AND c.copy = b.copy
    )
)
SELECT id, step, tree, folded, siblings FROM climb WHERE step > 0"""


def climbed(starts: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each of ``starts`` (id, tree, place, digest) the ``folded`` root that its digest leads to, and its ``proof``: all siblings on the way.

    Each step of the recursion takes all documents up by a block. It gives rows of
    its own, which are put together at the end.
    """
    spark = starts.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)
    try:
        steps = saved(spark.sql(CLIMB, starts=starts, blocks=blocks), "climb")
    finally:
        spark.conf.set(limit, before)
    proof = F.array_join(F.array_sort(F.collect_list(F.struct("step", "siblings")))["siblings"], "")
    return steps.groupBy("id").agg(F.max(F.when(F.col("tree").isNull(), F.col("folded"))).alias("folded"), proof.alias("proof"))


def verify(manifest: Manifest, found: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """One row for each leaf of the manifest, checked against the documents as ``found`` now.

    Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` (the digests beside
    the path, from the lowest up), ``folded_root`` (what the found document leads
    to) and ``verified``. A document that is gone has no ``folded_root`` and is not
    verified; documents that the manifest does not know are not returned. Copies
    with the same key are matched in order of their digests.
    """
    by_key = lambda digest: F.row_number().over(Window.partitionBy("key").orderBy(digest))
    now = found.select(F.col(key).alias("key"), record_digest([F.col(c) for c in columns]).alias("digest"))
    now = now.withColumn("copy", by_key("digest")).select(F.col("key").alias("k"), F.col("copy").alias("c"), "digest")
    leaves = manifest.leaves.withColumn("copy", by_key("leaf"))
    matched = leaves.join(now, F.col("key").eqNullSafe(F.col("k")) & (F.col("copy") == F.col("c")), "left").drop("k", "c", "copy")
    matched = saved(matched.withColumn("id", F.monotonically_increasing_id()), "matched")
    # A missing document still has a proof; its own digest starts as null and stays so.
    paths = climbed(matched.select("id", "tree", "place", "digest"), manifest.blocks)
    root = F.lit(manifest.root)
    folded = F.when(F.col("digest").isNotNull(), F.col("folded"))
    return matched.join(paths, "id", "left").select(
        "key",
        "leaf",
        "subroot",
        root.alias("root"),
        F.coalesce("proof", F.lit("")).alias("proof"),
        folded.alias("folded_root"),
        F.coalesce(folded == root, F.lit(False)).alias("verified"),
    )
