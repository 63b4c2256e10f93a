"""Mixing sources to target weights by systematic sampling.

Each source has a target, and each of its documents the same expected number
of copies. Along the source's documents these expectations add up; with one
random offset per source, a document is emitted once for each whole number
that its part of the sum crosses. Targets are met almost exactly, and no
document gets more copies than its expectation rounded up.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vigil.llm.tables import in_small_batches, saved, table

#: Size classes for each doubling of the size, and the parts that each class of a source
#: is dealt over: at least so many, and one for so many documents of the table. No task
#: orders a large source alone, however many documents it has.
CLASSES, PARTS, PART_DOCUMENTS = 4, 16, 2_000_000


@F.arrow_udf(T.LongType())
def counted_words(texts: pa.Array) -> pa.Array:
    return pa.array([len(text.split()) if text else 0 for text in texts.cast(pa.binary()).to_pylist()], pa.int64())


def n_words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none. Computed once, wherever it is used."""
    return counted_words.asNondeterministic()(text)


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float) -> dict[str | None, float]:
    """Shares of ``total`` by weight, none above ``most`` times its source's size.

    What a full source cannot take is shared again among the others by weight.
    """
    found: dict[str | None, float] = {}
    open_ = {s for s, n in sizes.items() if n > 0}
    found.update({s: 0.0 for s in sizes if s not in open_})
    while open_:
        rate = (total - sum(found.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if rate * weights[s] > most * sizes[s]}
        if not full:
            return found | {s: rate * weights[s] for s in open_}
        found |= {s: most * sizes[s] for s in full}
        open_ -= full
    return found


def mix(documents: DataFrame, weights, size: Column, share: float = 1.5, most: float = 2.0, source: str = "source", key: str = "doc_id", seed: int = 42, part_documents: int = PART_DOCUMENTS) -> DataFrame:
    """Each document with the number of copies that the mix takes of it.

    ``size`` says how many words a document has. ``weights`` turns the list of
    sources, by code point with null last, into their weights. The mix holds
    ``share`` times the words of all documents, at most ``most`` times those of
    any source. Returns ``document`` (the row as it came), ``size``,
    ``source_size``, ``target`` and ``copies``.

    Documents of a source are taken in order of size, which spreads the copies
    evenly over short and long ones. Texts without words weigh nothing but take
    part; repeated rows are documents of their own. The list of sources, one
    row each, is held by the driver like the weights themselves.
    """
    n_parts = max(PARTS, -(-documents.count() // part_documents))
    rows = documents.select(
        F.struct("*").alias("document"),
        F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), source)).alias("origin"),
        F.xxhash64(F.lit(seed), key).alias("dealt"),
        size.alias("size"),
    ).withColumns({"class": F.ceil(CLASSES * F.log2(F.col("size") + 1.0)), "part": F.pmod("dealt", F.lit(n_parts))})
    group = ["origin", "class", "part"]
    parts = saved(rows.groupBy(*group).agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mix-parts")
    words = {r["origin"]: r["words"] for r in parts.groupBy("origin").agg(F.sum("words").alias("words")).collect()}
    order = sorted(words, key=lambda s: (not s, s))
    goal = targets(words, dict(zip(order, weights([s[1:] or None for s in order]))), share * sum(words.values()), most)
    goals = documents.sparkSession.createDataFrame([(s, words[s], float(goal[s])) for s in order], "origin string, source_size long, target double")
    earlier = Window.partitionBy("origin").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(F.broadcast(goals), "origin").drop("n", "words")
    start = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(1 << 20)) / float(1 << 20)
    crossed = F.floor(F.col("place") * F.col("rate") + start) - F.floor((F.col("place") - 1) * F.col("rate") + start)
    return (
        rows.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("size", "dealt")))
        .join(offsets, group)
        .withColumn("place", F.col("place") + F.col("before"))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .select("document", "size", "source_size", "target", F.least(crossed, F.ceil("rate")).alias("copies"))
    )


def three_one_two(sources: list) -> list[float]:
    """Weights 3, 1, 2, repeating along the list of sources."""
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    taken = mix(in_small_batches(documents), three_one_two, n_words(F.col("text"))).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much the mix takes of every document: 150 % of all words, weights 3, 1, 2."""
    sized = table(spark, folder, "documents").select("doc_id", "source", n_words(F.col("text")).alias("words"))
    mixed = mix(sized, three_one_two, F.col("words"))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
