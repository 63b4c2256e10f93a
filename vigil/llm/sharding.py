"""Sharding by sampled splitters.

Documents are ordered by a hash of their text. A sample, in which a document's
chance grows with its size, gives boundaries that cut the order into many
ranges of about equal bytes. Ranges that turn out overfull are cut again from a
sample of their own, and whole ranges are dealt to the shards.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.llm.tables import saved, table

#: Ranges for each shard, and sampled documents for each range.
RANGES, SAMPLES = 64, 32
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def boundaries(rows: DataFrame, total: int, ranges: int, seed: int) -> set[tuple[int, int]]:
    """Quantiles (key, place) of about ``SAMPLES * ranges`` documents drawn by size.

    A key between two boundaries stays whole. One that holds several, because its
    documents alone fill ranges, gets ranges of its own, cut by place.
    """
    chance = F.col("size") * (SAMPLES * ranges / total)
    draw = F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = sorted((r["key"], r["place"], r["weight"]) for r in rows.where(draw < chance).select("key", "place", F.greatest(chance, F.lit(1.0)).alias("weight")).collect())
    if not sample:
        return set()
    sums = np.cumsum([weight for _, _, weight in sample])
    at = np.searchsorted(sums, np.arange(1, ranges) * sums[-1] / ranges)
    chosen = sorted({sample[i][:2] for i in at})
    found: set[tuple[int, int]] = set()
    for key, places in groupby(chosen, key=lambda x: x[0]):
        places = [place for _, place in places]
        found.add((key, LEAST))
        if len(places) > 1:
            found |= {(key, place) for place in places} | ({(key + 1, LEAST)} if key < MOST else set())
    return found


def in_range(splitters: list[tuple[int, int]]):
    """A column function: how many splitters lie at or before (key, place)."""
    keys = np.array([key for key, _ in splitters], np.int64)

    @F.arrow_udf("int")
    def number(key: pa.Array, place: pa.Array) -> pa.Array:
        key, place = key.to_numpy(zero_copy_only=False), place.to_numpy(zero_copy_only=False)
        found = np.searchsorted(keys, key, side="right")
        for i in np.nonzero(found - np.searchsorted(keys, key) > 1)[0]:
            found[i] = bisect_right(splitters, (int(key[i]), int(place[i])))
        return pa.array(found.astype(np.int32))

    return number


def dealt(measured: dict[int, tuple[int, int]], splitters: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """(range, shard, rows of the shard before it), the largest first to the emptiest shard.

    Ranges that part one key stay together unless they exceed a shard.
    """
    fair = sum(size for size, _ in measured.values()) / shards
    units = []
    for key, numbers in groupby(sorted(measured), key=lambda n: splitters[n - 1][0] if n else None):
        numbers = list(numbers)
        together = sum(measured[n][0] for n in numbers) <= fair
        units += [numbers] if together else [[n] for n in numbers]
    units.sort(key=lambda unit: (-sum(measured[n][0] for n in unit), unit))
    loads, rows, found = [(0, shard) for shard in range(shards)], [0] * shards, []
    for unit in units:
        load, shard = heapq.heappop(loads)
        for n in unit:
            found.append((n, shard, rows[shard]))
            rows[shard] += measured[n][1]
            load += measured[n][0]
        heapq.heappush(loads, (load, shard))
    return found


def shard_by_bytes(rows: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """``rows`` (with ``key``, ``place`` and ``size``, none null) with ``shard`` and ``slot``.

    Shards hold nearly equal sums of ``size``. Rows with equal keys share a
    shard unless they fill more than one. Slots number a shard's rows from 0.
    Columns of these two names are replaced, all others kept. Only the sample and one
    row for each range reach the driver.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select("key", "place", "size", F.struct(*kept).alias("row"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total:
        return rows.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = shards * RANGES
    splitters = sorted(boundaries(rows, total, ranges, seed))
    while True:
        numbered = rows.withColumn("range", in_range(splitters)("key", "place"))
        measured = {r["range"]: (r["bytes"], r["n"]) for r in numbered.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
        overfull = [n for n, (size, count) in measured.items() if size > 3 * total / ranges and count > 1]
        within = sum(measured[n][0] for n in overfull)
        more = boundaries(numbered.where(F.col("range").isin(overfull)), within, 1 + 2 * round(within * ranges / total), seed + len(splitters)) if overfull else set()
        if more <= set(splitters):
            break
        splitters = sorted(more | set(splitters))
    places = rows.sparkSession.createDataFrame(dealt(measured, splitters, shards), "range int, shard int, before long")
    order = Window.partitionBy("range").orderBy("key", "place")
    return (
        numbered.withColumn("slot", F.row_number().over(order) - 1)
        .join(F.broadcast(places), "range")
        .select("row.*", "shard", (F.col("slot") + F.col("before")).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.xxhash64("doc_id").alias("place"),
    )
    sharded = shard_by_bytes(saved(rows, "shard-keys"), 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
