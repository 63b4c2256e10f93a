"""Nearest neighbours by inner product, as a join of blocks of vectors.

Vectors are stored as small integers, whose products are exact and fast. The
rounding error of each vector bounds how far such a product can be from the
true one, so only pairs that may still be among the nearest are computed again
from the original numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import saved, table

#: Queries and candidates that meet in one task, and in one tile of products.
QUERY_BLOCK, BLOCK, QUERY_TILE, TILE = 4096, 8192, 512, 4096


def usable(vector: Column) -> Column:
    """A vector that is not null or zero and whose components are all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.ChunkedArray, n: int) -> np.ndarray:
    values = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in vectors.chunks])
    return values.reshape(n, -1).astype(np.float64)


class Rounded:
    """Vectors as whole numbers of -127 to 127 times a scale, with the norms that bound their error."""

    def __init__(self, exact: np.ndarray) -> None:
        self.scale = np.abs(exact).max(axis=1) / 127
        self.codes = np.rint(exact / self.scale[:, None]).astype(np.int8)
        self.norm = np.linalg.norm(self.codes * self.scale[:, None], axis=1)
        self.error = np.linalg.norm(exact - self.codes * self.scale[:, None], axis=1)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each query its ``k`` nearest of the block, ties to smaller ids: arrays of query id, id and score.

    Products of the integers are sums of at most 2^24 for up to 1,000
    dimensions and hence exact in single precision; for longer vectors the
    doubles used instead are.
    """
    q, v = Rounded(queries), Rounded(vectors)
    number = np.float32 if queries.shape[1] <= 1000 else np.float64
    for a in range(0, len(queries), QUERY_TILE):
        rows = slice(a, a + QUERY_TILE)
        codes = q.codes[rows].astype(number)
        least = np.full((len(codes), 0), -np.inf)
        tiles = []
        for b in range(0, len(vectors), TILE):
            part = slice(b, b + TILE)
            product = (codes @ v.codes[part].astype(number).T) * q.scale[rows, None] * v.scale[None, part]
            slack = 1.000001 * (q.error[rows, None] * (v.norm + v.error)[None, part] + q.norm[rows, None] * v.error[None, part]) + 1e-12
            product[query_ids[rows, None] == ids[None, part]] = -np.inf
            lowest = product - slack
            kept = min(k, lowest.shape[1])
            least = np.concatenate([least, -np.partition(-lowest, kept - 1, axis=1)[:, :kept]], axis=1)
            tiles.append((b, product + slack))
        bar = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] >= k else np.full(len(codes), -np.inf)
        found = [np.nonzero((upper >= bar[:, None]) & (upper > -np.inf)) + (b,) for b, upper in tiles]
        row = np.concatenate([x[0] for x in found]) + a
        column = np.concatenate([x[1] + x[2] for x in found])
        score = np.concatenate([(queries[row[s : s + 100_000]] * vectors[column[s : s + 100_000]]).sum(axis=1) for s in range(0, len(row), 100_000)] or [np.zeros(0)])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < k
        yield query_ids[row[best]], ids[column[best]], score[best]


def merged(k: int):
    """Joins the sorted results of several blocks; rows come in order of their query."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, heap = None, []

        def ranked() -> list[tuple]:
            return [(query, rank, -minus_id, score) for rank, (score, minus_id) in enumerate(sorted(heap, reverse=True), 1)]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 4
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.float64()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "rank", "vec_id", "score"])

        for batch in batches:
            done: list[tuple] = []
            for q, i, score in zip(*(column.to_pylist() for column in batch.columns)):
                if q != query:
                    done += ranked()
                    query, heap = q, []
                if len(heap) < k:
                    heapq.heappush(heap, (score, -i))
                else:
                    heapq.heappushpop(heap, (score, -i))
            yield batch_of(done)
        yield batch_of(ranked())

    return merge


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product to each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. A row is never its own
    neighbour, ties go to smaller ids, and a query with fewer candidates gets
    all of them. Unusable vectors take no part, and only vectors of equal length
    meet. An id with several rows counts each of them.
    """
    queries, vectors = (
        saved(x.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).withColumn("dimensions", F.size("embedding")), name)
        for x, name in ((queries, "queries"), (vectors, "vectors"))
    )
    across, down = -(-queries.count() // QUERY_BLOCK), -(-vectors.count() // BLOCK)
    row, column = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, across))), F.pmod(F.xxhash64("vec_id"), F.lit(max(1, down)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    left = queries.select("vec_id", "embedding", "dimensions", row.cast("int").alias("row"), every(down).alias("column"))
    right = vectors.select("vec_id", "embedding", "dimensions", column.cast("int").alias("column"), every(across).alias("row"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            sides = [(matrix(x["embedding"], len(x)), x["vec_id"].to_numpy()) for x in (left, right)]
            found = list(nearest_in_block(*sides[0], *sides[1], k))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table([pa.array(x) for x in columns], names=["query_id", "vec_id", "score"])

    block = ["row", "column", "dimensions"]
    found = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInArrow(compare, "query_id long, vec_id long, score double")
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merged(k), "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
