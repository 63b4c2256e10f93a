"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of the same bit in the hashes of
the text's word shingles. Documents whose fingerprints differ in at most three
bits are linked; linked documents form a group.

Links are found by covering the fingerprints with anchor points. Of a
fingerprint's two halves of 31 bits, at least one differs in at most one bit
between two linked documents. The codewords of the Hamming code of length 31
cover that half: each value is a codeword or one bit from exactly one. A
fingerprint goes to every codeword within two bits (the covering radius, one,
plus the one differing bit), so linked fingerprints meet at a codeword, where
they are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.tables import in_small_batches, saved, table

HALF = 31
MOST_BITS = 3
SEED = 42


def shingles(text: bytes, size: int) -> list[bytes]:
    """Runs of ``size`` words of the text in lower case, repeats included; a shorter text is one run."""
    words = text.lower().split()
    joined = b" ".join(words)
    if len(words) <= size:
        return [joined] if words else []
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-size]])
    return [joined[a:b] for a, b in zip(starts.tolist(), (ends[size - 1 :] - 1).tolist())]


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, size: int) -> Column:
    """The 64-bit fingerprint of each text, as a signed number; zero for a text without words."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), np.uint64)
        for i, text in enumerate(texts.cast(pa.binary())):
            runs = shingles(text.as_py() or b"", size)
            if runs:
                found[i] = majority(np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64, len(runs)))
        return pa.array(found.view(np.int64))

    return fingerprint.asNondeterministic()(text)


def anchors(halves: np.ndarray) -> np.ndarray:
    """For each value of 31 bits, the codewords within two bits: one row each, filled up with repeats.

    A value's syndrome, the exclusive or of the positions of its set bits, is the
    position that differs from the nearest codeword, or zero. Codewords two bits
    away differ in two positions whose exclusive or is the syndrome.
    """
    positions = np.arange(1, HALF + 1)
    syndrome = np.zeros(len(halves), np.int64)
    for p in positions:
        syndrome ^= ((halves >> (p - 1)) & 1) * p
    bit = np.concatenate([[0], 1 << (positions - 1)])
    nearest = halves ^ bit[syndrome]
    partner = positions[None, :] ^ syndrome[:, None]
    pairs = (partner > positions) & (syndrome[:, None] > 0)
    return np.where(np.concatenate([np.ones((len(halves), 1), bool), pairs], axis=1), np.concatenate([nearest[:, None], halves[:, None] ^ bit[positions][None, :] ^ bit[partner]], axis=1), -1)


def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (anchor, fingerprint) for every anchor of every fingerprint; the anchor's top bit names the half."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for half in (0, 1):
            found = anchors((prints >> (half * HALF)) & ((1 << HALF) - 1))
            row, column = np.nonzero(found >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(found[row, column] | (half << HALF)), pa.array(prints[row])], names=["anchor", "fingerprint"])


def spanning_links(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within ``MOST_BITS`` of each other: a tree for each group, not all pairs."""
    rest, reached = prints[1:], [prints[0]]
    while len(rest) or reached:
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        own = reached.pop()
        near = np.bitwise_count((rest ^ own).view(np.uint64)) <= MOST_BITS
        if near.any():
            found, rest = rest[near], rest[~near]
            yield from ((own, other) for other in found)
            reached.extend(found)


def links_at(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links among the fingerprints of one anchor.

    Where many meet, they are first parted by each quarter of their bits, as two
    that differ in three bits are equal in at least one quarter.
    """
    if len(prints) <= 2048:
        yield from spanning_links(prints)
        return
    for quarter in range(4):
        part = (prints >> (16 * quarter)) & 0xFFFF
        order = np.argsort(part, kind="stable")
        for group in np.split(prints[order], np.nonzero(np.diff(part[order]))[0] + 1):
            if len(group) > 1:
                yield from spanning_links(group)


def links_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) from rows in order of their anchor; the last anchor of a batch may go on in the next."""
    held = np.zeros((2, 0), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        ends = np.concatenate([[0], np.nonzero(np.diff(rows[0]))[0] + 1, [rows.shape[1]]])
        sizes = np.diff(ends)
        two = ends[:-1][sizes == 2]
        first, second = rows[1, two], rows[1, two + 1]
        near = np.bitwise_count((first ^ second).view(np.uint64)) <= MOST_BITS
        more = [link for a, n in zip(ends[:-1][sizes > 2], sizes[sizes > 2]) for link in links_at(rows[1, a : a + n])]
        found = np.concatenate([np.stack([first[near], second[near]], axis=1), np.array(more, np.int64).reshape(-1, 2)])
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    waiting = [held]
    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        if not rows.shape[1]:
            continue
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        if last == 0 and waiting[-1].shape[1] and waiting[-1][0, -1] == rows[0, 0]:
            waiting.append(rows)
            continue
        yield links(np.concatenate([*waiting, rows[:, :last]], axis=1))
        waiting = [rows[:, last:]]
    if (rest := np.concatenate(waiting, axis=1)).shape[1]:
        yield links(rest)


def grouped(prints: DataFrame) -> DataFrame:
    """``prints`` (doc_id, fingerprint) with ``component_id``, the smallest ``doc_id`` reachable over links.

    Equal fingerprints are compared once, however many documents share them.
    """
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    dealt = distinct.select("fingerprint").mapInArrow(to_anchors, "anchor long, fingerprint long")
    links = dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(links_by_anchor, "a long, b long")
    # A fingerprint without links is a component of its own.
    component = F.coalesce("component", "fingerprint").alias("component")
    member = distinct.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", component)
    first = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(member.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle_size: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    The group is named by its smallest key; a document without near copies is a
    group of its own. Texts without words have fingerprint zero and are linked
    like any other. Repeated rows get one row each.
    """
    return grouped(saved(documents.select(F.col(key).alias("doc_id"), fingerprints(F.col(text), shingle_size).alias("fingerprint")), "fingerprints"))


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows that repeat the same ``doc_id`` stay together.
    """
    groups = near_duplicates(in_small_batches(documents))
    repeats = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(repeats, "doc_id", "left_anti").select(*documents.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
