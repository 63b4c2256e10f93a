"""Packing documents into token sequences of fixed length.

Documents are tokenized and cut into pieces no longer than a sequence. Pieces
are then packed by bounded-space best fit: a task keeps a fixed number of open
sequences, puts each piece where it leaves the least space, and closes the
fullest one when it needs room for another.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vigil.llm.tables import in_small_batches, saved, table

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


#: How a text is parted before its parts are tokenized.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def encoding(ranks: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file: on each line a token in base 64 and its id."""
    with open(ranks, "rb") as lines:
        tokens = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks=tokens, special_tokens=SPECIAL)


def token_ids(ranks: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids.

    ``tiktoken`` is fast but fails on white space that runs on for about a million
    characters. ``tokenizers`` has no such limit; it reads the same vocabulary from
    the JSON file beside the rank file.
    """
    fast = encoding(ranks)
    unlimited = cache(lambda: Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json"))

    def ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all").astype(np.uint32)
        except ValueError:
            return np.array(unlimited().encode(text, add_special_tokens=False).ids, np.uint32)

    return ids


def pieces_of(ids: bytes, longest: int) -> list[tuple[int, int, int, int]]:
    """Pieces (number, start, length, CRC-32 of the ids) of at most ``longest`` ids; only the first may be shorter."""
    n = len(ids) // 4
    first = (n - 1) % longest + 1
    cuts = [0, *range(first, n + 1, longest)]
    return [(k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def token_pieces(ranks: str, end_id: int, longest: int):
    """A column function: the pieces of each text's token ids, followed by ``end_id``."""

    @F.arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, end = token_ids(ranks), np.uint32(end_id).tobytes()
        for texts in batches:
            pieces = [pieces_of(ids(text.as_py() or "").tobytes() + end, longest) for text in texts]
            yield pa.array([[dict(zip(PIECE.names, piece)) for piece in found] for found in pieces], pa.list_(PIECE))

    return cut.asNondeterministic()


class OpenSequences:
    """A bounded number of open sequences, found by their free space through the bits of one integer."""

    def __init__(self, capacity: int, most_open: int, first: int) -> None:
        self.capacity, self.most_open, self.next = capacity, most_open, first
        self.spaces, self.open, self.by_space = 0, 0, defaultdict(list)

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def put(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the open sequence it fills best, or a new one."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence, self.next = self.capacity, self.next, self.next + 1
        left = space - length
        if left:
            if self.open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def packed(pieces: DataFrame, capacity: int, most_open: int = 4096, per_task: int = 500_000, per_round: int = 8192) -> DataFrame:
    """``pieces`` (with ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces are dealt over tasks by hash, about ``per_task`` to each. A task packs
    them in rounds of about ``per_round``, each from the longest to the shortest.
    The short pieces of a round come while the sequences of its long ones are
    still open; a single round would close most of those half empty.
    """
    n = pieces.count()
    place = F.pmod(F.xxhash64(*pieces.columns), F.lit(max(1, -(-n // per_round))))
    others = [c for c in pieces.columns if c != "length"]
    dealt = pieces.repartition(max(1, -(-n // per_task)), place).sortWithinPartitions(place, F.desc("length"), *others)
    dealt = dealt.withColumn("task", F.spark_partition_id())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, most_open, 0)
        for batch in batches:
            places = np.array([sequences.put(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places[:, 0]), pa.array(places[:, 1])], names=[*batch.schema.names, "place", "offset"])

    schema = T.StructType([*dealt.schema, T.StructField("place", T.LongType()), T.StructField("offset", T.LongType())])
    rows = dealt.mapInArrow(pack, schema)
    return rows.withColumn("sequence_id", F.col("task") * F.lit(1 << 40) + F.col("place")).drop("task", "place")


def pack_documents(documents: DataFrame, ranks: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document lies: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is the token ids of its text and ``end_id``; a null or empty text
    is ``end_id`` alone. Repeated rows are packed as often as they occur.
    """
    cut = token_pieces(ranks, end_id, capacity)
    pieces = documents.select("doc_id", F.explode(cut("text")).alias("cut")).select("doc_id", "cut.*")
    return packed(saved(pieces, "token-pieces"), capacity)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(documents: DataFrame) -> DataFrame:
    return pack_documents(in_small_batches(documents), default_ranks())


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"), default_ranks())
