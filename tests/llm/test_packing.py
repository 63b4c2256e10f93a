import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm import packing

TEXTS = [None, "", "a", "it's  a   test\n\n x", "漢字😀 é\u0085 end ", "<|endoftext|> is text", "long word " * 3000, "z" * 5000, " " * 3000] + [f"text number {i} " * (i % 90) for i in range(700)]


#: White space that runs on for millions of characters, before a word and at the end.
LONG_RUNS = ["two " + " " * 2_000_000 + "words", "\n" * 1_200_000 + "word", "end<|endoftext|>" + " \n" * 600_000]


def packed_rows(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return packing.packed_sequences(docs).collect()


@pytest.mark.parametrize("texts", [TEXTS, LONG_RUNS], ids=["texts", "long runs"])
def test_pieces_hold_the_tokens_of_the_public_vocabulary(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = {}
    for r in packed_rows(spark, texts):
        rows.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for n, r in enumerate(sorted(rows[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (n, at) and (n == 0 or r["length"] == 1024)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
        assert len(rows[i]) == -(-len(ids) // 1024)


def test_sequences_are_gapless_and_nearly_full(spark):
    sequences = {}
    rows = packed_rows(spark, TEXTS)
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.01 * sum(r["length"] for r in rows) / 1024 + 1


def test_the_fullest_sequence_closes_first():
    open_ = packing.OpenSequences(10, 2, 0)
    assert [open_.put(n) for n in (6, 7, 3, 8, 2, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (2, 8), (0, 6)]
    open_ = packing.OpenSequences(10, 2, 0)
    assert [open_.put(n) for n in (6, 7, 5, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 5)]


def test_many_long_pieces_are_filled_up(spark):
    """Far more sequences than may be open at once start with a long piece."""
    n = 20_000
    pieces = spark.range(n).select("id", F.when(F.col("id") % 2 == 0, 600 + F.col("id") % 100).otherwise(424 - (F.col("id") - 1) % 100).alias("length"))
    rows = packing.packed(pieces, 1024, most_open=256, per_round=400)
    total, used = rows.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert rows.count() == n and used <= 1.03 * total / 1024


def test_empty_table(spark):
    assert packed_rows(spark, []) == []
