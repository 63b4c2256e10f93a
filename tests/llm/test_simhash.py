import random

import xxhash
from pyspark.sql import functions as F

from vigil.llm import simhash
from vigil.llm.components import connected_components


def components(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \t\n", "One", "ONE", "one two", "a b c", "a b c a b c a b c", "É é x y", "a b c d\x0be", "word " * 70_000]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows}
    assert found == {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[4] == 3


def test_groups_equal_brute_force(spark):
    draw = random.Random(7)
    prints = [draw.getrandbits(64) for _ in range(300)]
    for _ in range(900):  # near ones, with up to five changed bits
        prints.append(draw.choice(prints) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))))
    prints += [0, 1, (1 << 64) - 1, (1 << 64) - 2, prints[5], prints[5]]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = simhash.grouped(spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")).collect()
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(range(len(prints)), links)


def test_many_fingerprints_at_one_anchor(spark):
    # All share the lower half, so they meet at the same anchors.
    draw = random.Random(3)
    prints = sorted({draw.getrandbits(14) << 40 for _ in range(6000)})
    rows = simhash.grouped(spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")).collect()
    assert {r["component_id"] for r in rows} == {0} and len(rows) == len(prints)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(7, i) for i in range(20, 60)] + [(5, 5), (None, 3), (8, 9), (9, 8)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(20, 60)} | {9: 8}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text, "x"), (1, text + " end", "y"), (2, None, None), (9, "", "z"), (None, "another text altogether", "n")]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, None}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spark_hashes_shingles_alike(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] % (1 << 64) == xxhash.xxh64_intdigest(b"a b c", 42)
