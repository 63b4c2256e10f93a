from collections import Counter, defaultdict

from pyspark.sql import functions as F

from vigil.llm import sharding


def sharded(spark, rows, shards=8):
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long")
    table = docs.select("doc_id", "size", F.xxhash64("text").alias("key"), F.xxhash64("doc_id").alias("place"))
    return [(r["doc_id"], r["size"], r["key"], r["shard"], r["slot"]) for r in sharding.shard_by_bytes(table, shards).collect()]


def check(rows, found, shards, tolerance):
    assert Counter(r[0] for r in found) == Counter(r[0] for r in rows)
    sizes, slots = Counter(), defaultdict(list)
    for _, size, _, shard, slot in found:
        sizes[shard] += size
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    fair = sum(sizes.values()) / shards
    assert len(sizes) == shards and all(abs(size - fair) <= tolerance * fair for size in sizes.values())


def test_shards_are_equal_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i % 4000}", 10 + i % 4000 % 90) for i in range(6000)]
    found = sharded(spark, rows)
    check(rows, found, 8, 0.02)
    homes = defaultdict(set)
    for _, _, key, shard, _ in found:
        homes[key].add(shard)
    assert all(len(shards) == 1 for shards in homes.values())


def test_a_text_that_fills_several_shards_is_split(spark):
    rows = [(i, "the same" if i % 3 == 0 else f"text {i}", 50) for i in range(6000)] + [(7, "repeated row", 50)] * 3
    check(rows, sharded(spark, rows), 8, 0.05)


def test_few_rows_and_none(spark):
    assert sharded(spark, []) == []
    assert [(r[3] in range(8), r[4]) for r in sharded(spark, [(1, None, 1)])] == [(True, 0)]


def test_columns_with_clashing_names_are_kept(spark):
    docs = spark.createDataFrame([(i, i, 10, f"r{i}", i % 3, "own", 9) for i in range(500)], "key long, place long, size long, range string, before int, shard string, row int")
    found = sharding.shard_by_bytes(docs, 4)
    assert found.columns == ["key", "place", "size", "range", "before", "row", "shard", "slot"]
    assert {(r["key"], r["range"], r["before"], r["row"]) for r in found.collect()} == {(i, f"r{i}", i % 3, 9) for i in range(500)}
    assert {r["shard"] for r in found.collect()} == {0, 1, 2, 3}
