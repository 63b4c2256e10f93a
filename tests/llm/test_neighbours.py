import random

from vigil.llm import neighbours


def expected(queries, vectors, k):
    found = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q and len(b) == len(a))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return found


def usable(rows):
    return [(i, v) for i, v in rows if v and any(v) and all(x is not None and abs(x) < float("inf") for x in v)]


def test_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    for name, size in (("QUERY_BLOCK", 20), ("BLOCK", 70), ("QUERY_TILE", 7), ("TILE", 16)):
        monkeypatch.setattr(neighbours, name, size)
    draw = random.Random(5)
    rows = [(i, [draw.randint(-9, 9) / 8 for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.5, 0.25, 0.0, 1.0, -1.0, 2.0]) for i in range(300, 340)]  # ties
    rows += [(400, None), (401, []), (402, [0.0] * 6), (403, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (404, [float("nan")] * 6), (405, [float("inf")] * 6), (406, [1.0, 2.0]), (408, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table.where("vec_id % 2 = 0"), table, 9).collect()
    want = expected([r for r in usable(rows) if r[0] % 2 == 0], usable(rows), 9)
    assert sorted(map(tuple, got)) == sorted(want)


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [0.5, 0.5], "y")], "vec_id long, embedding array<float>, score string")
    assert [tuple(r) for r in neighbours.nearest(table, table).orderBy("query_id").collect()] == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert neighbours.nearest(table.limit(0), table).count() == neighbours.nearest(table, table.limit(0)).count() == 0
