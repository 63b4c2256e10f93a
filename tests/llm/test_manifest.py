import hashlib

import pytest

from vigil.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, place string, tree string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def climb(nodes):
    """Root of a list of digests, and for each node the digests beside its path."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 3):
            for n in range(start, min(start + 3, len(nodes))):
                for i in groups[n]:
                    paths[i].append((nodes[start:n], nodes[n + 1 : start + 3]))
        groups = [sum(groups[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows, found):
    """By brute force: everything that ``verify`` returns, by leaf."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    below = {s: climb([leaf(r) for r in trees[s]]) for s in sources}
    root, above = climb([below[s][0] for s in sources])
    wanted = []
    for n, s in enumerate(sources):
        for r, path in zip(trees[s], below[s][1]):
            path = path + above[n]
            folded = leaf(found(r))
            for left, right in path:
                folded = digest(*left, folded, *right)
            wanted.append((r[0], leaf(r), below[s][0], root, "".join("".join(left + right) for left, right in path), folded, folded == root))
    return wanted


@pytest.mark.parametrize("sizes", [[1], [2, 3], [1, 81, 82, 250], [7000, 5] + [1] * 90], ids=len)
def test_every_document_against_brute_force(spark, sizes, monkeypatch):
    monkeypatch.setattr(manifest, "PASSING", 50)
    rows = [(100 * i + n, None if n == 0 else f"sé{n}", f"text {i}" * (i % 3), "own", "own") for n, size in enumerate(sizes) for i in range(size)]
    change = lambda r: (r[0], r[1], r[2] + "!") if r[0] % 4 == 0 else r
    documents = spark.createDataFrame(rows, SCHEMA)
    changed = spark.createDataFrame([(*change(r)[:3], "x", "x") for r in rows], SCHEMA)
    got = manifest.verify(manifest.build_manifest(documents, COLUMNS), changed, COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, change))


def test_nulls_repeats_and_missing_documents(spark):
    rows = [(None, None, None, None, None), (1, "a", "", "", ""), (1, "a", "", "", ""), (2, "a", None, "", ""), (3, "b", "long " * 200_000, "", "")]
    built = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS)
    same = manifest.verify(built, spark.createDataFrame(rows, SCHEMA), COLUMNS).collect()
    assert sorted(map(tuple, same), key=str) == sorted(expected(rows, lambda r: r), key=str)
    without = manifest.verify(built, spark.createDataFrame(rows[:2] + [(9, "a", "new", "", "")], SCHEMA), COLUMNS).collect()
    assert sorted((r["key"] or 0, r["verified"], r["folded_root"] == built.root) for r in without) == [(0, True, True), (1, False, False), (1, True, True), (2, False, False), (3, False, False)]


def test_an_empty_table_has_no_root(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    built = manifest.build_manifest(nothing, COLUMNS)
    assert built.root is None and manifest.verify(built, nothing, COLUMNS).collect() == []
