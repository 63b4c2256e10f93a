import os
import random
from collections import Counter
from itertools import permutations

import pytest

from vigil.llm import filter_audit

DOCUMENTS = "doc_id long, text string, lang string, part string, good long"


def plain_masks(documents, labels):
    """(part, mask, good, toxic) of each document, one at a time."""
    first = {}
    for doc_id, text, *_ in documents:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    found = []
    for doc_id, text, lang in documents:
        text = text or ""
        words = text.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        words = [w for w in words if w]
        fails = (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            any(c in "#$%&*|" for c in text),
            first[text] < doc_id,
        )
        quality, toxic = labels.get(doc_id, (None, None))
        found.append((lang or "", fails, quality == 1, toxic == 1))
    return found


def plain_audit(masks, filters="ABCDE"):
    """The filters applied to the documents of each part one after another, in every order."""
    rows = []
    for part in {m[0] for m in masks}:
        own, shapley, found = [m for m in masks if m[0] == part], Counter(), []
        for order in permutations(range(len(filters))):
            left = own
            for step, f in enumerate(order, 1):
                gone = [m for m in left if m[1][f]]
                left = [m for m in left if not m[1][f]]
                failing = [m for m in own if m[1][f]]
                alone = sum(sum(m[1]) == 1 for m in failing)
                shapley[f] += len(gone)
                found.append((f, "".join(filters[i] for i in order), step, len(left), len(gone), len(failing) - len(gone), alone, sum(m[2] for m in gone), sum(m[3] for m in gone)))
        rows += [(part, *row[1:], shapley[row[0]]) for row in found]
    return sorted(rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_all_orders_against_filtering_one_by_one(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = filter_audit.document_filter_audit(spark, folder)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, got.collect())) == plain_audit(plain_masks(documents, labels))


def test_odd_documents(spark):
    many = " ".join(f"w{i}" for i in range(300_000))
    rows = [(5, None, None), (4, "", "en"), (3, many, "en"), (2, many, "de"), (1, "A\x1fB\x00 é#", "en"), (9, "A\x1fB\x00 é#", "en"), (8, "É" * 9 + "A", "")]
    labels = {3: (1, 1), 9: (0, 1), 5: (1, None)}
    documents = spark.createDataFrame([(*row, "own", 7) for row in rows], DOCUMENTS)
    marks = spark.createDataFrame([(i, *mark) for i, mark in labels.items()] * 2, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failure_masks(documents, marks), "ABCDE")
    assert sorted(map(tuple, got.collect())) == plain_audit(plain_masks(rows, labels))


def test_no_documents_give_no_rows(spark):
    masks = filter_audit.failure_masks(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit(masks, "ABCDE").collect() == []


@pytest.mark.parametrize("filters", ["A", "AB", "ABC", "ABCD", "ABCDE"])
def test_diagrams_visit_every_order_once(filters):
    draw = random.Random(len(filters))
    documents = [("", tuple(draw.random() < 0.3 for _ in filters), draw.random() < 0.5, draw.random() < 0.1) for _ in range(500)]
    counts = {}
    for _, fails, good, toxic in documents:
        mask = sum(f << i for i, f in enumerate(fails))
        counts[mask] = tuple(map(sum, zip(counts.get(mask, (0, 0, 0)), (1, good, toxic))))
    assert sorted(("", *row) for row in filter_audit.audited(filters, counts)) == plain_audit(documents, filters)
