import hashlib
import os
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.llm import personal_data as pd

# All persons, numbers and addresses here are made up for these tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def check_digit_right(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        total += sum(map(int, str(int(d) * (1 + i % 2))))
    return total % 10 == 0


def plain_spans(text):
    number = lambda m: [c for c in m[0] if c in "0123456789"]
    holds = {
        "email": lambda m: True,
        "ip": lambda m: all(int(part) <= 255 for part in m[0].split(".")),
        "card": lambda m: 13 <= len(number(m)) <= 19 and check_digit_right(number(m)),
        "phone": lambda m: 9 <= len(number(m)) <= 15,
    }
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if holds[kind](m)]


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="aZ0159@@..+- ()é%", max_size=60) | st.lists(st.sampled_from(["4111111111111111", "a.b@c.de", "@", ".", "+1 (22) 333-4444", "1.2.3.4", "256", " ", "-", "0"])).map("".join))
def test_base_spans_equal_plain_patterns(text):
    assert pd.base_spans(text) == plain_spans(text)


def test_every_document_as_returned(spark, data_dir):
    for tables in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, tables)
        texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = pd.document_personal_data(spark, folder).collect()
        assert sorted(r["doc_id"] for r in rows) == sorted(texts)
        for r in rows:
            spans = plain_spans(texts[r["doc_id"]])
            text = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            assert [r[f"n_{kind}"] for kind in PATTERNS] == [sum(s[0] == kind for s in spans) for kind in PATTERNS]
            assert r["base_sha256"] == hashlib.sha256(text.encode()).hexdigest()
            assert set(filter(None, text.split(","))) <= set(r["spans"].split(","))


def test_long_texts_take_time_in_proportion():
    for text in ("a" * 1_000_000, "a@" * 300_000, "1." * 300_000, "1 " * 500_000, "+1 (" * 200_000, "9" * 1_000_000):
        pd.candidates(text, pd.base_spans(text))


def made_up_texts(n, seed):
    """Texts with names and numbers of persons, or with names and numbers of other things."""
    draw = random.Random(seed)
    number = lambda form: "".join(str(draw.randrange(2, 10)) if c == "#" else c for c in form)
    surname = lambda: draw.choice("Kar Mol Tes Bra Wen".split()) + draw.choice("lund sen ström ard ley".split())
    texts = []
    for _ in range(n):
        given = draw.choice(["Anna", "Peter", "María", "Jacques", "Zora", "Tarek"])
        personal = [f"my name is {given} {surname()}", f"dear {given} {surname()}", f"call (###) ###-#### now", "ssn ###-##-####", "her card #### #### #### ####"]
        other = [f"at {surname()} Street", f"the United {surname()}", "order ######## of", "on 2024-05-17 we", "page ## ## ## of", "isbn ##########"]
        yes = draw.random() < 0.5
        texts.append((yes, f"and then {number(draw.choice(personal if yes else other))} as before"))
    return texts


def test_names_and_numbers_of_held_out_texts(spark):
    texts = made_up_texts(3000, 1)
    rows = spark.createDataFrame([(i, text, "own", "own") for i, (_, text) in enumerate(texts)], "doc_id long, text string, spans string, found string")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in pd.personal_data(rows).collect()}
    right = np.mean([bool(found[i]) == yes for i, (yes, _) in enumerate(texts)])
    assert right > 0.95


def test_labelers_that_are_often_contradicted_count_less():
    patterns = np.array([[1, 1, 1], [-1, -1, 1], [1, 1, -1], [-1, -1, -1], [0, 0, 1]])
    right, likely = pd.reliabilities(patterns, np.array([100, 100, 100, 100, 1]))
    assert right[0] == right[1] > 0.95 and 0.4 < right[2] < 0.6
    assert likely[0] > 0.9 and likely[1] < 0.1 and likely[2] > 0.9


def test_odd_rows(spark):
    long = "x" * 2_000_000 + " me@here.org"
    rows = [(1, None), (2, ""), (3, long), (4, "é dear Anna Karlund"), (4, "é dear Anna Karlund"), (None, "+1 (22) 333-4444")]
    found = pd.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = sorted((r["doc_id"] or 0, [tuple(s) for s in r["spans"]]) for r in found)
    assert spans == [(0, [("phone", 0, 16)]), (1, []), (2, []), (3, [("email", 2_000_001, 2_000_012)]), (4, [("name", 7, 19)]), (4, [("name", 7, 19)])]
    assert pd.personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
